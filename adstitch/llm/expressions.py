"""Shared column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise re-evaluate it on each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of `pattern`, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def characters(text: Column) -> Column:
    """Split `text` into an array with one string per code point."""
    return F.split(text, "")
