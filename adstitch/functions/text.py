"""Title normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def terms(text: Column | str) -> Column:
    """Split `text` into lowercase alphanumeric tokens, preserving order and duplicates.

    Tokenize first, because lowercasing can introduce combining marks that are not letters.
    """
    joined_tokens = F.array_join(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), " "
    )
    return F.array_remove(F.split(F.lower(joined_tokens), " "), "")


def normalize_title(title: Column | str) -> Column:
    """Trim and lowercase a title, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(title)), F.lit(""))
