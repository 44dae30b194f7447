"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "an be ci do en fu ga he in jo ka lo mi ne or pa qui ra so te un ve wi ya".split()
)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("EvalPython", "InArrow", "InPandas"))
