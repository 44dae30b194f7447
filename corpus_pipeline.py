"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, replace PII, tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output
of the previous stage. Intermediate results are materialized to shared storage, so losing an executor
requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.llm.decontamination import drop_contaminated
from adstitch.llm.joins import unique_column_name
from adstitch.llm.near_duplicates import drop_near_duplicates
from adstitch.llm.pieces import PieceModel, encode_pieces
from adstitch.llm.quality import score_quality
from adstitch.llm.queries import QUALITY_TASK, fit_quality_model
from adstitch.llm.surrogates import replace_personal_data, get_secret_key
from adstitch.llm.tables import read_corpus_table
from adstitch.sources.outputs import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier trained on `sf_dir`. Null text is scored as empty."""
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(docs, fit_quality_model(spark, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY_TASK.threshold).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each group.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing ten consecutive words with any benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` if present. Null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    replaced_df = replace_personal_data(docs, get_secret_key(spark), spans_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        replaced_df = replaced_df.withColumn("n_chars", n_chars)
    return replaced_df.drop(spans_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding `piece_ids`, `n_pieces` and a `lossless` round-trip flag. Null text has no tokens."""
    return encode_pieces(docs, PieceModel())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", use_surrogates),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
