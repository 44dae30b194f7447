"""Select labelled training data for classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassificationTask(NamedTuple):
    """A target label, the fold held out for evaluation, and the score threshold for predicting 1."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a document is in the held-out fold. Fold assignment depends only on `doc_id`."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.is_held_out()).select(
            "doc_id", F.col(self.label).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (`doc_id`, `text`, `label`) for up to `max_examples` documents found in `labels` (`doc_id`, `label`).

    Sampling takes the smallest id hashes, so it is independent of partitioning. Ids are sampled first and
    then broadcast, so only the sampled texts are shuffled. Null ids and labels are ignored, and null text
    is treated as empty. Duplicates are resolved by taking the maximum label and text.
    """
    unique_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = unique_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
