"""Jobs that run each corpus operator on a data directory and report on every row of its input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.llm.decontamination import OverlapSettings, flag_contaminated
from adstitch.llm.html_text import extract_text
from adstitch.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from adstitch.llm.neighbours import build_index, quantize, search
from adstitch.llm.pieces import PieceModel, encode_pieces
from adstitch.llm.quality import QualityModel, score_quality, train_quality_model
from adstitch.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    scan_secrets,
    train_randomness_model,
    build_weakly_labelled_samples,
)
from adstitch.llm.surrogates import replace_personal_data, get_secret_key
from adstitch.llm.tables import read_corpus_table
from adstitch.llm.toxicity import score_toxicity, train_toxicity_model
from adstitch.llm.training import ClassificationTask
from adstitch.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    match_curated_rules,
    mine_url_rules,
)

TOXICITY_TASK = ClassificationTask(
    label="toxic", folds=5, held_out_fold=0, threshold=0.5
)
QUALITY_TASK = ClassificationTask(
    label="quality", folds=4, held_out_fold=2, threshold=0.7
)

# Curated URL rules: (host, path prefix, verdict).
CURATED_URLS = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its words. One of five folds is held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents,
        TOXICITY_TASK.training_labels(read_corpus_table(spark, data_dir, "labels")),
    )
    return TOXICITY_TASK.report(score_toxicity(documents, model))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus in `data_dir`, excluding the held-out labels."""
    labels = QUALITY_TASK.training_labels(read_corpus_table(spark, data_dir, "labels"))
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each document is high quality. One of four folds is held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return QUALITY_TASK.report(
        score_quality(documents, fit_quality_model(spark, data_dir))
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    pages = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def dropout_pieces(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE-dropout and check that it round-trips."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        PieceModel(model_path),
        seed=seed,
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to allow or block each page based on its URL.

    URLs that match a curated rule serve as labelled examples. Rules mined from them classify the rest.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    entries = F.array(*(F.struct(*map(F.lit, entry)) for entry in CURATED_URLS))
    curated_rules = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(entries))
        .toDF("host", "path", "verdict")
    )
    classified = classify_urls(
        pages, curated_rules, mine_url_rules(match_curated_rules(pages, curated_rules))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vector whose id is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search(build_index(vectors), queries, k)


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts per kind and a digest of known-pattern spans."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        documents, train_randomness_model(build_weakly_labelled_samples(documents))
    )
    digest = F.sha2(
        format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)), 256
    ).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_kind, SECRET_PATTERNS),
        digest,
        format_spans(F.col("secrets")).alias("spans"),
        count_kind(RANDOM_KIND),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity of at least 0.8 on word bigrams."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, NearDuplicateSettings(shingle_words=2))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return flag_contaminated(
        documents, benchmark, OverlapSettings(window_words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document with surrogates. `key` defaults to the session's secret key."""
    pseudonymized = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), key or get_secret_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_entities"), "spans"
    )
