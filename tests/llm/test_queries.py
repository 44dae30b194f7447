"""Integration tests for the jobs and the corpus pipeline on the sample data."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adstitch.llm import queries
from adstitch.llm.__main__ import main
from adstitch.llm.tables import read_corpus_table
from adstitch.plans.definitions import get_sql_definition
from adstitch.sources.outputs import materialize
from tests.support import assert_same_rows, read_rows, collect_tuples

CORPUS_TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.mark.parametrize(
    "job",
    [
        queries.nearest_vectors,
        queries.near_duplicate_components,
        queries.benchmark_overlap,
    ],
)
def test_job_matches_sql_definition(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table_path in Path(sample_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(get_sql_definition(job)).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert expected.num_rows and (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize(
    "job, task",
    [
        (queries.toxicity_scores, queries.TOXICITY_TASK),
        (queries.quality_scores, queries.QUALITY_TASK),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, task
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % task.folds == task.held_out_fold

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {task.label: row[task.label] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scored = {row.doc_id: row for row in job(spark, str(tmp_path)).collect()}
    assert sorted(scored) == sorted(
        row[0] for row in read_rows(sample_dir, "documents")
    )
    assert all(
        (row.held_out, row.predicted)
        == (is_held_out(doc_id), row.score >= task.threshold)
        for doc_id, row in scored.items()
    )
    correct = [
        scored[row["doc_id"]].predicted == row[task.label]
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_secret_counts_and_digests_match_spans(spark, sample_dir):
    rows = queries.find_secret_spans(spark, sample_dir).collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        base_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            row.spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_extracts_text_and_classifies_url_for_every_page(spark, sample_dir):
    page_ids = sorted(row[0] for row in read_rows(sample_dir, "pages"))
    texts = queries.extract_page_texts(spark, sample_dir).collect()
    verdicts = queries.classify_page_urls(spark, sample_dir).collect()
    assert (
        sorted(
            row.page_id for row in texts if "©" in row.text and "track(" not in row.text
        )
        == page_ids
    )
    assert sorted(row.page_id for row in verdicts) == page_ids
    assert {row.verdict for row in verdicts if row.rule is None} == {"allow", "block"}


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["dropout_pieces", sample_dir, str(tmp_path / "pieces")])
    output_df = spark.read.parquet(str(tmp_path / "pieces")).select(
        "doc_id", "lossless"
    )
    assert_same_rows(
        output_df, [(row[0], True) for row in read_rows(sample_dir, "documents")]
    )


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    high_quality_ids = {row[0] for row in read_rows(sample_dir, "labels") if row[1]}
    clean_rows = [
        row
        for row in read_rows(sample_dir, "documents")
        if row[0] in high_quality_ids and not re.search(r"\d", row[1])
    ]
    first, second, third = (
        " ".join(reversed(row[1].split()))
        for row in [row for row in clean_rows if row[4] > 2000][:3]
    )
    # The documents and the email address are synthetic test data.
    email = "jo.doe@example.org"
    benchmark_text = read_rows(sample_dir, "benchmark")[0][1]
    texts = [
        first,
        " | ".join(first.split()),
        f"{first} more",
        f"{second} {benchmark_text}",
        f"{third} {email}",
    ]
    schema = read_corpus_table(spark, sample_dir, "documents").schema
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
        schema,
    )

    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES,
        [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]],
        strict=True,
    ):
        assert docs.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        docs = materialize(stage(spark, docs, sample_dir))
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids
    unchanged, rewritten = docs.orderBy("doc_id").collect()
    assert unchanged.text == first and re.fullmatch(
        re.escape(third) + r" \w\w\.\w{3}@\w{7}\.org", rewritten.text
    )
    assert (
        email not in rewritten.text
        and unchanged.lossless
        and rewritten.n_pieces == len(rewritten.piece_ids) > 0
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in CORPUS_TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
