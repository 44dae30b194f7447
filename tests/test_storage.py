"""Tests for durable state, job outputs, the event archive and the bucketed table."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adstitch.operators.keyed import latest
from adstitch.operators.skew import TASK_BYTES_SETTING
from adstitch.plans.attribution.batch import attribute_clicks, match_clicks_bucketed
from adstitch.plans.maintenance.tables import archive_events, merge_impression_store
from adstitch.session import configured
from adstitch.sources import state
from adstitch.sources.bucketed import read_bucketed
from adstitch.sources.folders import get_shared_folder
from adstitch.sources.state import JobState, StateTable
from adstitch.streaming.attribution import ClickedRequests
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    collect_tuples,
    write_tables,
)

KEYED_TABLE = StateTable(
    "keyed", "key bigint, version bigint", lambda df: latest(df, ["key"], ["version"])
)
LOG_TABLE = StateTable("log", KEYED_TABLE.schema)


def changes(spark, version: int):
    return spark.range(version, version + 2, numPartitions=1).selectExpr(
        "id AS key", f"{version} AS version"
    )


def test_writer_compacts_parts_and_deletes_only_its_own(spark, folder, monkeypatch):
    monkeypatch.setattr(state, "MERGE_FANOUT", 2)
    monkeypatch.setattr(state, "RETAINED_COMMITS", 1)
    reader = JobState(folder)
    reader.commit(0, add={KEYED_TABLE: changes(spark, 0), LOG_TABLE: changes(spark, 0)})
    parts_dir = Path(folder.path, "parts", "keyed")
    preexisting_parts = set(parts_dir.iterdir())
    writer = JobState(folder)
    for batch_id in range(1, 5):
        writer.commit(
            batch_id,
            add={
                KEYED_TABLE: changes(spark, batch_id),
                LOG_TABLE: changes(spark, batch_id),
            },
        )

    assert sorted((folder / "commits").numbered_files(".json")) == [1, 5]
    assert_same_rows(reader.read(KEYED_TABLE), [(key, min(key, 4)) for key in range(6)])
    assert reader.read(LOG_TABLE).count() == 10
    active_parts = reader.last_commit().parts["keyed"]
    assert len(active_parts) == 2
    assert set(parts_dir.iterdir()) == preexisting_parts | {
        parts_dir / name for name in active_parts
    }


def test_commit_is_idempotent_with_stale_writer(spark, folder):
    for writer in [JobState(folder), JobState(folder)]:
        writer.commit(0, add={LOG_TABLE: changes(spark, 0)})
    assert JobState(folder).read(LOG_TABLE).count() == 2


def test_failed_commit_leaves_tables_unchanged(spark, folder):
    job_state = JobState(folder)
    job_state.commit(0, add={KEYED_TABLE: changes(spark, 0)})
    failing_df = changes(spark, 1).withColumn("version", F.raise_error("made to fail"))
    with pytest.raises(PySparkException, match="made to fail"):
        job_state.commit(1, add={KEYED_TABLE: changes(spark, 1), LOG_TABLE: failing_df})
    assert_same_rows(JobState(folder).read(KEYED_TABLE), [(0, 0), (1, 0)])
    assert not JobState(folder).has_finished(1)


def test_large_batch_reads_bucketed_parts_without_shuffle(spark, folder, as_if_large):
    table = StateTable("impressions", "request_id string, version bigint", buckets=8)
    job_state = JobState(folder)
    for batch_id in range(2):
        job_state.commit(
            batch_id,
            add={
                table: changes(spark, batch_id).withColumnRenamed("key", "request_id")
            },
        )
    clicked_requests = ClickedRequests(
        spark.range(1, 9).selectExpr("string(id) AS request_id"), count=8, text_bytes=8
    )
    filtered_df = clicked_requests.narrow(job_state.unmerged(table), table.buckets)
    assert "Bucketed: true" in physical_plan(
        filtered_df
    ) and "InMemoryFileIndex(2 paths)" in physical_plan(filtered_df)
    assert_same_rows(filtered_df, [("1", 0), ("1", 1), ("2", 1)])


def test_read_deduplicates_keys_across_bucketed_parts(spark, folder):
    table = StateTable(
        "impressions",
        "request_id string, version bigint",
        lambda df: latest(df, order=["version"]),
        4,
    )
    job_state = JobState(folder / "with space")
    for batch_id in range(2):
        job_state.commit(
            batch_id,
            add={
                table: changes(spark, batch_id).withColumnRenamed("key", "request_id")
            },
        )
    assert_same_rows(job_state.read(table), [("0", 0), ("1", 1), ("2", 1)])
    assert "Exchange" not in physical_plan(job_state.read(table))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_output_defaults_to_shared_folder(spark, odd_dir):
    files = attribute_clicks(spark, odd_dir).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rerun_overwrites_ads_and_quarantine(spark, odd_dir, tmp_path):
    output = str(tmp_path / "out")
    attribute_clicks(spark, odd_dir, output=output)
    data_dir = write_tables(
        tmp_path / "in",
        ad_impressions=[
            (1, 5, "r", "old", "", 1.0, "p", "", 1),
            (2, 6, "r", "new", None, None, "p", "", 7),
        ],
        ad_clicks=[(1, 0, "r", 9), (2, 1, "r", 7), (3, 2, "r", 6), (4, 3, None, 8)],
    )
    assert_same_rows(
        attribute_clicks(spark, data_dir, output=output),
        [("r", "new", "", 0.0, "p", "", 7, 7)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("kind", "seq"), [("click", 4)]
    )


def test_impression_store_merge_is_idempotent(spark, odd_dir, tmp_path):
    merged_rows = collect_tuples(
        merge_impression_store(spark, odd_dir).drop("action", "changed_fields")
    )
    data_dir = write_tables(
        tmp_path,
        impression_store=merged_rows,
        ad_impressions=read_rows(odd_dir, "ad_impressions"),
    )
    unchanged_df = merge_impression_store(spark, data_dir).filter(
        "action IN ('kept', 'unchanged')"
    )
    assert_same_rows(unchanged_df.drop("action", "changed_fields"), merged_rows)


def test_archive_is_idempotent_after_rerun_or_missing_load_marker(
    spark, odd_dir, tmp_path
):
    single_load_rows = collect_tuples(archive_events(spark, odd_dir, second_load_ms=0))
    for delete_load_marker in (False, False, True):
        if delete_load_marker:
            (tmp_path / "loads" / "1.json").unlink()
        assert_same_rows(
            archive_events(spark, odd_dir, output=str(tmp_path)), single_load_rows
        )
    expected_count = sum(
        len({row[0] for row in read_rows(odd_dir, name)})
        for name in ("ad_impressions", "ad_clicks")
    )
    assert (
        sum(
            spark.read.parquet(str(tmp_path / name)).count()
            for name in ("events", "quarantine")
        )
        == expected_count
    )


@pytest.mark.parametrize(
    "size, title, most_rows",
    [(2000, "", 200), (200, "x" * 2000, 20)],
    ids=["many", "wide"],
)
def test_archive_limits_data_written_per_task(spark, tmp_path, size, title, most_rows):
    rows = [(seq, 2, f"{seq:04}", None, title, 1.0, "", "", 1) for seq in range(size)]
    data_dir = write_tables(tmp_path / "in", ad_impressions=rows + rows[::10])
    with configured(spark, {TASK_BYTES_SETTING: "20000"}):
        inventory = archive_events(spark, data_dir, output=str(tmp_path / "out"))
    assert_same_rows(
        inventory.select("kind", "records", "requests"), [("impression", size, size)]
    )
    rows_per_file = (
        spark.read.parquet(str(tmp_path / "out" / "events"))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] <= most_rows


def test_bucketed_lookup_shuffles_only_clicks(spark, odd_dir, folder, as_if_large):
    matched_df = match_clicks_bucketed(spark, odd_dir, output=folder.path, buckets=5)
    assert physical_plan(matched_df).count("Exchange hashpartitioning") == 1
    assert read_bucketed(folder / "impressions").count() == len(
        read_rows(odd_dir, "impression_store")
    )
    assert not spark.catalog.listTables()
