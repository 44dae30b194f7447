"""Test that jobs read the same rows regardless of a table's file layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adstitch.plans.attribution.live import index_clicks, store_impressions
from adstitch.plans.ingest.intake import receive_events
from adstitch.session import configured
from adstitch.sources import tables
from adstitch.sources.replay import Replay
from adstitch.streaming.job import build_stream_writer
from tests.support import assert_same_rows, read_rows, collect_tuples


@pytest.fixture(scope="module")
def split_dir(odd_dir, tmp_path_factory) -> str:
    """Split each edge-case table into a directory of three files that are not ordered by arrival time."""
    root = tmp_path_factory.mktemp("split") / "with space"
    for file in Path(odd_dir).iterdir():
        (root / file.name).mkdir(parents=True)
        rows = pq.read_table(file)
        for part in range(3):
            pq.write_table(rows[part::3], root / file.name / f"{part}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [receive_events, store_impressions, index_clicks])
def test_one_batch_per_file_matches_single_file_input(
    spark, odd_dir, split_dir, monkeypatch, job
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", 1)
    assert_same_rows(job(spark, split_dir), collect_tuples(job(spark, odd_dir)))


def test_replay_delivers_all_rows_in_order_and_preserves_input_files(
    spark, split_dir, folder
):
    input_files = sorted(Path(split_dir).rglob("*"))
    batch_stats = []
    with configured(
        spark,
        {
            tables.BATCH_BYTES_SETTING: str(
                tables.get_table_location(spark, split_dir, "ad_clicks").size() // 4 + 1
            )
        },
    ):
        replay = Replay.of_tables(folder, split_dir, ["ad_clicks"])

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.agg(F.min("arrival_ms"), F.max("arrival_ms"), F.count("*")).first()
        )

    writer = build_stream_writer(
        replay.stream("ad_clicks"), "Test", folder / "checkpoint", None
    )
    replay.play(writer.foreachBatch(record_batch_stats).start)
    assert len(batch_stats) == 4 and all(
        prev[1] < curr[0] for prev, curr in zip(batch_stats, batch_stats[1:])
    )
    assert sum(stats[2] for stats in batch_stats) == len(
        read_rows(split_dir, "ad_clicks")
    )
    assert sorted(Path(split_dir).rglob("*")) == input_files
    assert not list(Path(folder.path, "replay").rglob("*.parquet"))
