"""Test that incremental runs over growing input produce the same result as a single full run."""

import logging
import shutil
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from adstitch.plans.attribution import live
from adstitch.plans.ingest.steps import source_clicks, source_impressions
from adstitch.plans.maintenance.tables import archive_events, backfill_ad_index
from adstitch.plans.monitoring import streams
from adstitch.session import configured
from adstitch.sources.folders import Location
from adstitch.sources.ledger import LATE
from adstitch.sources.tables import BATCH_BYTES_SETTING, SCHEMAS
from adstitch.streaming.attribution import AttributionJob, MatchingJob
from adstitch.streaming.wall_clock import WallClockJob
from tests import brute_force
from tests.odd_data import DAY_MS, START_MS
from tests.support import assert_same_rows, read_rows, collect_tuples, write_tables

ARRIVAL_FIELD = pc.field("arrival_ms")
EVENT_TABLES = [name for name, schema in SCHEMAS.items() if "arrival_ms" in schema]
REPLAYING_JOBS = [
    live.stream_attribution,
    live.stream_resume,
    live.stream_retry_clicks,
    live.stream_cached_match,
    live.stream_ad_spend,
    live.requests_to_ads,
    streams.stream_windowed_match,
    streams.stream_unclicked_impressions,
    streams.stream_dedupe_clicks,
    streams.stream_app_windows,
    streams.stream_click_bursts,
]


class IncrementalDataFolder:
    """A data directory populated incrementally by appending source events as new Parquet files."""

    def __init__(self, source_dir: str, root: Path):
        self.path = str(root)
        self._source = source_dir
        self._parts = 0
        for name in EVENT_TABLES:
            (root / f"{name}.parquet").mkdir(parents=True)
        for name in SCHEMAS.keys() - EVENT_TABLES:
            shutil.copy(f"{source_dir}/{name}.parquet", root)

    def add(self, filter_for_table: Callable[[str], pc.Expression]) -> None:
        self._parts += 1
        for name in EVENT_TABLES:
            rows = pq.read_table(f"{self._source}/{name}.parquet").filter(
                filter_for_table(name)
            )
            pq.write_table(rows, f"{self.path}/{name}.parquet/{self._parts}.parquet")


def run_in_two_increments(
    spark,
    job,
    source_dir: str,
    tmp_path: Path,
    initial_filter: Callable[[str], pc.Expression],
):
    data = IncrementalDataFolder(source_dir, tmp_path / "data")
    output = str(tmp_path / "job")
    data.add(initial_filter)
    initial_rows = collect_tuples(job(spark, data.path, output=output))
    data.add(lambda name: ~initial_filter(name))
    return initial_rows, job(spark, data.path, output=output)


def get_median_arrival_ms(data_dir: str, table: str) -> int:
    arrivals = sorted(row[1] for row in read_rows(data_dir, table))
    return arrivals[len(arrivals) // 2]


@pytest.mark.parametrize(
    "job",
    [
        *REPLAYING_JOBS,
        backfill_ad_index,
        archive_events,
        source_impressions,
        source_clicks,
    ],
)
def test_incremental_runs_match_full_run(spark, odd_dir, tmp_path, job):
    cutoff_ms = get_median_arrival_ms(odd_dir, "ad_clicks")
    initial_rows, resumed_df = run_in_two_increments(
        spark, job, odd_dir, tmp_path, lambda _: ARRIVAL_FIELD <= cutoff_ms
    )
    expected = collect_tuples(job(spark, odd_dir))
    assert expected and sorted(map(repr, initial_rows)) != sorted(map(repr, expected))
    assert_same_rows(resumed_df, expected)


@pytest.mark.parametrize("job", [backfill_ad_index, archive_events])
def test_lagging_click_feed_causes_no_data_loss(spark, odd_dir, tmp_path, job):
    cutoff_ms = get_median_arrival_ms(odd_dir, "ad_clicks")
    _, resumed_df = run_in_two_increments(
        spark,
        job,
        odd_dir,
        tmp_path,
        lambda name: (ARRIVAL_FIELD < cutoff_ms) | (name != "ad_clicks"),
    )
    assert_same_rows(resumed_df, collect_tuples(job(spark, odd_dir)))


def impression(
    seq: int, arrival_offset_ms: int, request_id: str, event_offset_ms: int
) -> tuple:
    return (
        seq,
        START_MS + arrival_offset_ms,
        request_id,
        f"ad {seq}",
        "",
        1.0,
        "app",
        "",
        START_MS + event_offset_ms,
    )


def click(
    seq: int, arrival_offset_ms: int, request_id: str, event_offset_ms: int
) -> tuple:
    return seq, START_MS + arrival_offset_ms, request_id, START_MS + event_offset_ms


def test_outcomes_of_incomplete_slot_are_recomputed_on_resume(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        ad_impressions=[
            impression(1, 0, "revised", 0),
            impression(2, 2999, "revised", 50),
            impression(3, 2999, "old", -(10**7)),
            impression(4, 6000, "waiting", 0),
        ],
        ad_clicks=[
            click(1, 10, "revised", 5),
            click(2, 10, "old", -(10**6)),
            click(3, 10, "waiting", 5),
        ],
    )
    initial_rows, resumed_df = run_in_two_increments(
        spark,
        live.stream_retry_clicks,
        source_dir,
        tmp_path,
        lambda _: ARRIVAL_FIELD < START_MS + 99,
    )
    assert [row[3:] for row in sorted(initial_rows)] == [
        ("attributed", 1, 1),
        ("expired", 1, None),
        ("pending", 1, None),
    ]
    assert [row[3:] for row in sorted(collect_tuples(resumed_df))] == [
        ("invalid", 1, 2),
        ("attributed", 1, 3),
        ("attributed", 3, 4),
    ]


def test_partially_backfilled_day_is_reprocessed(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        ad_impressions=[
            impression(1, 0, "revised", 0),
            impression(2, DAY_MS - 1, "revised", 9),
            impression(3, DAY_MS - 1, "b", 0),
        ],
        ad_clicks=[click(1, 5, "revised", 5), click(2, 5, "b", 5)],
    )
    noon_ms = START_MS + DAY_MS // 2
    initial_rows, resumed_df = run_in_two_increments(
        spark,
        backfill_ad_index,
        source_dir,
        tmp_path,
        lambda _: ARRIVAL_FIELD < noon_ms,
    )
    assert [row[:2] for row in initial_rows] == [("revised", "ad 1")]
    assert [row[:2] for row in collect_tuples(resumed_df)] == [("b", "ad 3")]


@pytest.mark.parametrize("job", [streams.stream_dedupe_clicks, backfill_ad_index])
def test_processes_only_new_rows_of_rewritten_file_and_quarantines_late_rows(
    spark, tmp_path, job
):
    impressions = [impression(1, 0, "a", 0), impression(2, 2 * DAY_MS, "b", 0)]
    clicks = [click(1, 0, "a", 1), click(2, 2 * DAY_MS, "a", 2)]
    data_dir = write_tables(
        tmp_path / "data", ad_impressions=impressions, ad_clicks=clicks
    )
    output = str(tmp_path / "job")
    job(spark, data_dir, output=output)

    clicks.append(click(3, 2 * DAY_MS, "b", 3))
    expected = collect_tuples(
        job(
            spark,
            write_tables(
                tmp_path / "timely", ad_impressions=impressions, ad_clicks=clicks
            ),
        )
    )
    write_tables(
        tmp_path / "data",
        ad_impressions=impressions,
        ad_clicks=[*clicks, click(4, 5, "a", 4)],
    )
    for _ in range(2):
        assert_same_rows(job(spark, data_dir, output=output), expected)
        assert collect_tuples(
            spark.read.parquet(f"{output}/late_rows/ad_clicks").select(
                "seq", "rejected"
            )
        ) == [(4, LATE)]


@pytest.mark.parametrize(
    "job",
    [
        live.stream_attribution,
        live.stream_retry_clicks,
        live.stream_cached_match,
        live.stream_ad_spend,
    ],
)
def test_only_first_batch_scans_impression_table(spark, odd_dir, monkeypatch, job):
    expected = collect_tuples(job(spark, odd_dir))
    scans = []
    stored_impressions = MatchingJob.stored_impressions

    def spy_stored_impressions(*args):
        stored_df = stored_impressions(*args)
        scans.append(
            any("/parts/impressions/" in file for file in stored_df.inputFiles())
        )
        return stored_df

    monkeypatch.setattr(MatchingJob, "stored_impressions", spy_stored_impressions)
    table = "impression_topic" if job is live.stream_attribution else "ad_impressions"
    with configured(
        spark,
        {
            BATCH_BYTES_SETTING: str(
                Path(odd_dir, f"{table}.parquet").stat().st_size // 2
            )
        },
    ):
        assert_same_rows(job(spark, odd_dir), expected)
    assert len(scans) >= 3 and not any(scans[1:])


def test_click_attribution_is_stable_when_slot_spans_batches(spark, tmp_path):
    other_impressions = [impression(2 + n, 3100 + n, "other", 0) for n in range(3)]
    impressions = [
        impression(1, 0, "a", 0),
        *other_impressions,
        impression(9, 6000, "a", 0),
    ]
    data_dir = write_tables(
        tmp_path, ad_impressions=impressions, ad_clicks=[click(1, 3000, "a", 5)]
    )
    with configured(spark, {BATCH_BYTES_SETTING: "200"}):
        assert [
            row[3:] for row in collect_tuples(live.stream_retry_clicks(spark, data_dir))
        ] == [("attributed", 1, 1)]


def test_multiple_click_batches_with_empty_impression_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ad_clicks=[click(1, 0, "a", 0), click(2, DAY_MS, "a", DAY_MS)]
    )
    with configured(spark, {BATCH_BYTES_SETTING: "200"}):
        outcomes_df = live.stream_retry_clicks(spark, data_dir).select("seq", "outcome")
    assert_same_rows(outcomes_df, [(1, "expired"), (2, "pending")])


def test_long_running_job_waits_for_lagging_topic(spark, tmp_path, monkeypatch):
    timestamps = [START_MS, START_MS + 9000, START_MS + 18_000]
    source_dir = write_tables(
        tmp_path / "source",
        impression_topic=[
            (ts, ts, brute_force.encode((f"r{ts}", "ad", "", 1.0, "", "", ts)))
            for ts in timestamps
        ],
        click_topic=[(ts, ts, brute_force.encode((f"r{ts}", ts))) for ts in timestamps],
    )
    data = IncrementalDataFolder(source_dir, tmp_path / "data")
    output = str(tmp_path / "job")
    topics = iter(["impression_topic", "click_topic"])

    def populate_next_topic(_) -> None:
        topic = next(topics)
        data.add(lambda name: pc.scalar(name == topic))

    monkeypatch.setattr(live, "time", SimpleNamespace(sleep=populate_next_topic))
    with pytest.raises(StopIteration):
        live.stream_attribution(spark, data.path, output=output, keep_running=True)
    assert AttributionJob(Location(spark, output)).ads().count() == 2
    assert live.stream_attribution(spark, data.path, output=output).count() == 3


def test_backlogged_click_does_not_expire_before_its_impression_is_read(
    spark, tmp_path, caplog
):
    hours = [START_MS + hour * 3_600_000 for hour in range(12)]
    long_title = "".join(str(i**2) for i in range(1000))
    source_dir = write_tables(
        tmp_path / "source",
        impression_topic=[
            (ts, ts, brute_force.encode((f"r{ts}", "ad", long_title, 1.0, "", "", ts)))
            for ts in hours
        ],
        click_topic=[
            (ts + n, ts, brute_force.encode((f"{prefix}{ts}", ts)))
            for ts in hours
            for n, prefix in enumerate("rx")
        ],
    )
    data = IncrementalDataFolder(source_dir, tmp_path / "data")
    output = str(tmp_path / "job")
    for hour in hours:
        data.add(lambda _: ARRIVAL_FIELD == hour)
    quarter_bytes = Location(spark, f"{data.path}/impression_topic.parquet").size() // 4
    with configured(
        spark, {BATCH_BYTES_SETTING: str(quarter_bytes + 100)}
    ), caplog.at_level(logging.INFO, "adstitch"):
        assert (
            live.stream_attribution_wall_clock(
                spark, data.path, output=output, interval_ms=200
            ).count()
            == 12
        )

    clicks_df = WallClockJob(Location(spark, output)).clicks()
    assert_same_rows(
        clicks_df.groupBy("outcome").count(), [("attributed", 12), ("expired", 12)]
    )
    assert clicks_df.filter("outcome = 'attributed' AND attempts > 1").count() > 0
    assert all(
        outcome in caplog.text for outcome in ("attributed", "pending", "expired")
    )
