"""Tests for streaming jobs across micro-batches: batch boundaries, crash recovery and state eviction."""

import shutil
from pathlib import Path

import pytest

from adstitch.events import CLICK, IMPRESSION
from adstitch.operators.retries import ReleaseOnArrival, RetryEveryBatch, RetryEverySlot
from adstitch.plans.attribution.live import stream_attribution_wall_clock
from adstitch.sources.tables import SCHEMAS
from adstitch.streaming.attribution import AttributionJob, MatchingJob
from adstitch.streaming.bursts import ClickBurstsJob
from adstitch.streaming.events import from_feeds
from adstitch.streaming.intervals import UnclickedJob, WindowedMatchJob
from adstitch.streaming.monitors import IntakeErrorsJob, ThroughputJob, TrendingJob
from adstitch.streaming.nightly import NightlyJob
from adstitch.streaming.resends import DedupeJob
from adstitch.streaming.spend import SpendJob
from adstitch.streaming.wall_clock import WallClockJob
from adstitch.streaming.windows import AppWindowsJob
from tests import brute_force
from tests.odd_data import DAY_MS, START_MS
from tests.support import assert_same_rows, write_tables

HOUR_MS = 3_600_000


def impression(
    seq: int,
    arrival_offset_ms: int,
    request_id: str,
    event_offset_ms: int,
    ad_id: str = "ad",
    cost: float = 1.0,
) -> tuple:
    return (
        seq,
        START_MS + arrival_offset_ms,
        request_id,
        ad_id,
        "",
        cost,
        "app",
        "",
        START_MS + event_offset_ms,
    )


def click(
    seq: int, arrival_offset_ms: int, request_id: str, event_offset_ms: int
) -> tuple:
    return seq, START_MS + arrival_offset_ms, request_id, START_MS + event_offset_ms


class MicroBatchRunner:
    """Runs one micro-batch at a time, each on a new job instance so that only persisted state carries over."""

    def __init__(self, folder, job_factory, source_factory):
        self._folder = folder
        self._make_job = job_factory
        self._source = source_factory
        self._inbox = Path(folder.path).with_name("inbox")
        self._batches = 0

    def stream(self, table: str):
        return self._folder.spark.readStream.schema(SCHEMAS[table]).parquet(
            f"{self._inbox}/*/{table}.parquet"
        )

    def feed(self, **tables):
        self._batches += 1
        write_tables(self._inbox / str(self._batches), **tables)
        return self.run()

    def run(self):
        job = self._make_job(self._folder)
        job.start(self._source(self.stream)).awaitTermination()
        return job


def simulate_crash_before_last_commit(folder, commits_dir: str) -> None:
    """Delete the latest commit file in `commits_dir` to simulate a crash just before it was written."""
    commit_files = [
        file for file in Path(folder.path, commits_dir).iterdir() if file.stem.isdigit()
    ]
    latest_commit = max(commit_files, key=lambda file: int(file.stem))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def both_feeds(stream):
    return from_feeds(
        {IMPRESSION: stream("ad_impressions"), CLICK: stream("ad_clicks")}
    )


def test_slot_split_across_batches_stores_all_impressions_before_matching(folder):
    runner = MicroBatchRunner(
        folder, lambda job_folder: MatchingJob(job_folder, RetryEverySlot()), both_feeds
    )
    runner.feed(
        ad_impressions=[impression(1, 0, "a", 0)],
        ad_clicks=[click(1, 10, "a", 5), click(2, 10, "b", -(10**6))],
    )
    runner.feed(
        ad_impressions=[
            impression(2, 2999, "a", 6),
            impression(3, 2999, "b", -(10**6)),
        ],
        ad_clicks=[click(1, 10, "a", 5)],
    )
    job = runner.feed(ad_clicks=[click(3, 3000, "", 0)])
    assert_same_rows(
        job.clicks().select("seq", "outcome", "attempts", "impression_seq"),
        [(1, "invalid", 1, 2), (2, "attributed", 1, 3)],
    )
    assert_same_rows(job.quarantine().select("seq", "rejected"), [(3, "empty_key")])


@pytest.mark.parametrize(
    "policy, outcomes",
    [
        (
            RetryEverySlot(),
            [
                ("attributed", 101),
                ("attributed", 101),
                ("expired", 101),
                ("expired", 101),
            ],
        ),
        (
            ReleaseOnArrival(),
            [("attributed", 1), ("expired", 1), ("expired", 1), ("expired", 1)],
        ),
        (
            RetryEveryBatch(),
            [("attributed", 2), ("attributed", 2), ("attributed", 2), ("expired", 2)],
        ),
    ],
)
def test_pending_click_outcomes_near_retry_deadline(folder, policy, outcomes):
    runner = MicroBatchRunner(
        folder, lambda job_folder: MatchingJob(job_folder, policy), both_feeds
    )
    job = runner.feed(ad_clicks=[click(seq, 500, f"r{seq}", 500) for seq in range(4)])
    assert job.clicks().filter("outcome = 'pending'").count() == 4
    arrival_offsets = [300_499, 302_999, 303_000]
    job = runner.feed(
        ad_impressions=[
            impression(seq, offset_ms, f"r{seq}", 0)
            for seq, offset_ms in enumerate(arrival_offsets)
        ]
    )
    assert_same_rows(
        job.clicks().select("seq", "outcome", "attempts"),
        [(seq, *outcome) for seq, outcome in enumerate(outcomes)],
    )


@pytest.mark.parametrize(
    "lost", [["checkpoint/commits"], ["checkpoint/commits", "commits"]]
)
def test_batch_replay_after_crash_is_idempotent(folder, lost):
    runner = MicroBatchRunner(
        folder, lambda job_folder: SpendJob(job_folder, RetryEveryBatch()), both_feeds
    )
    runner.feed(
        ad_impressions=[
            impression(1, 0, "a", 0, "x", 1e300),
            impression(2, 0, "b", 0, "x", 0.1),
        ],
        ad_clicks=[click(1, 1, "a", 1), click(2, 1, "b", 1), click(3, 1, "c", 1)],
    )
    runner.feed(
        ad_impressions=[
            impression(3, 5, "a", 0, "y", 2.0),
            impression(4, 5, "c", 0, "y", 3.0),
        ],
        ad_clicks=[click(4, 6, "a", 6)],
    )
    for commits_dir in lost:
        simulate_crash_before_last_commit(folder, commits_dir)
    job = runner.run()
    assert_same_rows(job.spend(), [("x", 1, 0.1), ("y", 2, 5.0)])
    assert_same_rows(
        job.clicks().select("seq", "impression_seq"), [(1, 1), (2, 2), (3, 4), (4, 3)]
    )


def test_service_recovers_from_cache_loss_mid_batch(spark, folder):
    class CacheEvictingJob(WallClockJob):
        def on_attributed(self, attributed, clicked):
            attributed.count()
            block_manager_master = (
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            )
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, True)
            return super().on_attributed(attributed, clicked)

    runner = MicroBatchRunner(folder, CacheEvictingJob, both_feeds)
    runner.feed(
        ad_impressions=[
            impression(1, 0, "a", 0, "first"),
            impression(2, 0, "b", 0, "first"),
        ]
    )
    job = runner.feed(
        ad_impressions=[impression(3, 1, "b", 0, "second")],
        ad_clicks=[click(1, 1, "a", 1), click(2, 1, "b", 1)],
    )
    assert_same_rows(
        job.ads().select("request_id", "ad_id"), [("a", "first"), ("b", "second")]
    )
    job = runner.feed(ad_clicks=[click(3, 2, "b", 2)])
    assert_same_rows(
        job.clicks().select("seq", "impression_seq"), [(1, 1), (2, 3), (3, 3)]
    )


def test_service_continues_after_replaying_uncommitted_idle_batch(
    spark, folder, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", impression_store=[impression(0, 0, "a", 0)[2:]]
    )
    topic_path = Path(data_dir, "click_topic.parquet")
    topic_path.unlink()
    topic_path.mkdir()
    stream_attribution_wall_clock(spark, data_dir, output=folder.path)
    simulate_crash_before_last_commit(folder, "checkpoint/commits")

    write_tables(
        tmp_path / "more",
        click_topic=[(1, START_MS, brute_force.encode(("a", START_MS)))],
    )
    shutil.copy(tmp_path / "more" / topic_path.name, topic_path)
    assert (
        stream_attribution_wall_clock(spark, data_dir, output=folder.path).count() == 1
    )


def test_later_impression_does_not_update_attributed_ad(folder):
    runner = MicroBatchRunner(folder, AttributionJob, both_feeds)
    runner.feed(
        ad_impressions=[impression(1, 0, "a", 0, "first")],
        ad_clicks=[click(1, 1, "a", 1)],
    )
    job = runner.feed(ad_impressions=[impression(2, 3000, "a", 0, "second")])
    assert (job.ads().first().ad_id, job.impressions().first().ad_id) == (
        "first",
        "second",
    )


def test_failed_backfill_preserves_committed_days_and_pending_clicks(
    spark, folder, monkeypatch
):
    impressions = [
        impression(1, DAY_MS + 5, "a", 0),
        impression(2, 3 * DAY_MS, "b", 0),
        impression(3, 3 * DAY_MS, "c", 0),
    ]
    clicks = [
        click(1, DAY_MS - 1, "a", DAY_MS - 1),
        click(2, 0, "b", 2 * DAY_MS),
        click(3, 0, "c", 9 * DAY_MS),
    ]
    clicks.append(
        click(4, 3 * DAY_MS, "", 0)
    )  # Signals that the click feed has advanced past the earlier days
    feeds = {
        IMPRESSION: spark.createDataFrame(impressions, SCHEMAS["ad_impressions"]),
        CLICK: spark.createDataFrame(clicks, SCHEMAS["ad_clicks"]),
    }
    job = NightlyJob(folder)
    allowed_commits = iter([job.state.commit] * 2)
    monkeypatch.setattr(
        job.state,
        "commit",
        lambda *args, **kwargs: next(allowed_commits)(*args, **kwargs),
    )
    with pytest.raises(StopIteration):
        job.catch_up(feeds)
    outcome_columns = ["seq", "outcome", "attempts"]
    assert_same_rows(
        job.clicks().select(outcome_columns),
        [(1, "attributed", 2), (2, "pending", 2), (3, "pending", 2)],
    )
    assert_same_rows(job.impressions().select("request_id"), [("a",)])

    NightlyJob(folder).catch_up(feeds)
    assert_same_rows(
        job.clicks().select(outcome_columns),
        [(1, "attributed", 2), (2, "expired", 3), (3, "attributed", 4)],
    )


def test_click_stays_pending_for_impressions_within_allowed_lateness(folder):
    runner = MicroBatchRunner(folder, WindowedMatchJob, both_feeds)
    initial_impressions = [
        impression(1, -300_000, "a", -300_000),
        impression(2, -300_000, "b", -300_000),
    ]
    job = runner.feed(
        ad_impressions=initial_impressions,
        ad_clicks=[click(1, 300_000, "a", 0), click(2, 300_000, "b", 0)],
    )
    assert job.results().isEmpty()
    job = runner.feed(
        ad_impressions=[impression(3, 300_000, "a", 0), impression(4, 600_001, "a", 0)]
    )
    assert_same_rows(
        job.results().select("seq", "impression_seq", "delay_ms"),
        [(1, 3, 0), (2, 2, 300_000)],
    )
    assert_same_rows(job.untimely().select("seq"), [(4,)])
    assert job.recent().isEmpty()


def test_impression_stays_pending_for_clicks_within_allowed_lateness(folder):
    runner = MicroBatchRunner(folder, UnclickedJob, both_feeds)
    impressions = [
        impression(1, 0, "a", 0),
        impression(2, 0, "b", 0),
        impression(3, 600_000, "", 0),
    ]
    assert runner.feed(ad_impressions=impressions).results().isEmpty()
    job = runner.feed(
        ad_clicks=[click(1, 600_000, "a", 300_000), click(2, 600_001, "b", 300_001)]
    )
    assert_same_rows(job.results().select("seq"), [(2,)])


def test_deduplication_state_expires_five_minutes_after_retained_click(folder):
    runner = MicroBatchRunner(folder, DedupeJob, lambda stream: stream("ad_clicks"))
    runner.feed(ad_clicks=[click(1, 0, "a", 0), click(2, 0, "b", 0)])
    runner.feed(ad_clicks=[click(1, 0, "a", 0), click(3, 299_999, "a", 0)])
    job = runner.feed(ad_clicks=[click(4, 300_000, "a", 0)])
    assert_same_rows(job.clean_clicks().select("seq"), [(1,), (2,), (4,)])
    assert_same_rows(job.memory().select("seq"), [(4,)])


def test_sessions_merge_on_late_click_and_are_evicted_when_closed(folder):
    runner = MicroBatchRunner(
        folder, ClickBurstsJob, lambda stream: stream("ad_clicks")
    )
    assert (
        runner.feed(ad_clicks=[click(1, 0, "a", 0), click(2, 359_999, "a", 119_998)])
        .bursts()
        .isEmpty()
    )
    expected_bursts = [("a", START_MS, START_MS + 119_998, 3)]
    job = runner.feed(
        ad_clicks=[click(3, 359_999, "a", 59_999), click(4, 360_000, "a", 119_998)]
    )
    assert_same_rows(job.bursts(), expected_bursts)
    job = runner.feed(ad_clicks=[click(5, 479_998, "a", 179_998)])
    assert_same_rows(job.closed_bursts(), expected_bursts)
    assert job.open_runs().isEmpty()


def test_closed_hourly_windows_are_evicted_from_state_store(folder):
    runner = MicroBatchRunner(
        folder, AppWindowsJob, lambda stream: stream("ad_impressions")
    )
    last_open_ms = HOUR_MS + 299_999
    runner.feed(
        ad_impressions=[
            impression(1, 0, "a", 0),
            impression(2, last_open_ms, "b", last_open_ms),
        ]
    )
    runner.feed(
        ad_impressions=[
            impression(3, last_open_ms, "a", HOUR_MS - 1),
            impression(4, last_open_ms + 1, "b", last_open_ms + 1),
        ]
    )
    simulate_crash_before_last_commit(folder, "checkpoint/commits")
    job = runner.run()
    assert_same_rows(job.closed_hours(), [("app", START_MS, 2, 1, 2.0)])
    assert_same_rows(
        job.hours(),
        [("app", START_MS, 2, 1, 2.0), ("app", START_MS + HOUR_MS, 2, 1, 2.0)],
    )


def test_path_unsupported_by_state_reader_fails_fast(folder):
    with pytest.raises(ValueError, match="space"):
        AppWindowsJob(folder / "with space")


def test_outlier_timestamp_reranks_only_affected_windows(folder):
    def make_ad(hour_ms: int) -> tuple:
        return str(hour_ms), "ad", "", 0.0, "", "", 0, hour_ms

    runner = MicroBatchRunner(
        folder,
        lambda job_folder: TrendingJob(job_folder, hours=1),
        lambda stream: stream("ad_index"),
    )
    runner.feed(ad_index=[make_ad(START_MS)])
    job = runner.feed(ad_index=[make_ad(HOUR_MS), make_ad(START_MS + HOUR_MS)])
    written_df = folder.spark.read.parquet(
        f"{folder.path}/parts/trending_ads/*"
    ).select("window_ms", "batch_id")
    assert_same_rows(written_df, [(START_MS, 0), (HOUR_MS, 1), (START_MS + HOUR_MS, 1)])
    assert job.leaders().count() == 3


def test_trending_ads_are_reranked_on_late_data(folder):
    def make_ad(ad_id: str, hour: int) -> tuple:
        return f"{ad_id}{hour}", ad_id, "", 0.0, "", "", 0, START_MS + hour * HOUR_MS

    runner = MicroBatchRunner(
        folder,
        lambda job_folder: TrendingJob(job_folder, hours=2, places=1),
        lambda stream: stream("ad_index"),
    )
    runner.feed(
        ad_index=[make_ad("a", 0), make_ad("b", 0), make_ad("a", 2), make_ad("c", 9)]
    )
    job = runner.feed(ad_index=[make_ad("b", 1)])
    expected = {
        -1: ("a", 1),
        0: ("b", 2),
        1: ("a", 1),
        2: ("a", 1),
        8: ("c", 1),
        9: ("c", 1),
    }
    assert_same_rows(
        job.leaders(),
        [(START_MS + hour * HOUR_MS, 1, *top_ad) for hour, top_ad in expected.items()],
    )


def test_throughput_aggregates_across_out_of_order_batches(folder):
    runner = MicroBatchRunner(
        folder,
        ThroughputJob,
        lambda stream: stream("click_topic").selectExpr("*", "'click' AS topic"),
    )
    runner.feed(click_topic=[(1, 2999, b"abc"), (9, 3000, b"")])
    job = runner.feed(click_topic=[(5, 0, None)])
    assert_same_rows(
        job.progress(), [("click", 0, 2, 3, 5, 1), ("click", 3000, 1, 0, 9, 9)]
    )


def test_intake_alert_clears_when_hourly_error_rate_drops(folder):
    runner = MicroBatchRunner(
        folder, IntakeErrorsJob, lambda stream: stream("http_requests")
    )
    assert (
        runner.feed(http_requests=[(0, START_MS, "GET", "/", None)])
        .hours()
        .first()
        .alert
    )
    job = runner.feed(
        http_requests=[
            (seq, START_MS, "PUT", "/events/click", '{"requestId":1}')
            for seq in range(1, 10)
        ]
    )
    assert_same_rows(job.hours(), [(START_MS, 9, 1, 0, 0, 0, 0.1, False)])
