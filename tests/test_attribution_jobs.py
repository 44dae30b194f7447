"""Test the attribution jobs against a brute-force reference implementation that performs every lookup."""

import datetime
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from adstitch.operators.intake import EMPTY_KEY
from adstitch.operators.skew import ROWS_PER_SAMPLE_SETTING
from adstitch.plans.attribution import batch, live
from adstitch.plans.maintenance.tables import backfill_ad_index, compact_click_topic
from adstitch.plans.monitoring.streams import stream_dedupe_clicks
from adstitch.session import configured
from adstitch.streaming.attribution import AttributionJob
from adstitch.streaming.nightly import NightlyJob
from tests import brute_force
from tests.brute_force import sort_by_arrival, get_latest_impressions
from tests.odd_data import DAY_MS
from tests.support import assert_same_rows, read_rows, write_tables

TOPICS = ("impression_topic", "click_topic")
FEEDS = ("ad_impressions", "ad_clicks")


def read_topic_events(data_dir: str) -> list[list]:
    return [
        brute_force.usable_topic_events(kind, read_rows(data_dir, f"{kind}_topic"))
        for kind in brute_force.FIELD_TYPES
    ]


def read_feed_events(data_dir: str) -> list[list]:
    return [
        brute_force.usable_feed_events(kind, read_rows(data_dir, f"ad_{kind}s"))
        for kind in brute_force.FIELD_TYPES
    ]


def end_ms(data_dir: str, *tables: str) -> int:
    return max(row[1] for name in tables for row in read_rows(data_dir, name))


def read_impression_store(data_dir: str) -> dict:
    return brute_force.stored(read_rows(data_dir, "impression_store"))


def index(data_dir: str) -> dict:
    return brute_force.indexed(read_rows(data_dir, "ad_index"))


def build_expected_ads(impressions: dict, clicks) -> dict:
    pairs = [
        (impressions[click.request_id], click)
        for click in sort_by_arrival(clicks)
        if click.request_id in impressions
    ]
    return {
        click.request_id: (*impression[2:], click.time)
        for impression, click in pairs
        if click.time >= impression.time
    }


def test_store_impressions(spark, data_dir):
    expected_store = read_impression_store(data_dir) | get_latest_impressions(
        read_topic_events(data_dir)[0]
    )
    assert_same_rows(
        live.store_impressions(spark, data_dir),
        [impression[2:] for impression in expected_store.values()],
    )


def test_index_clicks(spark, data_dir):
    expected = index(data_dir) | build_expected_ads(
        read_impression_store(data_dir), read_topic_events(data_dir)[1]
    )
    assert_same_rows(live.index_clicks(spark, data_dir), expected.values())


def test_stream_attribution(spark, data_dir, tmp_path):
    results = brute_force.simulate_slots(
        *read_topic_events(data_dir),
        end_ms(data_dir, *TOPICS),
        read_impression_store(data_dir),
    )
    ads = index(data_dir) | brute_force.ads(results)
    expected_store = read_impression_store(data_dir) | get_latest_impressions(
        read_topic_events(data_dir)[0]
    )
    assert_same_rows(
        live.stream_attribution(spark, data_dir, output=str(tmp_path)), ads.values()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/ads"), ads.values())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/impressions"),
        [impression[2:] for impression in expected_store.values()],
    )


def test_stream_resume(spark, data_dir):
    results = brute_force.simulate_slots(
        *read_topic_events(data_dir),
        end_ms(data_dir, *TOPICS),
        read_impression_store(data_dir),
    )
    expected = {
        record[0]: ("rejected", None) for record in read_rows(data_dir, "click_topic")
    }
    expected |= {
        r.click.seq: (r.outcome, r.impression and r.impression.time) for r in results
    }
    assert_same_rows(
        live.stream_resume(spark, data_dir),
        [(seq, *outcome) for seq, outcome in expected.items()],
    )


def test_stream_retry_clicks_with_custom_interval_and_ttl(spark, odd_dir):
    results = brute_force.simulate_slots(
        *read_feed_events(odd_dir), end_ms(odd_dir, *FEEDS), slot_ms=5000, ttl_ms=60_000
    )
    assert {result.outcome for result in results} == {
        "attributed",
        "invalid",
        "expired",
        "pending",
    }
    assert_same_rows(
        live.stream_retry_clicks(spark, odd_dir, interval_ms=5000, ttl_ms=60_000),
        [
            (
                r.click.seq,
                *r.click[2:],
                r.outcome,
                r.attempts,
                r.impression and r.impression.seq,
            )
            for r in results
        ],
    )


def build_expected_ads_from_requests(data_dir: str) -> list[tuple]:
    accepted = {kind: [] for kind in brute_force.FIELD_TYPES}
    for request in read_rows(data_dir, "http_requests"):
        kind, outcome, values = brute_force.screen(request)
        if outcome == "accepted":
            accepted[kind].append(brute_force.RECORD_TYPES[kind](*request[:2], *values))
    results = brute_force.simulate_slots(
        *accepted.values(), end_ms(data_dir, "http_requests")
    )
    return list(brute_force.ads(results).values())


def test_requests_to_ads(spark, data_dir):
    assert_same_rows(
        live.requests_to_ads(spark, data_dir),
        build_expected_ads_from_requests(data_dir),
    )


@pytest.mark.usefixtures("as_if_large")
def test_requests_to_ads_resumes_after_crash_between_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    run_batch = AttributionJob.run_batch

    def crash_in_second_batch(job, batch, batch_id):
        assert batch_id != 1, "made to fail"
        run_batch(job, batch, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(AttributionJob, "run_batch", crash_in_second_batch)
        live.requests_to_ads(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(
        live.requests_to_ads(spark, odd_dir, output=str(tmp_path)),
        build_expected_ads_from_requests(odd_dir),
    )
    assert spark.read.parquet(str(tmp_path / "intake" / "logs")).count() == len(
        read_rows(odd_dir, "http_requests")
    )


def test_wall_clock_service_processes_small_backlog_in_one_batch(spark, data_dir):
    impressions, clicks = read_topic_events(data_dir)
    expected = index(data_dir) | build_expected_ads(
        read_impression_store(data_dir) | get_latest_impressions(impressions), clicks
    )
    assert_same_rows(
        live.stream_attribution_wall_clock(spark, data_dir, interval_ms=1000),
        expected.values(),
    )


def test_backfill_resumes_after_last_completed_day(spark, odd_dir, tmp_path):
    results = brute_force.simulate_slots(
        *read_feed_events(odd_dir),
        end_ms(odd_dir, *FEEDS),
        read_impression_store(odd_dir),
        slot_ms=DAY_MS,
    )

    def build_index_before(day: int) -> list[tuple]:
        attributed = [
            result
            for result in results
            if result.outcome == "attributed" and result.slot < day
        ]
        dates = {
            r.click.request_id: datetime.date(1970, 1, 1) + datetime.timedelta(r.slot)
            for r in attributed
        }
        return [
            (*ad, dates.get(ad[0]))
            for ad in (index(odd_dir) | brute_force.ads(attributed)).values()
        ]

    cutoff_day = results[len(results) // 2].slot
    partial_df = backfill_ad_index(
        spark, odd_dir, output=str(tmp_path), before_ms=cutoff_day * DAY_MS + 1
    )
    assert_same_rows(partial_df, build_index_before(cutoff_day))
    for _ in range(2):
        assert_same_rows(
            backfill_ad_index(spark, odd_dir, output=str(tmp_path)),
            build_index_before(10**6),
        )


@pytest.mark.parametrize("rows_per_draw", ["1", "10000"])
def test_backfill_handles_nulls_duplicates_and_fully_rejected_day(
    spark, tmp_path, folder, rows_per_draw
):
    impressions = [
        (1, 5, "a", *[None] * 6),
        (2, 6, None, *[None] * 6),
        (3, DAY_MS, "", "ad", "", 1.0, "", "", 1),
    ]
    clicks = [
        (1, 7, "a", None),
        (2, DAY_MS, None, 3),
        (3, None, "a", 9),
        (4, 8, "orphan", 8),
    ]
    data_dir = write_tables(
        tmp_path / "data", ad_impressions=impressions * 5, ad_clicks=clicks * 5
    )
    with configured(spark, {ROWS_PER_SAMPLE_SETTING: rows_per_draw}):
        ads_df = backfill_ad_index(spark, data_dir, output=folder.path)
    assert_same_rows(
        ads_df, [("a", "", "", 0.0, "", "", 0, 0, datetime.date(1970, 1, 1))]
    )
    job = NightlyJob(folder)
    assert_same_rows(
        job.clicks().select("seq", "outcome"), [(1, "attributed"), (4, "expired")]
    )
    rejected = [
        ("impression", 2, EMPTY_KEY),
        ("impression", 3, EMPTY_KEY),
        ("click", 2, EMPTY_KEY),
    ]
    assert_same_rows(job.quarantine().select("kind", "seq", "rejected"), rejected * 5)


@pytest.fixture
def patchy_dir(spark, tmp_path):
    """Yield a directory of feeds with nulls and five copies of each row, sampled as if they were large."""
    impressions = [
        (1, 5, "a", *[None] * 6),
        (2, 6, None, *[None] * 6),
        (3, 9000, "b", "ad", "", 2.5, "", "", 1),
    ]
    clicks = [
        (1, 7, "a", None),
        (2, 8, None, 3),
        (3, 8, "", 3),
        (4, 10, "b", 9),
        (5, 11, "orphan", 9),
    ]
    with configured(spark, {ROWS_PER_SAMPLE_SETTING: "1"}):
        yield write_tables(
            tmp_path / "data", ad_impressions=impressions * 5, ad_clicks=clicks * 5
        )


def test_stream_ad_spend_handles_nulls_and_duplicates(spark, patchy_dir):
    assert_same_rows(
        live.stream_ad_spend(spark, patchy_dir), [("", 1, 0.0), ("ad", 1, 2.5)]
    )


def test_stream_cached_match_handles_nulls_and_duplicates(spark, patchy_dir):
    expected = [
        (1, "a", "attributed", 1, 0),
        (4, "b", "attributed", 3, 8990),
        (5, "orphan", "pending", None, None),
    ]
    assert_same_rows(live.stream_cached_match(spark, patchy_dir), expected)


def test_replay_topics(spark, data_dir, tmp_path):
    impressions, clicks = read_topic_events(data_dir)
    latest_impressions = get_latest_impressions(impressions)
    ads = build_expected_ads(latest_impressions, clicks)
    expected = {
        request_id: (*impression[2:], None)
        for request_id, impression in latest_impressions.items()
    } | ads
    assert_same_rows(
        batch.replay_topics(spark, data_dir, output=str(tmp_path)), expected.values()
    )

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    early_clicks = [
        (c.seq,)
        for c in clicks
        if c.request_id in latest_impressions
        and c.time < latest_impressions[c.request_id].time
    ]
    record_count = sum(len(read_rows(data_dir, name)) for name in TOPICS)
    assert_same_rows(read_output("ads"), ads.values())
    assert_same_rows(read_output("invalid_clicks").select("seq"), early_clicks)
    assert_same_rows(
        read_output("unmatched_clicks"),
        [click for click in clicks if click.request_id not in latest_impressions],
    )
    assert read_output("quarantine").count() == record_count - len(impressions) - len(
        clicks
    )


def test_requeue_clicks(spark, data_dir):
    impressions, clicks = read_topic_events(data_dir)
    known_impressions = read_impression_store(data_dir) | get_latest_impressions(
        impressions
    )
    now_ms = end_ms(data_dir, *TOPICS)

    def get_outcome(click) -> tuple:
        return (
            ("retry", brute_force.encode(click[2:]).hex())
            if click.time + 300_000 > now_ms
            else ("expired", None)
        )

    expected = [
        (click.seq, *click[2:], *get_outcome(click))
        for click in clicks
        if click.request_id not in known_impressions
    ]
    assert_same_rows(batch.requeue_clicks(spark, data_dir), expected)


def test_compact_click_topic(spark, data_dir, tmp_path):
    clicks_by_key = defaultdict(list)
    for click in sort_by_arrival(read_topic_events(data_dir)[1]):
        clicks_by_key[click[2:]].append(click)
    expected = [
        (*key, *c[0][:2], len(c), c[-1].arrival_ms - c[0].arrival_ms)
        for key, c in clicks_by_key.items()
    ]
    assert_same_rows(
        compact_click_topic(spark, data_dir, output=str(tmp_path)), expected
    )
    first_arrival_seqs = {group[0].seq for group in clicks_by_key.values()}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "click_log")).select(
            "seq", "arrival_ms", "payload"
        ),
        [
            record
            for record in read_rows(data_dir, "click_topic")
            if record[0] in first_arrival_seqs
        ],
    )


def test_stream_dedupe_clicks(spark, data_dir):
    assert_same_rows(
        stream_dedupe_clicks(spark, data_dir),
        brute_force.without_resends(read_feed_events(data_dir)[1]),
    )
