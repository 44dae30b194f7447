"""Batch and streaming tests for the attribution rules, with one hand-written case per rule."""

from typing import NamedTuple

import pytest

from adstitch.plans.attribution.batch import attribute_clicks, classify_click_outcomes
from adstitch.plans.attribution.live import stream_retry_clicks
from adstitch.plans.audits.timing import audit_traffic_anomalies
from adstitch.plans.ingest.intake import validate_events
from adstitch.plans.maintenance.repairs import (
    reconcile_live_and_batch,
    recover_expired_clicks,
)
from tests.odd_data import DAY_MS
from tests.support import assert_same_rows, write_tables

END_MS = 899_999


class AttributionCase(NamedTuple):
    """Input events as (arrival time, event time) pairs, and the expected outcome of the last click."""

    impressions: list[tuple[int, int]]
    clicks: list[tuple[int, int]]
    in_batch: str
    in_stream: str
    attempts: int = 1


ATTRIBUTION_CASES = {
    "equal times": AttributionCase(
        [(1000, 1000)], [(1000, 1000)], "attributed", "attributed"
    ),
    "click too early": AttributionCase(
        [(1000, 1000)], [(1000, 999)], "invalid", "invalid"
    ),
    "very old click": AttributionCase(
        [(0, 0)], [(END_MS, 1)], "attributed", "attributed"
    ),
    "click first": AttributionCase(
        [(6000, 1000)], [(2000, 2000)], "attributed", "attributed", 3
    ),
    "last lookup": AttributionCase(
        [(302_999, 500)], [(1000, 1000)], "attributed", "attributed", 101
    ),
    "impression too late": AttributionCase(
        [(303_000, 500)], [(1000, 1000)], "attributed", "expired", 101
    ),
    "deadline ends a slot": AttributionCase([], [(0, 0)], "expired", "expired", 100),
    "deadline is now": AttributionCase(
        [], [(END_MS, END_MS - 300_000)], "expired", "expired"
    ),
    "deadline ends the last slot": AttributionCase(
        [], [(END_MS, 600_000)], "pending", "expired"
    ),
    "still waiting": AttributionCase([], [(END_MS, 600_001)], "pending", "pending"),
    "last click wins": AttributionCase(
        [(0, 0)], [(10, 9), (11, 5)], "attributed", "attributed"
    ),
    "stale overwrite": AttributionCase(
        [(10, 9), (11, 5)], [(12, 7)], "attributed", "attributed"
    ),
    "overwrite after match": AttributionCase(
        [(1, 1), (3000, 3)], [(2, 2)], "invalid", "attributed"
    ),
    "invalid is not retried": AttributionCase(
        [(1, 3), (3000, 1)], [(2, 2)], "attributed", "invalid"
    ),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory) -> str:
    impressions = [
        (arrival_ms, name, "", "", 0.0, "", "", event_time)
        for name, case in ATTRIBUTION_CASES.items()
        for arrival_ms, event_time in case.impressions
    ]
    clicks = [
        (arrival_ms, name, event_time)
        for name, case in ATTRIBUTION_CASES.items()
        for arrival_ms, event_time in case.clicks
    ]
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        ad_impressions=[(-seq, *row) for seq, row in enumerate(impressions)],
        ad_clicks=[(-seq, *row) for seq, row in enumerate(clicks)],
    )


def test_batch_click_outcomes(spark, cases_dir):
    outcomes = (
        classify_click_outcomes(spark, cases_dir)
        .select("request_id", "outcome")
        .distinct()
    )
    assert_same_rows(
        outcomes, [(name, case.in_batch) for name, case in ATTRIBUTION_CASES.items()]
    )


def test_streaming_click_outcomes(spark, cases_dir):
    outcomes = (
        stream_retry_clicks(spark, cases_dir)
        .select("request_id", "outcome", "attempts")
        .distinct()
    )
    assert_same_rows(
        outcomes,
        [
            (name, case.in_stream, case.attempts)
            for name, case in ATTRIBUTION_CASES.items()
        ],
    )


def test_attribution_joins_latest_arrivals_regardless_of_event_time(spark, cases_dir):
    assert_same_rows(
        attribute_clicks(spark, cases_dir).select(
            "request_id", "impression_time", "click_time"
        ),
        [
            (name, case.impressions[-1][1], case.clicks[-1][1])
            for name, case in ATTRIBUTION_CASES.items()
            if case.in_batch == "attributed"
        ],
    )


def test_repair_jobs_detect_stream_batch_mismatches(spark, cases_dir):
    assert_same_rows(
        reconcile_live_and_batch(spark, cases_dir).select("request_id", "difference"),
        [
            ("impression too late", "batch_only"),
            ("invalid is not retried", "batch_only"),
            ("overwrite after match", "live_only"),
        ],
    )
    recovered_df = recover_expired_clicks(spark, cases_dir)
    assert_same_rows(
        recovered_df.select("request_id", "missed_by_ms"), [("impression too late", 0)]
    )


def test_event_time_must_not_exceed_arrival_time(spark, tmp_path):
    clicks = [
        (1, 50, "r", 50),
        (2, 50, "r", 51),
        (3, 50, " ", None),
        (4, 50, None, 0),
        (5, 50, "", 60),
    ]
    assert_same_rows(
        validate_events(spark, write_tables(tmp_path, ad_clicks=clicks)).drop("kind"),
        [
            (1, "accepted", None),
            (2, "future", 1),
            (3, "accepted", None),
            (4, "empty_key", None),
            (5, "future", 10),
        ],
    )


def test_traffic_anomalies_count_empty_hours_as_zero(spark, tmp_path):
    daily_counts = {
        "gone": [10, 0, 10, 0, 10, 0, 10, 0],
        "new": [0, 0, 0, 0, 50, 50, 50, 10],
        "just within": [3, 3, 3, 3, 3, 3, 3, 12],
    }
    arrivals = [
        (day, app_id)
        for app_id, counts in daily_counts.items()
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    rows = [
        (seq, day * DAY_MS, None, None, None, None, app_id, None, None)
        for seq, (day, app_id) in enumerate(arrivals)
    ]
    assert_same_rows(
        audit_traffic_anomalies(spark, write_tables(tmp_path, ad_impressions=rows)),
        [("gone", 7 * DAY_MS, 0, 10, "drop"), ("new", 7 * DAY_MS, 10, 0, "surge")],
    )
