"""Edge-case tests for audits and reports, using small inputs and hand-computed expected results."""

import math

from adstitch.plans.attribution.tuning import measure_retry_backlog
from adstitch.plans.audits import timing
from adstitch.plans.estimates.sketches import approx_click_delay_quantiles
from adstitch.plans.maintenance.tables import (
    RETENTION_AS_OF_MS,
    expire_impressions,
    build_impression_history,
)
from adstitch.plans.reports.prices import app_cost_percentiles
from adstitch.plans.reports.titles import search_ads
from tests.odd_data import DAY_MS
from tests.support import assert_same_rows, write_tables

HOUR_MS = 3_600_000


def impression(
    seq: int,
    arrival_ms: int,
    request_id: str | None,
    cost: float | None = 1.0,
    app_id: str = "app",
) -> tuple:
    return seq, arrival_ms, request_id, "ad", "", cost, app_id, "", 0


def test_retry_backlog_counts_click_in_each_slot_that_requeues_it(spark, tmp_path):
    clicks = [
        (1, HOUR_MS - 6000, "found in its fourth slot", HOUR_MS),
        (2, HOUR_MS - 1, "deadline at the end of its slot", HOUR_MS - 300_000),
        (3, HOUR_MS - 1, "deadline just after it", HOUR_MS - 299_999),
    ]
    impressions = [impression(1, HOUR_MS + 3000, "found in its fourth slot")]
    data_dir = write_tables(
        tmp_path, ad_impressions=impressions, ad_clicks=[*clicks, clicks[0]]
    )
    assert_same_rows(
        measure_retry_backlog(spark, data_dir),
        [(0, 3, 2, HOUR_MS - 3000), (HOUR_MS, 1, 1, HOUR_MS)],
    )


def test_outage_requires_gap_over_five_minutes_and_has_exclusive_bounds(
    spark, tmp_path
):
    impressions = [
        impression(seq, arrival_ms, None)
        for seq, arrival_ms in enumerate([0, 300_000, 600_001])
    ]
    clicks = [
        (seq, arrival_ms, "r", 0)
        for seq, arrival_ms in enumerate([300_000, 300_001, 600_000, 600_001])
    ]
    data_dir = write_tables(
        tmp_path, ad_impressions=impressions, ad_clicks=[*clicks, clicks[1]]
    )
    assert_same_rows(
        timing.audit_feed_outages(spark, data_dir),
        [("impression", 300_000, 600_001, 300_001, 2)],
    )


def test_history_adds_version_for_reverted_values_but_not_duplicates(spark, tmp_path):
    cost_updates = [
        (9, 10, 0.0),
        (2, 20, None),
        (3, 30, math.nan),
        (4, 30, math.nan),
        (5, 30, 0.0),
        (5, 30, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            impression(seq, arrival_ms, "r", cost)
            for seq, arrival_ms, cost in cost_updates
        ],
    )
    history = build_impression_history(spark, data_dir).select(
        "version", "records", "valid_from_ms", "valid_to_ms"
    )
    assert_same_rows(history, [(1, 2, 10, 30), (2, 2, 30, 30), (3, 1, 30, None)])


def test_cost_percentiles_use_nearest_rank(spark, tmp_path):
    costs = [
        1.0,
        1.0,
        1.0,
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
        40.0,
        40.5,
        0.0,
        -1.0,
        math.inf,
        None,
    ]
    impressions = [
        impression(seq, 5, f"r{seq}", cost) for seq, cost in enumerate(costs)
    ]
    impressions += [
        impression(90, 4, "r0", 1e6),
        impression(91, 5, "free", 0.0, app_id=""),
    ]
    assert_same_rows(
        app_cost_percentiles(spark, write_tables(tmp_path, ad_impressions=impressions)),
        [("app", 10, 4, 2.0, 40.0, 40.5, 1), ("", 0, 1, None, None, None, 0)],
    )


def test_search_computes_bm25_over_titles_with_terms(spark, tmp_path):
    titles = {
        "both": "Winter-BOOTS, boots!",
        "one": "winter",
        "neither": "bootstrap sales",
        "signs": "?!",
        "null": None,
    }
    index_rows = [
        (request_id, "ad", title, 1.0, "", "", 0, 0)
        for request_id, title in titles.items()
    ]
    winter_idf = math.log(1 + 1.5 / 2.5)
    boots_idf = math.log(1 + 2.5 / 1.5)
    assert_same_rows(
        search_ads(spark, write_tables(tmp_path, ad_index=index_rows)),
        [
            (
                "winter boots",
                "both",
                2,
                winter_idf * 2.2 / 2.65 + boots_idf * 4.4 / 3.65,
            ),
            ("winter boots", "one", 1, winter_idf * 2.2 / 1.75),
        ],
    )


def test_retention_keeps_row_at_cutoff_and_counts_lost_cost_once(spark, tmp_path):
    cutoff_ms = RETENTION_AS_OF_MS - 7 * DAY_MS
    rows = [("kept", 1.0, "app", cutoff_ms), ("old", 2.5, "app", cutoff_ms - 1)]
    rows += [("undated", math.inf, "app", None), ("other", 1.0, None, cutoff_ms)]
    store_rows = [
        (request_id, "ad", "", cost, app_id, "", event_time)
        for request_id, cost, app_id, event_time in rows
    ]
    click_times = [
        ("kept", cutoff_ms),
        ("old", cutoff_ms - 2),
        ("old", cutoff_ms - 1),
        ("old", cutoff_ms - 1),
        ("undated", None),
    ]
    clicks = [(seq, 0, *click) for seq, click in enumerate(click_times)]
    data_dir = write_tables(
        tmp_path, impression_store=store_rows, ad_clicks=[*clicks, clicks[2]]
    )
    assert_same_rows(
        expire_impressions(spark, data_dir),
        [("app", 1, 2, 3, 2, 2.5), ("", 1, 0, 0, 0, 0.0)],
    )


def test_pairing_delay_and_rate_audits_use_first_arrival(spark, tmp_path):
    impression_arrivals = {
        "tie": [7],
        "soon": [0, 9000],
        "slow": [0],
        "early": [60_999],
        "unclicked": [60_000],
        "": [1],
        None: [1],
    }
    click_arrivals = {
        "tie": [7],
        "soon": [5000],
        "slow": [5001, 5002],
        "early": [59_999],
        "orphan": [119_999],
        "": [2],
    }

    def enumerate_arrivals(arrivals: dict) -> enumerate:
        return enumerate(
            (arrival_ms, request_id)
            for request_id in arrivals
            for arrival_ms in arrivals[request_id]
        )

    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            impression(seq, *event)
            for seq, event in enumerate_arrivals(impression_arrivals)
        ],
        ad_clicks=[
            (seq, *event, 0) for seq, event in enumerate_arrivals(click_arrivals)
        ],
    )
    assert_same_rows(
        timing.audit_pairing(spark, data_dir),
        [
            ("in_order", 3, 3 / 6),
            ("click_first", 1, 1 / 6),
            ("impression_only", 1, 1 / 6),
            ("click_only", 1, 1 / 6),
        ],
    )
    assert_same_rows(
        timing.audit_completion_delay(spark, data_dir),
        [
            ("in_order", 3, 0, 10_001 / 3, 5001, 1),
            ("click_first", 1, 1000, 1000.0, 1000, 1),
        ],
    )
    assert_same_rows(
        timing.audit_request_rate(spark, data_dir),
        [(0, 4, 4 / 60), (60_000, 2, 2 / 60)],
    )


def test_quantiles_beyond_double_precision_return_observed_delays(spark, tmp_path):
    click_time_ns = 1_741_000_000_000_012_345
    clicks = [(1, 0, "a", 5), (2, 0, "b", click_time_ns), (3, 0, "c", 2**63 - 1)]
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            impression(seq, 0, request_id) for seq, _, request_id, _ in clicks
        ],
        ad_clicks=clicks,
    )
    assert_same_rows(
        approx_click_delay_quantiles(spark, data_dir),
        [("app", 3, click_time_ns, 2**63 - 1, 2**63 - 1)],
    )
