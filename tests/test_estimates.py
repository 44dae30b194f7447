"""Test that approximate results stay within their error bounds relative to the exact results."""

import itertools
import math
from collections import Counter, defaultdict

from adstitch.plans.estimates import hashing, sketches
from tests import brute_force
from tests.odd_data import DAY_MS, START_MS
from tests.support import assert_same_rows, read_rows, collect_tuples, write_tables


def count_request_ids(data_dir: str, event_type: str) -> Counter:
    return Counter(row[2] for row in read_rows(data_dir, f"ad_{event_type}s") if row[2])


def events(data_dir: str, event_type: str) -> list:
    return brute_force.usable_feed_events(
        event_type, read_rows(data_dir, f"ad_{event_type}s")
    )


def check_reach(spark, data_dir: str) -> None:
    impressions_by_ad = defaultdict(list)
    for impression in events(data_dir, "impression"):
        impressions_by_ad[impression.ad_id].append(impression)
    estimates = collect_tuples(sketches.approx_ad_reach(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(impressions_by_ad)
    for ad_id, num_days, num_requests, num_apps in estimates:
        assert num_days == len(
            {impression.arrival_ms // DAY_MS for impression in impressions_by_ad[ad_id]}
        )
        assert math.isclose(
            num_requests,
            len({i.request_id for i in impressions_by_ad[ad_id]}),
            rel_tol=0.04,
            abs_tol=1,
        )
        assert math.isclose(
            num_apps,
            len({i.app_id for i in impressions_by_ad[ad_id]} - {""}),
            rel_tol=0.04,
            abs_tol=1,
        )


def check_match_rate(spark, data_dir: str) -> None:
    ids_by_day = defaultdict(lambda: (set(), set()))
    for type_index, event_type in enumerate(brute_force.FIELD_TYPES):
        for event in events(data_dir, event_type):
            ids_by_day[event.arrival_ms // DAY_MS][type_index].add(event.request_id)
    estimates = sorted(collect_tuples(sketches.approx_match_rate(spark, data_dir)))
    for day, (_, num_impressions, num_clicks, num_matched, rate) in zip(
        sorted(ids_by_day), estimates, strict=True
    ):
        impression_ids, click_ids = ids_by_day[day]
        assert math.isclose(num_impressions, len(impression_ids), rel_tol=0.04)
        assert math.isclose(num_clicks, len(click_ids), rel_tol=0.04)
        assert abs(num_matched - len(impression_ids & click_ids)) <= 0.03 * len(
            impression_ids | click_ids
        )
        assert num_matched <= min(num_impressions, num_clicks)
        assert rate == (num_matched / num_clicks if num_clicks else None)


def check_hot_requests(spark, data_dir: str) -> None:
    hot_requests = collect_tuples(sketches.approx_hot_requests(spark, data_dir))
    for event_type in brute_force.FIELD_TYPES:
        counts = count_request_ids(data_dir, event_type)
        total = counts.total()
        estimates = {
            row[1]: row[2]
            for row in hot_requests
            if row[0] == event_type and row[3] == total
        }
        assert {
            request_id for request_id, count in counts.items() if count > 0.002 * total
        } <= estimates.keys()
        for request_id, estimate in estimates.items():
            assert (
                counts[request_id]
                >= 0.001 * total
                >= abs(estimate - counts[request_id])
            )


def test_sketches(spark, data_dir):
    check_reach(spark, data_dir)
    check_match_rate(spark, data_dir)
    check_hot_requests(spark, data_dir)


def test_sketches_when_cardinality_exceeds_capacity(spark, tmp_path):
    ids = ["barely hot" if n % 490 == 0 else str(n) for n in range(150_000)]
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            (n, START_MS, id_, "ad", "", 1.0, str(n // 3), "", 0)
            for n, id_ in enumerate(ids[:120_000])
        ],
        ad_clicks=[(n, START_MS, id_, 0) for n, id_ in enumerate(ids[70_000:])],
    )
    test_sketches(spark, data_dir)


def test_click_delay_quantiles(spark, data_dir):
    delays = defaultdict(list)
    for impression, valid_delays in brute_force.requests(
        events(data_dir, "impression"), events(data_dir, "click")
    ):
        if valid_delays:
            delays[impression.app_id].append(min(valid_delays))
    estimates = collect_tuples(sketches.approx_click_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        app_id: len(values) for app_id, values in delays.items()
    }
    for app_id, num_clicked, *quantiles in estimates:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays[app_id])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(delay < value for delay in delays[app_id]) / num_clicked <= q + 0.01
            )
            assert (
                sum(delay <= value for delay in delays[app_id]) / num_clicked
                >= q - 0.01
            )


def test_known_requests(spark, data_dir):
    known = {
        *count_request_ids(data_dir, "impression"),
        *[row[0] for row in read_rows(data_dir, "impression_store")],
    }
    results = collect_tuples(hashing.approx_known_requests(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(
        count_request_ids(data_dir, "click").items()
    )
    assert all(
        maybe_known for request_id, _, maybe_known in results if request_id in known
    )
    false_positive_flags = [
        maybe_known for request_id, _, maybe_known in results if request_id not in known
    ]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def test_sample_keeps_all_events_for_sampled_requests(spark, data_dir, tmp_path):
    impressions = count_request_ids(data_dir, "impression")
    clicks = count_request_ids(data_dir, "click")
    sample_df = hashing.sample_requests(spark, data_dir, output=str(tmp_path))
    sampled_ids = {row[0] for row in collect_tuples(sample_df)}
    assert_same_rows(
        sample_df, [(id_, impressions[id_], clicks[id_]) for id_ in sampled_ids]
    )
    for ids in (impressions.keys(), clicks.keys(), impressions.keys() | clicks.keys()):
        assert (
            abs(len(sampled_ids & ids) - 0.1 * len(ids))
            <= 1.2 * math.sqrt(len(ids)) + 1
        )
    for event_type in brute_force.FIELD_TYPES:
        expected_rows = [
            row
            for row in read_rows(data_dir, f"ad_{event_type}s")
            if row[2] in sampled_ids
        ]
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"{event_type}s")), expected_rows
        )


def test_lookalike_apps(spark, data_dir):
    ads_by_app = defaultdict(set)
    for _, _, _, ad_id, _, _, app_id, *_ in read_rows(data_dir, "ad_impressions"):
        if ad_id and app_id:
            ads_by_app[app_id].add(ad_id)
    expected_pairs = set()
    for a, b in itertools.combinations(
        sorted(app_id for app_id in ads_by_app if len(ads_by_app[app_id]) >= 5), 2
    ):
        intersection_size = len(ads_by_app[a] & ads_by_app[b])
        union_size = len(ads_by_app[a] | ads_by_app[b])
        if 10 * intersection_size >= 7 * union_size:
            expected_pairs.add(
                (a, b, intersection_size, intersection_size / union_size)
            )
    actual_pairs = collect_tuples(hashing.approx_lookalike_apps(spark, data_dir))
    assert (
        expected_pairs
        and len(set(actual_pairs)) == len(actual_pairs)
        and set(actual_pairs) <= expected_pairs
    )
    assert all(similarity < 1 for *_, similarity in expected_pairs - set(actual_pairs))
    assert len(actual_pairs) >= len(expected_pairs) - max(1, len(expected_pairs) // 10)
