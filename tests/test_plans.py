"""Tests for the number of scans, shuffles and Python UDF evaluations in plans for large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION, EVENT_TYPES
from adstitch.operators import skew
from adstitch.operators.attribution import attribute, build_impression_store
from adstitch.operators.intake import validate_requests, with_payloads
from adstitch.plans import inputs
from adstitch.plans.attribution.live import stream_ad_spend, stream_cached_match
from adstitch.plans.audits.quality import audit_repeated_requests
from adstitch.plans.maintenance.repairs import reconcile_live_and_batch
from adstitch.plans.maintenance.tables import backfill_ad_index
from adstitch.session import configured
from adstitch.sources.outputs import materialize
from adstitch.sources.tables import BATCH_BYTES_SETTING, read_table
from adstitch.streaming import nightly
from adstitch.streaming.attribution import ClickedRequests
from adstitch.streaming.spend import SpendJob
from tests.odd_data import DAY_MS
from tests.support import assert_same_rows, physical_plan, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def attributed_ads(spark, data_dir):
    return attribute(
        inputs.read_usable_clicks(spark, data_dir),
        build_impression_store(inputs.read_usable_impressions(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "job, scans",
    [(attributed_ads, 1), (audit_repeated_requests, 2), (reconcile_live_and_batch, 2)],
)
def test_hot_key_does_not_add_impression_scans(spark, odd_dir, monkeypatch, job, scans):
    plans = []

    def materialize_spy(df, *layout):
        plans.append(physical_plan(df))
        return materialize(df, *layout)

    monkeypatch.setattr(skew, "materialize", materialize_spy)
    plans.append(physical_plan(job(spark, odd_dir)))
    assert skew.find_hot_keys(inputs.read_usable_clicks(spark, odd_dir))
    assert len(re.findall(r"FileScan .*/ad_impressions", "".join(plans))) == scans


def test_filtering_to_clicked_requests_avoids_partition_skew(spark):
    request_id_expr = "CASE id % 4 WHEN 0 THEN string(id) WHEN 1 THEN 'unclicked flood' ELSE 'flood' END AS request_id"
    impressions = spark.range(800, numPartitions=8).selectExpr(
        "id AS seq", request_id_expr
    )
    clicks = spark.createDataFrame(
        [("flood",), ("flood",), ("4",), ("4",), ("orphan",)], "request_id string"
    )
    filtered_df = ClickedRequests.measure(clicks).narrow(impressions)
    assert_same_rows(
        filtered_df, [(4, "4"), *[(seq, "flood") for seq in range(800) if seq % 4 > 1]]
    )
    assert (
        filtered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_backfill_lookup_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    partition_counts = []

    def materialize_spy(df, *layout):
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(request_id#\d+, \S+, (\d+)\)", physical_plan(df)
                ),
            )
        )
        return materialize(df, *layout)

    monkeypatch.setattr(nightly, "materialize", materialize_spy)
    for size in (100, 400):
        data_dir = write_tables(
            tmp_path / str(size),
            ad_impressions=[
                (seq, 1, f"{seq:03}", "", "", 1.0, "", "", 1) for seq in range(size)
            ],
            ad_clicks=[(seq, 2, f"{seq:03}", 2) for seq in range(size)],
        )
        with configured(spark, {skew.TASK_BYTES_SETTING: "6000"}):
            ads = backfill_ad_index(spark, data_dir)
        assert_same_rows(
            ads.select("request_id", "click_time"),
            [(f"{seq:03}", 2) for seq in range(size)],
        )
    small_input_partitions, large_input_partitions = partition_counts
    assert large_input_partitions >= 3 * small_input_partitions


def with_row_counter(df, counter):
    """Return `df` instrumented to increment `counter` each time a row is computed."""

    def increment_counter(_):
        counter.add(1)
        return True

    return df.filter(F.udf(increment_counter, "boolean").asNondeterministic()("seq"))


@pytest.fixture
def flooded_dir(tmp_path) -> str:
    """Write two days of 50 impressions each. Half share a hot request ID; it and one other ID are clicked."""
    impressions = [
        (
            seq,
            seq // 50 * DAY_MS + seq,
            "flood" if seq % 2 else str(seq),
            f"ad {seq}",
            "",
            1.0,
            "",
            "",
            1,
        )
        for seq in range(100)
    ]
    clicks = [(1, 100, "4", 2), (2, DAY_MS + 100, "flood", 2)]
    return write_tables(tmp_path / "data", ad_impressions=impressions, ad_clicks=clicks)


def test_backfill_measures_and_filters_feeds_once(spark, flooded_dir, folder):
    read_counters = {
        event_type: spark.sparkContext.accumulator(0) for event_type in EVENT_TYPES
    }
    job = nightly.NightlyJob(folder)
    with configured(spark, {skew.BROADCAST_SETTING: "1000"}):
        job.catch_up(
            {
                event_type: with_row_counter(
                    inputs.read_raw_feed(spark, flooded_dir, event_type),
                    read_counters[event_type],
                )
                for event_type in EVENT_TYPES
            }
        )
    assert_same_rows(
        job.ads().select("request_id", "ad_id"), [("4", "ad 4"), ("flood", "ad 99")]
    )
    # Each feed is scanned to measure, filter and copy it by day. Clicks are also sampled, aggregated and looked up.
    assert read_counters[IMPRESSION].value == 3 * 100
    assert read_counters[CLICK].value <= 6 * 2


@pytest.fixture
def narrowed_impressions(spark, monkeypatch):
    """Count the impressions output by unbucketed `ClickedRequests.narrow` calls, with input read as one batch."""
    counter = spark.sparkContext.accumulator(0)
    original_narrow = ClickedRequests.narrow

    def narrow_spy(clicked_requests, df, buckets=None):
        filtered_df = original_narrow(clicked_requests, df, buckets)
        return filtered_df if buckets else with_row_counter(filtered_df, counter)

    monkeypatch.setattr(ClickedRequests, "narrow", narrow_spy)
    with configured(spark, {BATCH_BYTES_SETTING: str(2**20)}):
        yield counter


def test_stream_ad_spend_filters_batch_once(spark, flooded_dir, narrowed_impressions):
    assert_same_rows(
        stream_ad_spend(spark, flooded_dir), [("ad 4", 1, 1.0), ("ad 99", 1, 1.0)]
    )
    assert narrowed_impressions.value == 51


def test_stream_cached_match_filters_batch_once_and_unpersists(
    spark, flooded_dir, narrowed_impressions
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with configured(spark, {skew.BROADCAST_SETTING: "1000"}):
        clicks = stream_cached_match(spark, flooded_dir)
    assert_same_rows(
        clicks, [(1, "4", "attributed", 4, 0), (2, "flood", "attributed", 99, 0)]
    )
    assert narrowed_impressions.value == 51
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_intake_plan_has_single_python_udf_evaluation(spark, odd_dir):
    records = with_payloads(
        validate_requests(read_table(spark, odd_dir, "http_requests"))
    )
    assert physical_plan(records).count("ArrowEvalPython") == 1


def test_keyed_state_tables_preserve_bucketing_and_avoid_shuffles(
    spark, odd_dir, folder
):
    stream_ad_spend(spark, odd_dir, output=folder.path)
    job = SpendJob(folder, buckets=999)
    parts = job.state.last_commit().parts
    assert len(parts["ads"]) > 1 and len(parts["impressions"]) > 1
    assert "Exchange" not in physical_plan(job.impressions())
    request_ids = [row.request_id for row in job.impressions().collect()]
    assert len(request_ids) == len(set(request_ids))

    clicks = job.clicks().filter("outcome = 'attributed'")
    for df in (job.ads(), job.changes(clicks, ClickedRequests.measure(clicks))):
        plan = physical_plan(df)
        assert "Bucketed: true" in plan and not _shuffles_bucketed_scan_before_join(
            plan
        )


def _shuffles_bucketed_scan_before_join(plan: str) -> bool:
    """Return whether any bucketed scan in the plan feeds an Exchange before reaching a join."""
    ancestors = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            *((level, node) for level, node in ancestors if level < depth),
            (depth, line),
        ]
        exchanges_and_joins = [
            node for _, node in ancestors if "Exchange" in node or "Join" in node
        ]
        if (
            "Bucketed: true" in line
            and exchanges_and_joins
            and "Exchange" in exchanges_and_joins[-1]
        ):
            return True
    return False
