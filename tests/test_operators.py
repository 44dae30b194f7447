"""Test that skew-handling operators return exact results and split hot keys to avoid oversized tasks."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adstitch.functions.times import MAX_TIMESTAMP_MS, elapsed_ms, period, utc_day
from adstitch.operators import bloom, similarity
from adstitch.operators.components import connected_components
from adstitch.operators.resends import deduplicate_clicks
from adstitch.operators.skew import find_hot_keys, lookup, lookup_once
from adstitch.operators.timeline import Timeline
from adstitch.session import configured
from adstitch.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, order_expr: str = "id * 7919 % 1000"):
    """Return a DataFrame of 3,000 rows, a third of which have the key 'hot'."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 != 1 THEN string(id div 3) END AS key"
    return spark.range(3000).selectExpr(
        key_expr, f"{order_expr} AS at", "id", "nullif(id * 31 % 17 div 4, 0) AS value"
    )


def test_time_arithmetic_at_boundary_values(spark):
    times_df = spark.createDataFrame(
        [(-MAX_TIMESTAMP_MS - 1,), (-3000,), (-1,), (0,), (2999,), (MAX_TIMESTAMP_MS,)],
        "t bigint",
    )
    rows = collect_tuples(
        times_df.select(
            "t",
            period("t", 3000),
            elapsed_ms(F.lit(-1), "t"),
            utc_day("t").cast("string"),
        )
    )
    assert [row[1:3] for row in rows] == [
        (t // 3000, min(t + 1, MAX_TIMESTAMP_MS)) for t, *_ in rows
    ]
    assert [row[3] for row in rows] == [
        None,
        "1969-12-31",
        "1969-12-31",
        "1970-01-01",
        "1970-01-01",
        None,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize("table_keys", ["key != '7'", "key != 'hot'"])
@pytest.mark.parametrize("join", [lookup, lookup_once])
def test_lookup_matches_standard_join(spark, join, how, table_keys):
    df = make_skewed_df(spark)
    lookup_df = (
        df.select("key")
        .union(spark.sql("SELECT 'unused'"))
        .distinct()
        .filter(table_keys)
    )
    lookup_df = lookup_df.withColumn("length", F.length("key"))
    assert find_hot_keys(df, "key") == ["hot"]
    assert_same_rows(
        join(df, lookup_df, how, key="key"),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_lookup_keeps_hot_key_distributed_across_partitions(spark):
    df = make_skewed_df(spark)
    joined_df = lookup(df, df.select("key").distinct(), key="key").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined_df.filter("key = 'hot'").select("task").distinct().count()
        == df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("at", ["id * 7919 % 1000", "0L", "if(id % 2 = 0, NULL, id)"])
def test_timeline_matches_window_functions_and_splits_hot_key(spark, at):
    df = make_skewed_df(spark, at)
    value_col = F.col("value")
    id_col = F.col("id")
    timeline = Timeline(df, "key", ["at", "id"])
    window = Window.partitionBy("key").orderBy("at", "id")
    measures = {
        "rank": (timeline.rank(), F.row_number().over(window)),
        "sum": (timeline.running_sum(id_col), F.sum(id_col).over(window)),
        "max": (timeline.running_max(value_col), F.max(value_col).over(window)),
        "known": (timeline.last_known(value_col), F.last(value_col, True).over(window)),
        "previous": (timeline.previous(id_col), F.lag(id_col).over(window)),
        "following": (timeline.following(id_col), F.lead(id_col).over(window)),
        "total": (
            timeline.total(value_col),
            F.sum(value_col).over(Window.partitionBy("key")),
        ),
        "least": (
            timeline.least_by(value_col, -id_col),
            F.min_by(value_col, -id_col).over(Window.partitionBy("key")),
        ),
    }
    result_df = timeline.scan(
        df, **{name: measure for name, (measure, _) in measures.items()}
    )
    expected_df = df.select(
        "id", *[window_expr for _, window_expr in measures.values()]
    )
    assert_same_rows(result_df.select("id", *measures), collect_tuples(expected_df))
    assert (
        result_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 150
    )


def test_timeline_deduplicates_heavily_repeated_rows(spark):
    df = spark.range(3000).selectExpr("'hot' AS key", "if(id % 3 = 0, 5, id) AS at")
    timeline = Timeline(df, "key", ["at"])
    result_df = timeline.scan(df, rank=timeline.rank())
    assert result_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 150
    assert result_df.agg(F.max("rank")).first()[0] == 2000


@pytest.mark.parametrize("span_ms", [500, 5_000, 100_000])
def test_hot_key_clicks_are_deduplicated_exactly_across_blocks(spark, span_ms):
    rng = random.Random(span_ms)
    clicks = [
        brute_force.Click(n, rng.randrange(span_ms), "r", rng.choice([0, 0, 1, n]))
        for n in range(1200)
    ]
    expected = brute_force.without_resends(clicks, memory_ms=10)
    cutoff_ms = span_ms // 3

    def make_clicks_df(rows):
        return spark.createDataFrame(list(map(tuple, rows)), SCHEMAS["ad_clicks"])

    state_df = make_clicks_df(
        click for click in expected if cutoff_ms - 10 < click.arrival_ms <= cutoff_ms
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated_df = deduplicate_clicks(
            make_clicks_df(click for click in clicks if click.arrival_ms > cutoff_ms),
            10,
            state_df,
        )
        assert_same_rows(
            deduplicated_df,
            [click for click in expected if click.arrival_ms > cutoff_ms],
        )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, 500) for leaf in range(200, 400)],
        (901, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], "node int, parent int"
        )
    )
    star = [(node, 200) for node in [*range(201, 400), 500]]
    assert_same_rows(
        components_df, [*[(node, 0) for node in range(1, 100)], *star, (901, 900)]
    )


def test_similar_sets_at_threshold_and_in_tiled_bucket(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_SETS", 4)
    sets = {
        "ten": range(10),
        "seven": range(7),
        "six": range(4, 10),
        "tiny": range(4),
        "tiny too": range(4),
    }
    identical_set_ids = [f"clone {i:02}" for i in range(15)]
    sets |= dict.fromkeys(identical_set_ids, range(100, 106))
    members_df = spark.createDataFrame(
        [(o, m) for o in sets for m in sets[o]] * 2, "owner string, member int"
    )
    expected = [
        ("seven", "ten", 7, 0.7),
        *[(a, b, 6, 1.0) for a, b in itertools.combinations(identical_set_ids, 2)],
    ]
    assert_same_rows(similarity.find_similar_sets(members_df, 70, 5), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(100_000).selectExpr(
        "string(id) AS request_id", "id < 50000 AS known"
    )
    positives_df = (
        bloom.probe_filter(ids_df, bloom.build_filter(ids_df.filter("known")))
        .filter("maybe_known")
        .groupBy("known")
        .count()
    )
    counts = dict(collect_tuples(positives_df))
    assert counts[True] == 50_000 and counts[False] < 500
