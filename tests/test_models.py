"""Test exact models against reference implementations, and predictive models against baselines on held-out days."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from adstitch.operators.effects import EffectsModel
from adstitch.plans.models import apps, effects
from adstitch.plans.models.recommendations import recommend_ads
from adstitch.session import configured
from tests import brute_force
from tests.odd_data import DAY_MS
from tests.support import assert_same_rows, read_rows, collect_tuples, write_tables

HOUR_MS = DAY_MS // 24


def events(data_dir: str) -> list[list]:
    return [
        brute_force.usable_feed_events(kind, read_rows(data_dir, f"ad_{kind}s"))
        for kind in brute_force.FIELD_TYPES
    ]


def get_click_labels(data_dir: str) -> dict:
    """Map each request's impression to whether it was clicked."""
    return {
        impression: bool(delays)
        for impression, delays in brute_force.requests(*events(data_dir))
    }


def split(requests) -> tuple[list, list]:
    cutoff_ms = effects.TRAIN_BEFORE_MS
    return [r for r in requests if r.arrival_ms < cutoff_ms], [
        r for r in requests if r.arrival_ms >= cutoff_ms
    ]


def group_by_field(requests, field: str) -> dict[str, list]:
    groups = defaultdict(list)
    for request in requests:
        groups[getattr(request, field)].append(request)
    return groups


def test_click_effects(spark, data_dir):
    labels = {
        r: label
        for r, label in get_click_labels(data_dir).items()
        if r.ad_id and r.app_id
    }
    base_rate = fmean(labels.values())
    groups = {side: group_by_field(labels, f"{side}_id") for side in ("ad", "app")}
    effect = {side: dict.fromkeys(groups[side], 1.0) for side in groups}
    for side, other_side in [("ad", "app"), ("app", "ad")] * 10:
        for entity_id, requests in groups[side].items():
            expected_clicks = sum(
                base_rate * effect[other_side][getattr(r, f"{other_side}_id")]
                for r in requests
            )
            effect[side][entity_id] = (sum(map(labels.get, requests)) + 5) / (
                expected_clicks + 5
            )
    assert_same_rows(
        effects.fit_ad_app_click_effects(spark, data_dir),
        [
            (
                side,
                entity_id,
                len(requests),
                sum(map(labels.get, requests)),
                effect[side][entity_id],
            )
            for side in groups
            for entity_id, requests in groups[side].items()
        ],
    )


def test_risk_propagation(spark, data_dir):
    requests = [
        request
        for request in get_click_labels(data_dir)
        if request.ad_id and request.app_id
    ]
    clicks = group_by_field(events(data_dir)[1], "request_id")
    requests_by_app = group_by_field(requests, "app_id")
    app_risk = base_risk = {
        app_id: fmean(
            any(click.time < r.time + 1000 for click in clicks[r.request_id])
            for r in group
        )
        for app_id, group in requests_by_app.items()
    }
    for _ in range(10):
        ad_risk = {
            ad_id: fmean(app_risk[r.app_id] for r in group)
            for ad_id, group in group_by_field(requests, "ad_id").items()
        }
        app_risk = {
            app_id: (base_risk[app_id] + fmean(ad_risk[r.ad_id] for r in group)) / 2
            for app_id, group in requests_by_app.items()
        }
    expected = [
        (app_id, len(group), base_risk[app_id], app_risk[app_id])
        for app_id, group in requests_by_app.items()
    ]
    assert_same_rows(effects.propagate_app_risk(spark, data_dir), expected)


def test_click_prediction_beats_base_rate_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    labels = get_click_labels(sample_dir)
    train, holdout = split(labels)
    predictions = collect_tuples(
        effects.predict_clicks(spark, sample_dir, output=str(tmp_path))
    )
    assert sorted(row[:2] for row in predictions) == sorted(
        (r.request_id, labels[r]) for r in holdout
    )

    def log_loss(label: bool, probability: float) -> float:
        return -math.log(probability if label else 1 - probability)

    base_rate = fmean(map(labels.get, train))
    assert fmean(log_loss(*row[1:]) for row in predictions) <= 0.95 * fmean(
        log_loss(row[1], base_rate) for row in predictions
    )

    assert_same_rows(
        effects.predict_clicks(spark, sample_dir, model=str(tmp_path / "model")),
        predictions,
    )
    saved_model = EffectsModel(spark.read.parquet(str(tmp_path / "model")))
    features_df = spark.createDataFrame(
        [(holdout[0].ad_id, holdout[0].app_id), ("new", "new")],
        "ad_id string, app_id string",
    )
    expected_score = next(
        probability
        for request_id, _, probability in predictions
        if request_id == holdout[0].request_id
    )
    assert_same_rows(
        saved_model.predict(features_df, "p", 0.0, 1.0).select("p"),
        [(expected_score,), (base_rate,)],
    )


def test_cost_prediction_beats_per_ad_mean_baseline(spark, sample_dir):
    train, holdout = split(get_click_labels(sample_dir))
    priced_train = [request for request in train if 0 < request.cost < math.inf]
    global_mean = fmean(math.log(request.cost) for request in priced_train)
    ad_means = {
        ad_id: fmean(math.log(r.cost) for r in group)
        for ad_id, group in group_by_field(priced_train, "ad_id").items()
    }
    predictions = {
        row[0]: row[2]
        for row in collect_tuples(effects.predict_cost(spark, sample_dir))
    }
    priced_holdout = [request for request in holdout if 0 < request.cost < math.inf]
    log_mae = fmean(
        abs(math.log(predictions[r.request_id] / r.cost)) for r in priced_holdout
    )
    assert log_mae <= 0.75 * fmean(
        abs(ad_means.get(r.ad_id, global_mean) - math.log(r.cost))
        for r in priced_holdout
    )


def test_predictions_are_in_range_without_target_leakage(spark, odd_dir, tmp_path):
    holdout_ids = {
        request.request_id for request in split(get_click_labels(odd_dir))[1]
    }
    masked_dir = write_tables(
        tmp_path,
        ad_impressions=[
            (*r[:5], 7.0, *r[6:]) if r[2] in holdout_ids else r
            for r in read_rows(odd_dir, "ad_impressions")
        ],
        ad_clicks=[
            click
            for click in read_rows(odd_dir, "ad_clicks")
            if click[2] not in holdout_ids
        ],
    )
    for job, upper_bound in (
        (effects.predict_clicks, 1),
        (effects.predict_cost, math.inf),
    ):
        predictions = {row[0]: row[2] for row in collect_tuples(job(spark, odd_dir))}
        assert predictions.keys() == holdout_ids and all(
            0 < value < upper_bound for value in predictions.values()
        )
        assert {
            row[0]: row[2] for row in collect_tuples(job(spark, masked_dir))
        } == pytest.approx(predictions)


def test_app_segments_have_low_within_cluster_variance(spark, sample_dir):
    labels = get_click_labels(sample_dir)
    clicks = group_by_field(events(sample_dir)[1], "request_id")
    expected = [
        (
            app_id,
            fmean(map(labels.get, requests)),
            fmean(
                any(click.time < r.time for click in clicks[r.request_id])
                for r in requests
            ),
            fmean(r.arrival_ms - r.time > 3000 for r in requests),
        )
        for app_id, requests in group_by_field(labels, "app_id").items()
        if app_id and len(requests) >= 20
    ]
    result_df = apps.segment_apps(spark, sample_dir)
    assert_same_rows(result_df.drop("segment"), expected)

    rows = np.array([row[1:] for row in collect_tuples(result_df)])
    points = rows[:, :3] / rows[:, :3].std(axis=0)
    segments = rows[:, 3].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    impressions = {
        (row[0], row[6] or "", row[1] - row[1] % HOUR_MS)
        for row in read_rows(sample_dir, "ad_impressions")
    }
    counts = Counter(impression[1:] for impression in impressions)
    start_ms = apps.FORECAST_FROM_MS
    train_app_ids = {app_id for app_id, hour_ms in counts if hour_ms < start_ms}
    result_df = apps.forecast_app_traffic(spark, sample_dir)
    app_hours = [
        (app_id, hour_ms)
        for app_id in train_app_ids
        for hour_ms in range(start_ms, start_ms + DAY_MS, HOUR_MS)
    ]
    assert_same_rows(
        result_df.drop("forecast"),
        [(*app_hour, counts[app_hour]) for app_hour in app_hours],
    )
    squared_error = sum(
        (forecast - actual) ** 2 for *_, actual, forecast in collect_tuples(result_df)
    )
    assert squared_error < 0.8 * sum(
        (counts[app, hour - 7 * DAY_MS] - counts[app, hour]) ** 2
        for app, hour in app_hours
    )


def get_clicked_pairs_by_split(data_dir: str) -> list[set]:
    clicked = [
        request
        for request, label in get_click_labels(data_dir).items()
        if label and request.ad_id and request.app_id
    ]
    return [
        {(request.app_id, request.ad_id) for request in subset}
        for subset in split(clicked)
    ]


def test_recommends_up_to_five_unclicked_ads_per_app(spark, data_dir):
    train_pairs, _ = get_clicked_pairs_by_split(data_dir)
    recommendations = defaultdict(list)
    for app_id, *recommendation in sorted(
        collect_tuples(recommend_ads(spark, data_dir))
    ):
        recommendations[app_id].append(recommendation)
    assert recommendations.keys() <= {app_id for app_id, _ in train_pairs}
    for app_id in {app_id for app_id, _ in train_pairs}:
        candidates = {
            ad_id for _, ad_id in train_pairs if (app_id, ad_id) not in train_pairs
        }
        ranks, ad_ids, scores = (
            [row[column] for row in recommendations[app_id]] for column in range(3)
        )
        assert ranks == list(range(1, min(5, len(candidates)) + 1))
        assert len(candidates.intersection(ad_ids)) == len(ad_ids) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_do_not_depend_on_partitions(spark, sample_dir):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        expected = collect_tuples(recommend_ads(spark, sample_dir))
    assert sorted(collect_tuples(recommend_ads(spark, sample_dir))) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, sample_dir, scale):
    sample_dir = str(Path(sample_dir).with_name(scale))
    train_pairs, holdout_pairs = get_clicked_pairs_by_split(sample_dir)
    popularity = Counter(ad_id for _, ad_id in train_pairs)
    ranked_ads = sorted(popularity, key=lambda ad_id: (-popularity[ad_id], ad_id))
    baseline_pairs = set()
    for app_id in {app_id for app_id, _ in train_pairs}:
        baseline_pairs.update(
            [
                (app_id, ad_id)
                for ad_id in ranked_ads
                if (app_id, ad_id) not in train_pairs
            ][:5]
        )
    recommended_pairs = set(
        collect_tuples(recommend_ads(spark, sample_dir).select("app_id", "ad_id"))
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)
