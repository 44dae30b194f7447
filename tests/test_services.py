"""Tests for the CLI and the long-running services."""

import datetime
import json
import time
from pathlib import Path

import pytest

from adstitch import cli
from adstitch.events import IMPRESSION
from adstitch.plans.attribution.live import stream_attribution
from adstitch.plans.catalog import discover_jobs
from adstitch.services import Services
from adstitch.sources.endpoints import Endpoint, from_kafka_messages
from adstitch.sources.tables import REQUEST_SCHEMA
from adstitch.streaming.attribution import AttributionJob
from adstitch.streaming.events import from_topics
from adstitch.streaming.intake import IntakeJob
from tests.support import assert_same_rows, collect_tuples, write_tables

PROJECT_ROOT = Path(__file__).parents[1]


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path):
    cli.main(
        [
            "retry_ttl_sweep",
            odd_dir,
            "--ttls-ms",
            "1",
            "2",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("ttl_ms"), [(1,), (2,)]
    )


def test_help_and_documentation_list_every_job():
    help_text = cli.build_arg_parser().format_help()
    documentation = (PROJECT_ROOT / "docs" / "jobs.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in documentation
    ] == []


def test_example_config_loads():
    services = Services.from_toml((PROJECT_ROOT / "services.example.toml").read_text())
    assert (
        services.intake.broker.format == "kafka"
        and services.attribution.ad_sink.camel_case
    )


@pytest.mark.parametrize("text", ["", "[atribution]", '[attribution]\nfolder = "x"'])
def test_incomplete_config_is_rejected(text):
    with pytest.raises(ValueError):
        Services.from_toml(text)


def test_kafka_messages_get_unique_seq_and_arrival_time(spark):
    timestamp = datetime.datetime.fromtimestamp(1.5, datetime.UTC)
    schema = "partition int, offset long, timestamp timestamp, value binary"
    headers_schema = "headers array<struct<key: string, value: binary>>"
    messages = [
        (0, 7, timestamp, b"a", None),
        (1, 7, timestamp, None, [("seq", b"no number")]),
        (1, 8, timestamp, b"b", [("arrival_ms", b"3"), ("seq", b"4")]),
    ]
    records = from_kafka_messages(
        spark.createDataFrame(messages, f"{schema}, {headers_schema}")
    )
    assert_same_rows(records, [(7, 1500, b"a"), (2**48 + 7, 1500, None), (4, 3, b"b")])


def test_latest_arrival_is_kept_when_relayed_out_of_order(spark, folder, tmp_path):
    broker_path = str(tmp_path / "broker")
    intake = IntakeJob(folder / "intake")
    job = AttributionJob(folder / "attribution")
    for seq, arrival_ms, ad_id in [(1, 2000, "newer"), (2, 1000, "older")]:
        request = (
            seq,
            arrival_ms,
            "PUT",
            "/events/impression",
            json.dumps({"requestId": "r", "adId": ad_id}),
        )
        write_tables(tmp_path / "in" / ad_id, http_requests=[request])
        intake.start(
            Endpoint.parse(f"{tmp_path}/in/*/http_*").stream(spark, REQUEST_SCHEMA)
        ).awaitTermination()
        intake.start_relay(Endpoint.parse(broker_path)).awaitTermination()
    records = Endpoint(
        options={"path": broker_path}, topic=IMPRESSION.name
    ).stream_records(spark)
    job.start(from_topics({IMPRESSION: records})).awaitTermination()
    assert collect_tuples(job.impressions().select("ad_id")) == [("newer",)]


def test_stream_attribution_supports_custom_sources_and_sinks(spark, odd_dir, tmp_path):
    topics = {
        name: f"{odd_dir}/{name}.parquet"
        for name in ("impression_topic", "click_topic")
    }
    sinks = {
        "impression_sink": str(tmp_path / "table"),
        "ad_sink": f"json?path={tmp_path}/index",
    }
    ads = stream_attribution(
        spark,
        write_tables(tmp_path / "in"),
        output=str(tmp_path / "job"),
        **topics,
        **sinks,
    )
    sink_df = spark.read.json(str(tmp_path / "index")).select("request_id")
    assert 0 < sink_df.count() and sink_df.subtract(ads.select("request_id")).isEmpty()
    assert_same_rows(
        spark.read.parquet(sinks["impression_sink"]),
        collect_tuples(spark.read.parquet(f"{tmp_path}/job/impressions")),
    )


def test_services_attribute_write_to_sinks_and_expire_clicks_while_idle(
    spark, tmp_path
):
    now_ms, ttl_ms = int(time.time() * 1000), 12_000
    events = [
        ("impression", {"requestId": "shown", "adId": "ad", "impressionTime": now_ms}),
        ("click", {"requestId": "shown", "clickTime": now_ms}),
        ("click", {"requestId": "orphan", "clickTime": now_ms}),
    ]
    requests = [
        (seq, now_ms, "PUT", f"/events/{event_type}", json.dumps(body))
        for seq, (event_type, body) in enumerate(events)
    ]
    write_tables(tmp_path / "in", http_requests=requests)
    services = Services.from_toml(f"""
        [intake]
        folder = "{tmp_path}/intake"
        interval_ms = 500
        requests.options.path = "{tmp_path}/in/http_*.parquet"
        broker.options.path = "{tmp_path}/broker"

        [attribution]
        folder = "{tmp_path}/attribution"
        interval_ms = 500
        ttl_ms = {ttl_ms}
        ad_sink = {{ camel_case = true, options.path = "{tmp_path}/index" }}
        """)
    reader = services.attribution.job(spark)
    queries = services.start(spark)
    deadline = time.monotonic() + 120
    try:
        while reader.clicks().filter("outcome != 'pending'").count() < 2:
            assert time.monotonic() < deadline
            assert not any(query.awaitTermination(0.2) for query in queries)
    finally:
        for query in queries:
            query.stop()

    assert reader.state.last_commit().clock_ms >= now_ms + ttl_ms
    assert_same_rows(
        reader.clicks().select("seq", "outcome"), [(1, "attributed"), (2, "expired")]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/index").select("requestId", "clickTime")
    ) == [("shown", now_ms)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/broker").select("topic"),
        [(event_type,) for event_type, _ in events],
    )
