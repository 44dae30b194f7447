"""Test JSON and protobuf event serialization, and the intake that converts JSON to protobuf."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS
from adstitch.operators.intake import parse_requests
from adstitch.plans.audits.quality import audit_body_fields
from adstitch.plans.ingest import formats, intake, steps
from adstitch.plans.monitoring.streams import stream_intake_errors
from adstitch.sources.tables import read_table
from tests import brute_force
from tests.odd_data import EDGE_CASE_BODIES
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    collect_tuples,
    write_tables,
)

KINDS = list(brute_force.FIELD_TYPES)


def to_ad_event_fields(kind: str, values: tuple | None) -> tuple:
    if values is None:
        return (None,) * 8
    return (
        (*values, None) if kind == "impression" else (values[0], *[None] * 6, values[1])
    )


def get_expected_screening_results(data_dir: str) -> list[tuple]:
    return [
        (*request[:2], *brute_force.screen(request))
        for request in read_rows(data_dir, "http_requests")
    ]


def read_typed_ad_events(data_dir: str) -> list[tuple]:
    return [
        (kind, *row[:2], row[2:])
        for kind in KINDS
        for row in read_rows(data_dir, f"ad_{kind}s")
    ]


def test_proto_encoding_matches_known_bytes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            (1, 0, "r", "a", "é", 1.0, "p", "t", 300),
            (2, 0, None, "", None, -0.0, None, None, 0),
        ],
        ad_clicks=[(3, 0, "r", 1), (4, 0, None, -1)],
    )
    assert_same_rows(
        formats.encode_events_proto(spark, data_dir).select("seq", "payload_hex"),
        [
            (1, "0a01721201611a02c3a921000000000000f03f2a017032017438ac02"),
            (2, ""),
            (3, "0a01721001"),
            (4, "10ffffffffffffffffff01"),
        ],
    )


def test_receive_events(spark, data_dir):
    expected = [
        (
            seq,
            kind,
            outcome,
            brute_force.encode(values).hex() if outcome == "accepted" else None,
        )
        for seq, _, kind, outcome, values in get_expected_screening_results(data_dir)
    ]
    assert_same_rows(intake.receive_events(spark, data_dir), expected)
    assert_same_rows(
        steps.preview_ingest_outcomes(spark, data_dir), [row[:3] for row in expected]
    )


def test_parse_events_json(spark, data_dir):
    events = [
        (seq, arrival_ms, kind, values)
        for seq, arrival_ms, kind, _, values in get_expected_screening_results(data_dir)
        if values
    ]
    assert_same_rows(
        intake.parse_events_json(spark, data_dir),
        [(*e[:3], *to_ad_event_fields(*e[2:])) for e in events],
    )
    for kind, job in zip(
        KINDS, (steps.parse_impressions_json, steps.parse_clicks_json)
    ):
        assert_same_rows(
            job(spark, data_dir),
            [(*event[:2], *event[3]) for event in events if event[2] == kind],
        )


def test_fuzzed_and_oversized_bodies(spark, tmp_path):
    # Synthetic request bodies, deliberately corrupted.
    rng = random.Random(1)
    seed_bodies = [
        body for body in EDGE_CASE_BODIES if brute_force.parse_json_object(body)
    ]
    repeats = 300_000
    bodies = [
        '{"requestId":"' + '\\"' * repeats,
        '{"requestId":"' + "a\\n" * repeats + '"}',
        "{" + "1" * repeats + ":1}",
    ]
    for _ in range(20_000):
        body = list(rng.choice(seed_bodies))
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(body) + 1)
            body[start : start + rng.randrange(2)] = rng.choices(
                '{}[]":,\\ \n0019.eE+-tu', k=rng.randrange(3)
            )
        bodies.append("".join(body))
    requests = [
        (seq, 0, "PUT", f"/events/{rng.choice(KINDS)}", body)
        for seq, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, http_requests=requests)
    test_parse_events_json(spark, data_dir)
    test_audit_body_fields(spark, data_dir)


def test_filtering_parsed_requests_parses_json_once(spark, odd_dir):
    parsed_df = parse_requests(read_table(spark, odd_dir, "http_requests")).filter(
        "well_formed AND click_time > 0"
    )
    assert physical_plan(parsed_df).count("from_json") == 1


@pytest.mark.parametrize(
    "job", [formats.decode_events_proto, formats.decode_clicks_proto]
)
def test_undecodable_records_are_quarantined_with_raw_payload(spark, tmp_path, job):
    # These payloads are deliberately corrupt: truncated, invalid UTF-8, and null.
    corrupt_records = [(1, 5, b"\x0a\x05ab"), (2, 5, b"\x0a\x01\xff"), (3, 5, None)]
    data_dir = write_tables(
        tmp_path / "in",
        click_topic=[*corrupt_records, (4, 5, brute_force.encode(("r", 1)))],
    )
    assert job(spark, data_dir, output=str(tmp_path)).count() == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/events/table=quarantine")
    assert_same_rows(
        quarantine_df.select("seq", "arrival_ms", "payload"), corrupt_records
    )


def test_decode_events_proto(spark, data_dir):
    records = {
        kind: [
            (*row[:2], brute_force.decode(kind, row[2]))
            for row in read_rows(data_dir, f"{kind}_topic")
        ]
        for kind in KINDS
    }
    assert_same_rows(
        formats.decode_events_proto(spark, data_dir),
        [
            (kind, seq, bool(values), *to_ad_event_fields(kind, values))
            for kind in KINDS
            for seq, _, values in records[kind]
        ],
    )
    for kind, job in zip(
        KINDS, (formats.decode_impressions_proto, formats.decode_clicks_proto)
    ):
        undecodable_fields = (
            *[None] * len(brute_force.FIELD_TYPES[kind]),
            "undecodable",
        )
        expected = [
            (
                seq,
                arrival_ms,
                *(
                    (*values, None if values[0] else "empty_key")
                    if values
                    else undecodable_fields
                ),
            )
            for seq, arrival_ms, values in records[kind]
        ]
        assert_same_rows(job(spark, data_dir), expected)


def test_encode_events_proto(spark, data_dir):
    records = [
        (*row[:3], brute_force.encode(row[3])) for row in read_typed_ad_events(data_dir)
    ]
    assert_same_rows(
        formats.encode_events_proto(spark, data_dir),
        [(*r[:3], r[3].hex(), len(r[3])) for r in records],
    )


def test_publish_events(spark, data_dir):
    expected = [
        (kind, seq, arrival_ms, brute_force.encode(values).hex())
        for kind, seq, arrival_ms, values in read_typed_ad_events(data_dir)
        if values[0] and (values[-1] or 0) <= arrival_ms
    ]
    assert_same_rows(steps.publish_events(spark, data_dir), expected)


def test_exported_bodies_contain_only_non_default_fields(spark, data_dir):
    source_events = {
        (f"/events/{kind}", seq): (kind, values)
        for kind, seq, _, values in read_typed_ad_events(data_dir)
    }
    exported = collect_tuples(formats.export_events_json(spark, data_dir))
    assert len(exported) == len(read_typed_ad_events(data_dir))
    for path, seq, member_names, body in exported:
        kind, values = source_events[path, seq]
        expected = {
            name: value
            for name, value in zip(brute_force.FIELD_TYPES[kind], values)
            if value
        }
        members = brute_force.parse_json_object(body)
        assert list(members) == list(expected) and member_names == ",".join(expected)
        for name, value in expected.items():
            is_finite_float = isinstance(value, float) and value - value == 0
            assert (
                isinstance(members[name], brute_force.RawJsonNumber) == is_finite_float
            )
            assert repr(type(value)(members[name])) == repr(value)


def test_exported_bodies_round_trip_through_intake(spark, odd_dir):
    requests_df = formats.export_events_json(spark, odd_dir).withColumn(
        "http_method", F.lit("PUT")
    )
    assert_same_rows(
        parse_requests(requests_df).filter("well_formed").select("seq", *AD_COLUMNS),
        [
            (seq, *to_ad_event_fields(kind, brute_force.fill_defaults(kind, values)))
            for kind, seq, _, values in read_typed_ad_events(odd_dir)
            if (values[-1] or 0) >= 0
        ],
    )


def test_ad_documents_round_trip_losslessly(spark, data_dir):
    exported_df = formats.export_ad_documents(spark, data_dir)
    assert_same_rows(
        exported_df.drop("document"),
        brute_force.indexed(read_rows(data_dir, "ad_index")).values(),
    )
    for *fields, document in collect_tuples(exported_df):
        assert document.splitlines() == [document]
        assert set(brute_force.parse_json_object(document)) == {
            *brute_force.FIELD_TYPES["impression"],
            "clickTime",
        }
        members = json.loads(document)
        assert [
            members[name] for name in ("adTitle", "impressionTime", "clickTime")
        ] == [fields[2], *fields[6:]]


def test_audit_body_fields(spark, data_dir):
    json_types = {
        str: "string",
        brute_force.RawJsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    arrivals = defaultdict(list)
    for _, arrival_ms, method, path, body in read_rows(data_dir, "http_requests"):
        if kind := brute_force.route_request(method, path):
            for name, value in (brute_force.parse_json_object(body) or {}).items():
                in_schema = name in brute_force.FIELD_TYPES[kind]
                arrivals[
                    kind, name, json_types.get(type(value), "null"), in_schema
                ].append(arrival_ms)
    expected = [
        (*group_key, len(times), min(times), max(times))
        for group_key, times in arrivals.items()
    ]
    assert_same_rows(audit_body_fields(spark, data_dir), expected)


def test_stream_intake_errors(spark, data_dir):
    outcomes_by_hour = defaultdict(list)
    for _, arrival_ms, _, outcome, _ in get_expected_screening_results(data_dir):
        outcomes_by_hour[arrival_ms - arrival_ms % 3_600_000].append(outcome)
    expected = []
    for hour_ms, outcomes in outcomes_by_hour.items():
        counts = [
            outcomes.count(name)
            for name in (
                "accepted",
                "unknown_route",
                "malformed",
                "future",
                "empty_key",
            )
        ]
        expected.append(
            (
                hour_ms,
                *counts,
                sum(counts[1:]) / len(outcomes),
                10 * sum(counts[1:]) > len(outcomes),
            )
        )
    assert_same_rows(stream_intake_errors(spark, data_dir), expected)


def test_intake_quarantines_rejected_requests_and_is_idempotent_on_restart(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        outcomes_df = intake.receive_events(
            spark, odd_dir, output=str(tmp_path), click_topic="taps"
        )
    requests = read_rows(odd_dir, "http_requests")
    assert outcomes_df.count() == len(requests)
    logs_df = spark.read.parquet(str(tmp_path / "logs"))
    assert_same_rows(
        logs_df.select("log").distinct(), [("impression",), ("taps",), ("quarantine",)]
    )
    assert_same_rows(
        logs_df.filter("log = 'quarantine'").select(
            "seq", "arrival_ms", "http_method", "url_path", "body", "outcome"
        ),
        [
            (*request, outcome)
            for request in requests
            if (outcome := brute_force.screen(request)[1]) != "accepted"
        ],
    )


def test_rejects_duplicate_topic_names(spark, odd_dir):
    with pytest.raises(ValueError, match="topic names"):
        intake.receive_events(spark, odd_dir, click_topic="impression")
