"""Small input tables with many ties, boundary timestamps, edge-case values and duplicates.

All rows, including the deliberately corrupted bodies and payloads, are synthetic test data.
"""

import json
import math
import random

from tests import brute_force

START_MS = 1_740_960_000_000
DAY_MS = 86_400_000
END_MS = START_MS + 12 * DAY_MS + 7_200_000
HOT_ID = "hot"

# Cluster events around a few midnights so that they also cross slot, hour and day boundaries.
_ANCHORS_MS = [START_MS + days * DAY_MS for days in (1, 7, 12)]
_STEPS_MS = [
    0,
    0,
    1,
    999,
    1000,
    2999,
    3000,
    3001,
    5000,
    59_999,
    60_000,
    297_000,
    299_999,
    300_000,
    300_001,
    600_000,
]
_IDS = [
    None,
    "",
    " ",
    "r1 ",
    "R1",
    "要求",
    "x" * 400,
    "it's",
    *[f"r{number}" for number in range(60)],
]
_ADS = [None, "", "a", "A", "b", "c", "d", "é", "\uff41", "\U0001f389", "e", "f"]
_APPS = [None, "", "big", "big", "big", "p", "P", "q", "r"]
_TITLES = [
    None,
    "",
    "  ",
    "Winter boots",
    " winter BOOTS ",
    "boots, boots & free trial",
    'smart "camera"\\sale\n50% off',
    "cafe\u0301 СКИДКА\u00a0冬の靴 \U0001f389",
    "line\u2028break\r\x00",
    ':{"a":1}:',
]
_COSTS = [
    None,
    0.0,
    -0.0,
    -1.5,
    0.25,
    0.25,
    0.5,
    0.75,
    1e-7,
    900.0,
    math.nan,
    math.inf,
    -math.inf,
]

EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        " {\r\n\t} ",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
    ],
    *[
        "\ufeff{}",
        "{}\x0c",
        '{},{"end":""}]',
        "{'requestId':'a'}",
        '{requestId:"a"}',
        "{1:2}",
        '{"requestId"}',
    ],
    *[
        '{"requestId":"a",}',
        '{"requestId":"a"',
        '{"requestId":"a',
        '{"requestId":"a" /* note */}',
    ],
    *[
        '{"RequestId":"a"}',
        '{"request_id":"a"}',
        '{"requestId":"a","extra":null}',
        '{"":1}',
        '{"adId":"a"}',
    ],
    *[
        '{"request\\u0049d":"\\u0061\\/\\"\\\\"}',
        '{"requestId":"\\x"}',
        '{"requestId":"a\nb"}',
        '{"requestId":"\\\'"}',
    ],
    *[
        '{"requestId":"a","requestId":"b"}',
        '{"requestId":"a","requestId":null}',
        '{"requestId":"a","requestId":[]}',
    ],
    *[
        '{"requestId":{"x":[1,{"y":2,"y":3}]},"requestId":"a"}',
        '{"requestId":{"x":01},"requestId":"a"}',
    ],
    *[
        f'{{"requestId":{value}}}'
        for value in "1.50 -0 1E+3 123456789012345678901234567890 true false True".split()
    ],
    *[
        f'{{"requestId":{value}}}'
        for value in 'NaN {} "{}" ":" "\\ud83c\\udf89"'.split()
    ],
    *[
        f'{{"requestId":"a","{name}":{quote}{value}{quote}}}'
        for name in ("clickTime", "impressionTime", "advertiserCost")
        for quote in ("", '"')
        for value in [
            *"0 -0 -0.0 0e999 15 1e3 1000.0 1.5e1 150e-1 0.015E+3 1.5 -1 +1 01 1. .5 1e 0x10 1d 1_0".split(),
            *"9223372036854775807 9223372036854775808 9.223372036854775807e18 1e19 1e400 1e-400".split(),
            *"1.00000000000000000000000000000000000000001 1e99999999999 NaN Infinity -Infinity nan inf".split(),
            *["true", "null", "", " 1", "1\\n", "\u0661"],
        ]
    ],
]

EDGE_CASE_PAYLOADS = [
    None,
    *map(
        bytes.fromhex,
        [
            "",
            "00",  # field number 0
            "0f",  # undefined wire type
            "0a05 7231",  # truncated string
            "0a02 c328",  # invalid UTF-8
            "0a03 eda080",  # UTF-8-encoded surrogate code point
            "0a02 7231 0a02 7232",  # duplicate field
            "0a02 7231 0805",  # known field number with the wrong wire type
            "0a02 7231 7a01 ff c002 07 7d00000000",  # unknown fields
            "0a02 7231 10 8080",  # truncated varint
            "0a02 7231 10 8180 00 38 8180 00",  # padded varints
            "0a02 7231 10 80808080808080808001 38 80808080808080808001",  # timestamp of 2^63
            "0a02 7239 10 ffffffffffffffff7f 38 ffffffffffffffff7f",  # maximum int64 timestamp
        ],
    ),
]


def make_edge_case_tables(seed: int, size: int = 500) -> dict[str, list[tuple]]:
    """Generate all input tables. One hot request ID accounts for about a third of each feed."""
    rng = random.Random(seed)

    def sample_arrival_ms() -> int:
        return rng.choice(_ANCHORS_MS) + rng.choice(_STEPS_MS) - rng.choice(_STEPS_MS)

    def sample_event_time(arrival_ms: int) -> int | None:
        if rng.random() < 0.1:
            return rng.choice(
                [
                    None,
                    0,
                    -1,
                    arrival_ms // 1000,
                    arrival_ms + 1,
                    arrival_ms + 6 * DAY_MS,
                ]
            )
        return arrival_ms - rng.choice(_STEPS_MS)

    def sample_ad_fields() -> tuple:
        return (
            rng.choice(_ADS),
            rng.choice(_TITLES),
            rng.choice(_COSTS),
            rng.choice(_APPS),
            rng.choice(_TITLES),
        )

    def add_sequence_numbers(rows: list[tuple]) -> list[tuple]:
        return [
            (seq, *row)
            for seq, row in zip(rng.sample(range(2**32, 2**33), len(rows)), rows)
        ]

    def generate_events(kind: str) -> list[tuple]:
        events = []
        while len(events) < size:
            arrival_ms = sample_arrival_ms()
            draw = rng.random()
            day_scoped_id = (
                f"r{(arrival_ms + DAY_MS // 2) // DAY_MS}-{rng.randrange(size // 10)}"
            )
            request_id = (
                HOT_ID
                if draw < 1 / 3
                else rng.choice(_IDS) if draw < 2 / 3 else day_scoped_id
            )
            event = (
                request_id,
                *(sample_ad_fields() if kind == "impression" else ()),
                sample_event_time(arrival_ms),
            )
            events.append((arrival_ms, *event))
            while rng.random() < 0.2:
                arrival_ms += rng.choice(_STEPS_MS)
                events.append((arrival_ms, *event))
        if kind == "click":
            events += [
                (END_MS - 1, "orphan", END_MS - step) for step in (*_STEPS_MS, 299_998)
            ]
        return events

    def make_feed_rows(kind: str) -> list[tuple]:
        rows = add_sequence_numbers(generate_events(kind))
        rows += rng.choices(rows, k=size // 20) + [rng.choice(rows)] * (size // 10)
        return rng.sample(rows, len(rows))

    def make_topic_records(kind: str) -> list[tuple]:
        records = [
            (arrival_ms, brute_force.encode(event))
            for arrival_ms, *event in generate_events(kind)
        ]
        return add_sequence_numbers(
            records + [(sample_arrival_ms(), payload) for payload in EDGE_CASE_PAYLOADS]
        )

    def make_http_requests() -> list[tuple]:
        rows = [
            (sample_arrival_ms(), method, path, "{}")
            for method in ("put", "POST", None)
            for path in ("/events/click", None)
        ]
        for kind, names in brute_force.FIELD_TYPES.items():
            bodies = [
                (ts, json.dumps(dict(zip(names, event)), ensure_ascii=ts % 2 == 0))
                for ts, *event in generate_events(kind)
            ]
            bodies += [(sample_arrival_ms(), body) for body in EDGE_CASE_BODIES]
            rows += [
                (arrival_ms, "PUT", f"/events/{kind}", body)
                for arrival_ms, body in bodies
            ]
        return add_sequence_numbers(rows)

    def sample_stored_time() -> int | None:
        return rng.choice(
            [
                None,
                0,
                START_MS - 7 * DAY_MS - 1,
                START_MS - 7 * DAY_MS,
                START_MS - 1,
                _ANCHORS_MS[1],
            ]
        )

    impressions = make_feed_rows("impression")
    store = {
        request_id: (request_id, *sample_ad_fields(), sample_stored_time())
        for request_id in [HOT_ID, *_IDS[2:40]]
    }
    store |= {row[2]: row[2:] for row in impressions[:20] if row[2]}
    index = [(*row, sample_stored_time()) for row in list(store.values())[::2]]
    index += [
        (request_id, *sample_ad_fields(), sample_stored_time(), sample_stored_time())
        for request_id in [*list(store)[1::4], "unstored"]
    ]
    return {
        "ad_impressions": impressions,
        "ad_clicks": make_feed_rows("click"),
        "impression_topic": make_topic_records("impression"),
        "click_topic": make_topic_records("click"),
        "http_requests": make_http_requests(),
        "impression_store": list(store.values()),
        "ad_index": index,
    }
