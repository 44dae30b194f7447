"""The rules of the system in plain Python, one row and one step at a time, sharing no code with the jobs."""

import json
import math
import re
import struct
from collections import defaultdict, namedtuple
from decimal import Decimal

Impression = namedtuple(
    "Impression", "seq arrival_ms request_id ad_id ad_title cost app_id app_title time"
)
Click = namedtuple("Click", "seq arrival_ms request_id time")
Settled = namedtuple("Settled", "click outcome attempts impression slot")

RECORD_TYPES = {"impression": Impression, "click": Click}
FIELD_TYPES = {
    "impression": {
        "requestId": str,
        "adId": str,
        "adTitle": str,
        "advertiserCost": float,
        "appId": str,
        "appTitle": str,
        "impressionTime": int,
    },
    "click": {"requestId": str, "clickTime": int},
}
_WIRE_TYPES = {int: 0, float: 1, str: 2}
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def fill_defaults(kind: str, values) -> tuple:
    return tuple(
        type_() if value is None else value
        for value, type_ in zip(values, FIELD_TYPES[kind].values())
    )


def encode_varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode(values) -> bytes:
    data = b""
    for number, value in enumerate(values, start=1):
        if not value:
            continue
        data += encode_varint(number * 8 + _WIRE_TYPES[type(value)])
        if isinstance(value, str):
            data += encode_varint(len(value.encode())) + value.encode()
        else:
            data += (
                struct.pack("<d", value)
                if isinstance(value, float)
                else encode_varint(value)
            )
    return data


def decode(kind: str, data: bytes | None) -> tuple | None:
    if data is None:
        return None
    types = list(FIELD_TYPES[kind].values())
    rest = list(data)
    values = [type_() for type_ in types]

    def take(count: int) -> bytes:
        if count > len(rest):
            raise ValueError("cut short")
        taken, rest[:] = bytes(rest[:count]), rest[count:]
        return taken

    def take_varint() -> int:
        byte = take(1)[0]
        return byte if byte < 128 else byte - 128 + 128 * take_varint()

    readers = {
        0: take_varint,
        1: lambda: take(8),
        2: lambda: take(take_varint()),
        5: lambda: take(4),
    }
    converters = {
        int: int,
        float: lambda raw: struct.unpack("<d", raw)[0],
        str: bytes.decode,
    }
    try:
        while rest:
            number, wire_type = divmod(take_varint(), 8)
            if number == 0 or wire_type not in readers:
                return None
            raw = readers[wire_type]()
            if number <= len(types) and _WIRE_TYPES[types[number - 1]] == wire_type:
                values[number - 1] = converters[types[number - 1]](raw)
    except ValueError:
        return None
    return tuple(values) if values[-1] < 2**63 else None


class RawJsonNumber(str):
    """A bare JSON number as it was spelled."""


def parse_json_object(body: str | None) -> dict | None:
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse(kind: str, body: str | None) -> tuple | None:
    members = parse_json_object(body)
    if members is None or members.keys() - FIELD_TYPES[kind].keys():
        return None
    values = tuple(
        _parse_field_value(members.get(name), type_)
        for name, type_ in FIELD_TYPES[kind].items()
    )
    return None if None in values else values


def _parse_field_value(value, type_):
    if value is None:
        return type_()
    if isinstance(value, dict | list):
        return None
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if type_ is str:
        return text.encode(errors="replace").decode()
    if type_ is float and text in ("NaN", "Infinity", "-Infinity"):
        return float(text)
    if not _NUMBER.fullmatch(text):
        return None
    if type_ is float:
        return float(text) if math.isfinite(float(text)) else None
    number = Decimal(text)
    return int(number) if 0 <= number < 2**63 and number == int(number) else None


def route_request(method: str | None, path: str | None) -> str | None:
    return {("PUT", f"/events/{kind}"): kind for kind in FIELD_TYPES}.get(
        (method, path)
    )


def screen(request: tuple) -> tuple[str | None, str, tuple | None]:
    """The kind, the outcome and the event fields of a request."""
    _, arrival_ms, method, path, body = request
    if (kind := route_request(method, path)) is None:
        return None, "unknown_route", None
    if (values := parse(kind, body)) is None:
        return kind, "malformed", None
    if values[-1] > arrival_ms:
        return kind, "future", values
    return kind, "accepted" if values[0] else "empty_key", values


def usable_feed_events(kind: str, rows) -> list:
    events = {
        row[0]: RECORD_TYPES[kind](*row[:2], *fill_defaults(kind, row[2:]))
        for row in rows
    }
    return [event for event in events.values() if event.request_id]


def usable_topic_events(kind: str, records) -> list:
    decoded = [
        (seq, arrival_ms, decode(kind, payload)) for seq, arrival_ms, payload in records
    ]
    return usable_feed_events(
        kind,
        [(seq, arrival_ms, *values) for seq, arrival_ms, values in decoded if values],
    )


def stored(rows) -> dict[str, Impression]:
    return {
        row[0]: Impression(None, None, *fill_defaults("impression", row))
        for row in rows
    }


def indexed(rows) -> dict[str, tuple]:
    return {row[0]: (*fill_defaults("impression", row), row[-1] or 0) for row in rows}


def sort_by_arrival(events) -> list:
    return sorted(events, key=lambda event: (event.arrival_ms, event.seq))


def simulate_slots(
    impressions,
    clicks,
    end_ms: int,
    store=(),
    slot_ms: int = 3000,
    ttl_ms: int = 300_000,
) -> list[Settled]:
    """Carry out every lookup of every slot. Returns the clicks in the order in which they were settled."""
    store, arriving, waiting, results = (
        dict(store),
        defaultdict(lambda: ([], [])),
        [],
        [],
    )
    for event in sort_by_arrival([*impressions, *clicks]):
        arriving[event.arrival_ms // slot_ms][isinstance(event, Click)].append(event)
    for slot in range(min(arriving), end_ms // slot_ms + 1):
        new_impressions, new_clicks = arriving.get(slot, ((), ()))
        store.update(
            (impression.request_id, impression) for impression in new_impressions
        )
        due, waiting = waiting + [(click, 1) for click in new_clicks], []
        for click, attempts in due:
            if found := store.get(click.request_id):
                outcome = "attributed" if click.time >= found.time else "invalid"
                results.append(Settled(click, outcome, attempts, found, slot))
            elif click.time + ttl_ms > (slot + 1) * slot_ms:
                waiting.append((click, attempts + 1))
            else:
                results.append(Settled(click, "expired", attempts, None, slot))
    return results + [
        Settled(click, "pending", attempts - 1, None, None)
        for click, attempts in waiting
    ]


def ads(results: list[Settled]) -> dict[str, tuple]:
    attributed = [result for result in results if result.outcome == "attributed"]
    return {
        result.click.request_id: (*result.impression[2:], result.click.time)
        for result in attributed
    }


def without_resends(clicks, memory_ms: int = 300_000) -> list[Click]:
    last_kept, kept = {}, []
    for click in sort_by_arrival(clicks):
        if click.arrival_ms - last_kept.get(click[2:], -math.inf) >= memory_ms:
            last_kept[click[2:]] = click.arrival_ms
            kept.append(click)
    return kept


def get_latest_impressions(impressions) -> dict[str, Impression]:
    return {
        impression.request_id: impression for impression in sort_by_arrival(impressions)
    }


def requests(impressions, clicks) -> list[tuple[Impression, list[int]]]:
    """Each request's last impression, with the delays of its valid clicks."""
    table = get_latest_impressions(impressions)
    delays = defaultdict(list)
    for click in clicks:
        if click.request_id in table and click.time >= table[click.request_id].time:
            delays[click.request_id].append(click.time - table[click.request_id].time)
    return [
        (impression, delays[request_id]) for request_id, impression in table.items()
    ]
