"""Schemas for impressions, clicks and the Ad records produced by joining them.

An app shows an ad (an impression) and a user may click it. Both events carry the ad request ID,
which is the join key. An Ad is a clicked impression. All timestamps are epoch milliseconds.
"""

from collections.abc import Iterable
from dataclasses import dataclass

TEXT, COST, TIME = "string", "double", "bigint"


@dataclass(frozen=True)
class Field:
    name: str
    json_name: str
    type: str

    @property
    def default(self) -> str | int:
        """The value to use when the producer omits this field."""
        return "" if self.type == TEXT else 0


@dataclass(frozen=True)
class EventType:
    """An event's route and schema. Protobuf field numbers start at 1, and the last field is the event time."""

    name: str
    url_path: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def time(self) -> str:
        return self.fields[-1].name


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


# Routes, field order and JSON names must stay compatible with existing producers and consumers.
HTTP_METHOD = "PUT"
IMPRESSION = EventType(
    "impression",
    "/events/impression",
    (
        Field("request_id", "requestId", TEXT),
        Field("ad_id", "adId", TEXT),
        Field("ad_title", "adTitle", TEXT),
        Field("advertiser_cost", "advertiserCost", COST),
        Field("app_id", "appId", TEXT),
        Field("app_title", "appTitle", TEXT),
        Field("impression_time", "impressionTime", TIME),
    ),
)
CLICK = EventType(
    "click",
    "/events/click",
    (
        Field("request_id", "requestId", TEXT),
        Field("click_time", "clickTime", TIME),
    ),
)
EVENT_TYPES = (IMPRESSION, CLICK)

AD_FIELDS = (*IMPRESSION.fields, CLICK.fields[-1])
AD_COLUMNS = [field.name for field in AD_FIELDS]

JOIN_KEY = "request_id"
IMPRESSION_VALUE_COLUMNS = [name for name in IMPRESSION.columns if name != JOIN_KEY]

# Every ingested record has a sequence number and an arrival time. Both are needed to determine arrival order.
ENVELOPE_SCHEMA = "seq bigint, arrival_ms bigint"
ARRIVAL_ORDER = ("arrival_ms", "seq")
