"""Serialize and deserialize events as proto3 messages using the `protobuf` package.

Spark's built-in `from_protobuf` and `to_protobuf` need a jar that PySpark does not ship, so `decode`
and `encode` replace them with Arrow UDFs. The UDFs capture only a message descriptor, so executors
need `protobuf` installed but not this package.
"""

from collections.abc import Iterator, Mapping
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from adstitch.events import COST, TEXT, TIME, EventType, to_ddl
from adstitch.functions.times import MAX_TIMESTAMP_MS
from adstitch.functions.values import default_if_null

try:
    from google.protobuf import descriptor_pb2, message, message_factory
except ImportError:
    descriptor_pb2 = message = message_factory = None

_WIRE_TYPES = {TEXT: "TYPE_STRING", COST: "TYPE_DOUBLE", TIME: "TYPE_UINT64"}
_ARROW_TYPES = {TEXT: pa.string(), COST: pa.float64(), TIME: pa.int64()}


def _make_message_class_loader(event_type: EventType):
    """Return a function that builds the message class, since the class itself cannot be pickled for executors."""
    if descriptor_pb2 is None:
        raise ImportError("binary events need the 'protobuf' package")
    file_proto = descriptor_pb2.FileDescriptorProto(
        name=f"{event_type.name}.proto", syntax="proto3"
    )
    message_proto = file_proto.message_type.add(name="Event")
    for field_number, field in enumerate(event_type.fields, start=1):
        message_proto.field.add(
            name=field.name, number=field_number, type=_WIRE_TYPES[field.type]
        )
    serialized_descriptor = file_proto.SerializeToString()

    def load_message_class():
        file_protos = [
            descriptor_pb2.FileDescriptorProto.FromString(serialized_descriptor)
        ]
        return message_factory.GetMessages(file_protos)["Event"]

    return load_message_class


def decode(payload: Column | str, event_type: EventType) -> Column:
    """Decode a protobuf payload into a struct of event fields, using defaults for missing fields.

    Return null if the payload is null, is not a valid message, or has a timestamp that overflows a bigint.
    """
    load_message_class = _make_message_class_loader(event_type)
    field_names = event_type.columns
    struct_type = pa.struct(
        [(field.name, _ARROW_TYPES[field.type]) for field in event_type.fields]
    )

    def decode_events(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse_message = load_message_class().FromString
        get_values = attrgetter(*field_names)

        def decode_record(data):
            if data is None:
                return None
            try:
                values = get_values(parse_message(data))
            except (message.DecodeError, UnicodeDecodeError):
                return None
            return values if values[-1] <= MAX_TIMESTAMP_MS else None

        for batch in batches:
            yield pa.array(
                [decode_record(data) for data in batch.to_numpy(zero_copy_only=False)],
                struct_type,
            )

    # Mark the UDF nondeterministic so a filter on its result does not make Spark decode every record twice.
    return F.arrow_udf(decode_events, to_ddl(event_type.fields)).asNondeterministic()(
        payload
    )


def encode(event_type: EventType, where: Column | None = None) -> Column:
    """Encode each row as a protobuf message, returning null for rows that do not match `where`.

    Null, empty and zero fields are omitted, so equal events serialize to identical bytes. A negative
    timestamp is reinterpreted as an unsigned 64-bit integer.
    """
    return encode_by_event_type({event_type: F.lit(True) if where is None else where})


def encode_by_event_type(conditions: Mapping[EventType, Column]) -> Column:
    """Like `encode`, but use the first event type whose condition matches. All types share one Python UDF pass."""
    loaders = [_make_message_class_loader(event_type) for event_type in conditions]

    def encode_events(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_classes = [loader() for loader in loaders]

        def to_wire_values(column):
            values = column.to_numpy(zero_copy_only=False)
            if pa.types.is_integer(column.type):
                values = values.view("uint64")
            elif pa.types.is_floating(column.type):
                values = values + 0.0  # Normalize -0.0 to 0.0 so protobuf omits it
            return values.tolist()

        def encode_structs(message_class, structs):
            names = [field.name for field in structs.type]
            rows = zip(*map(to_wire_values, structs.drop_null().flatten()))
            encoded = (
                message_class(**dict(zip(names, row))).SerializeToString()
                for row in rows
            )
            valid_mask = structs.is_valid().to_numpy(zero_copy_only=False)
            return pa.array(
                [next(encoded) if is_valid else None for is_valid in valid_mask],
                pa.binary(),
            )

        for batch in batches:
            yield pc.coalesce(*map(encode_structs, message_classes, batch.flatten()))

    def build_event_struct(event_type: EventType) -> Column:
        return F.struct(
            *[default_if_null(field).alias(field.name) for field in event_type.fields]
        )

    events = [
        F.when(cond, build_event_struct(event_type)).alias(event_type.name)
        for event_type, cond in conditions.items()
    ]
    return F.arrow_udf(encode_events, "binary")(F.struct(*events))


def to_hex(payload: Column | str) -> Column:
    return F.lower(F.hex(payload))
