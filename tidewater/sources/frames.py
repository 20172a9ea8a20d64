"""Decoding, filtering and keying of raw AIS feed frames.

A frame is one JSON text: ``{"MessageType": T, "Message": {T: payload},
"MetaData": ...}``.  Frames are parsed once into Spark's VARIANT type and
the payload is kept as a VARIANT object: explicit nulls, nested objects and
numbers survive exactly, unknown keys are carried along, and a field is
found by binary search over the object's sorted keys.  Unusable frames are
tagged with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import keep_where
from tidewater.schemas import DEFAULT_MESSAGE_TYPES, WORLD_BOX

PAYLOAD_TYPE = "map<string,variant>"

# Reject reasons, in the order the checks run.
INVALID_JSON = "invalid_json"
MISSING_TYPE = "missing_type"
MISSING_PAYLOAD = "missing_payload"
DROPPED_TYPE = "dropped_type"
OUTSIDE_BOXES = "outside_boxes"
MISSING_KEY = "missing_key"

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", PAYLOAD_TYPE)


def decode_frames(frames: DataFrame, value: str = "value") -> DataFrame:
    """Parse frames into ``message_type``, ``payload`` and ``reject_reason``.

    Accepted frames are JSON objects with a string ``MessageType`` and a
    non-empty object at ``Message[MessageType]``; their ``reject_reason`` is
    null.  Others are tagged ``invalid_json``, ``missing_type`` or
    ``missing_payload`` and keep a null payload.  Every input row gives one
    output row; the other input columns are kept.

    The frame is parsed once; each later step reads the parsed value.
    """
    others = [c for c in frames.columns if c != value]
    # A key that an object repeats has its last value, as in most JSON readers.
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops behind the first value, so the frame is read as the first of
    # two array elements: text or a second value behind it then breaks the array.
    parsed = frames.select(
        *others,
        F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(",0]"))).alias("__v"),
        F.col(value).rlike(r"^\s*\{").alias("__object"),
    )
    mt = F.try_variant_get(F.col("__v"), "$[0].MessageType", "variant")
    whole = F.try_variant_get(F.col("__v"), "$[1]", "variant").isNotNull() & F.try_variant_get(
        F.col("__v"), "$[2]", "variant"
    ).isNull()
    fields = parsed.select(
        *others,
        F.when(whole & F.col("__object"), F.lit(True)).alias("__valid"),
        F.when(
            F.schema_of_variant(mt) == F.lit("STRING"), F.try_variant_get(mt, "$", "string")
        ).alias("message_type"),
        F.try_variant_get(F.col("__v"), "$[0].Message", PAYLOAD_TYPE).alias("__messages"),
    )
    payload = fields.select(
        *others,
        "__valid",
        "message_type",
        F.col("__messages")[F.col("message_type")].alias("__payload"),
    )
    entries = F.size(_as_map(F.col("__payload")))
    reason = (
        F.when(F.col("__valid").isNull(), F.lit(INVALID_JSON))
        .when(F.col("message_type").isNull(), F.lit(MISSING_TYPE))
        .when(F.coalesce(entries, F.lit(0)) <= 0, F.lit(MISSING_PAYLOAD))
    )
    out = payload.withColumn("reject_reason", reason)
    return out.select(
        *others,
        F.when(F.col("__valid").isNotNull(), F.col("message_type")).alias("message_type"),
        F.when(F.col("reject_reason").isNull(), F.col("__payload")).alias("payload"),
        "reject_reason",
    )


def field_path(name: str) -> str:
    """JSON path of a top-level field, bracketed when the name is not a plain word."""
    if name.isidentifier():
        return f"$.{name}"
    return "$['" + name.replace("'", "\\'") + "']"


def payload_field(name: str, payload: str = "payload") -> Column:
    """A payload field as a variant (SQL null when absent)."""
    return F.try_variant_get(F.col(payload), field_path(name), "variant")


def payload_json(df: DataFrame, column: str = "payload") -> DataFrame:
    """Render a decoded payload as JSON text."""
    return df.withColumn(column, F.to_json(F.col(column)))


def message_type_filter(types: Sequence[str] = DEFAULT_MESSAGE_TYPES) -> Column:
    """Predicate: the message type is one of ``types`` (case-sensitive)."""
    return F.col("message_type").isin(list(types))


def filter_message_types(
    messages: DataFrame, types: Sequence[str] = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Keep messages whose type is in ``types``."""
    return keep_where(messages, message_type_filter(types))


def _number(v: Column) -> Column:
    """The variant as a double when it holds a JSON number, else null."""
    return F.when(
        F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.try_variant_get(v, "$", "double")
    )


def payload_number(name: str) -> Column:
    """A payload field as a double when it holds a JSON number, else null."""
    return _number(payload_field(name))


def bounding_box_filter(
    boxes: Sequence[Sequence[Sequence[float]]] | None = None, lat: Column | None = None, lon: Column | None = None
) -> Column:
    """Predicate: no numeric position, or a position inside some box.

    Each box is ``[[lat, lon], [lat, lon]]`` with corners in either order;
    bounds are inclusive.  Messages without a numeric latitude or longitude
    (static data) pass.  ``lat`` and ``lon`` default to the payload's numbers.
    """
    boxes = boxes or [WORLD_BOX]
    lat = payload_number("Latitude") if lat is None else lat
    lon = payload_number("Longitude") if lon is None else lon
    inside = F.lit(False)
    for (lat_a, lon_a), (lat_b, lon_b) in boxes:
        inside = inside | (
            lat.between(min(lat_a, lat_b), max(lat_a, lat_b))
            & lon.between(min(lon_a, lon_b), max(lon_a, lon_b))
        )
    return lat.isNull() | lon.isNull() | inside


def filter_bounding_boxes(
    messages: DataFrame, boxes: Sequence[Sequence[Sequence[float]]] | None = None
) -> DataFrame:
    """Keep messages inside one of ``boxes`` (or without a position)."""
    return keep_where(messages, bounding_box_filter(boxes))


def _ident(value: Column, number: Column) -> Column:
    """The variant as a vessel key: a whole JSON number other than 0."""
    whole = F.try_variant_get(value, "$", "bigint")
    return F.when((number == F.floor(number)) & (whole != 0), whole)


def vessel_key() -> Column:
    """``UserID``, or ``UserIdentifier`` when that is missing, null or 0; only whole JSON numbers are keys."""
    return F.coalesce(*[_ident(payload_field(name), payload_number(name)) for name in ("UserID", "UserIdentifier")])


def with_vessel_key(messages: DataFrame, key: str = "user_id") -> DataFrame:
    """Attach the vessel key and drop messages that have none."""
    return keep_where(messages.withColumn(key, vessel_key()), F.col(key).isNotNull())


def classify_frames(
    frames: DataFrame,
    types: Sequence[str] = DEFAULT_MESSAGE_TYPES,
    boxes: Sequence[Sequence[Sequence[float]]] | None = None,
) -> DataFrame:
    """Decode, filter and key frames in one pass, tagging every unusable frame.

    Adds ``message_type``, ``payload``, ``user_id`` and ``reject_reason`` to
    each frame: null for an accepted message, else one of ``invalid_json``,
    ``missing_type``, ``missing_payload``, ``dropped_type``,
    ``outside_boxes`` or ``missing_key``.
    """
    decoded = decode_frames(frames)
    # The tested fields are read once and step by step: a single large expression over the
    # payload would exceed what the JVM compiles, and run many times slower.
    names = ["Latitude", "Longitude", "UserID", "UserIdentifier"]
    layout = "struct<" + ", ".join(f"{n}: variant" for n in names) + ">"
    tested = decoded.withColumn("__tested", F.try_variant_get("payload", "$", layout))
    tested = tested.withColumn("__numbers", F.struct(*[_number(F.col("__tested")[n]).alias(n) for n in names]))
    number = {n: F.col("__numbers")[n] for n in names}
    keyed = tested.withColumn("__key", F.coalesce(*[_ident(F.col("__tested")[n], number[n]) for n in names[2:]]))
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~message_type_filter(types), F.lit(DROPPED_TYPE))
        .when(~bounding_box_filter(boxes, number["Latitude"], number["Longitude"]), F.lit(OUTSIDE_BOXES))
        .when(F.col("__key").isNull(), F.lit(MISSING_KEY))
    )
    tagged = keyed.withColumn("reject_reason", reason)
    return tagged.withColumns(
        {
            "user_id": F.when(F.col("reject_reason").isNull(), F.col("__key")),
            "payload": F.when(F.col("reject_reason").isNull(), F.col("payload")),
        }
    ).drop("__tested", "__numbers", "__key")


def accepted_messages(
    frames: DataFrame,
    types: Sequence[str] = DEFAULT_MESSAGE_TYPES,
    boxes: Sequence[Sequence[Sequence[float]]] | None = None,
) -> DataFrame:
    """Frames that decode, have a kept type, lie in a box and carry a key."""
    classified = classify_frames(frames, types, boxes)
    return keep_where(classified, F.col("reject_reason").isNull()).drop("reject_reason")
