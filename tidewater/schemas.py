"""Schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

DIMENSION_TYPE = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in ("A", "B", "C", "D")]
)

ETA_TYPE = T.StructType(
    [
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Hour", T.IntegerType()),
        T.StructField("Minute", T.IntegerType()),
        T.StructField("estimatedTime", T.StringType()),
    ]
)

# AIS payload fields of a fused vessel record, in raw-table order, with types.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("UserID", T.LongType()),
    ("MessageID", T.LongType()),
    ("RepeatIndicator", T.LongType()),
    ("Timestamp", T.LongType()),
    ("AisVersion", T.LongType()),
    ("ImoNumber", T.LongType()),
    ("Type", T.LongType()),
    ("FixType", T.LongType()),
    ("TrueHeading", T.LongType()),
    ("RateOfTurn", T.LongType()),
    ("NavigationalStatus", T.LongType()),
    ("CommunicationState", T.LongType()),
    ("SpecialManoeuvreIndicator", T.LongType()),
    ("Spare", T.LongType()),
    ("Spare1", T.LongType()),
    ("Spare2", T.LongType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Sog", T.DoubleType()),
    ("Cog", T.DoubleType()),
    ("MaximumStaticDraught", T.DoubleType()),
    ("Valid", T.BooleanType()),
    ("Raim", T.BooleanType()),
    ("Dte", T.BooleanType()),
    ("PositionAccuracy", T.BooleanType()),
    ("AssignedMode", T.BooleanType()),
    ("CommunicationStateIsItdma", T.BooleanType()),
    ("ClassBDsc", T.BooleanType()),
    ("ClassBBand", T.BooleanType()),
    ("ClassBUnit", T.BooleanType()),
    ("ClassBMsg22", T.BooleanType()),
    ("ClassBDisplay", T.BooleanType()),
    ("Name", T.StringType()),
    ("CallSign", T.StringType()),
    ("Destination", T.StringType()),
    ("Dimension", DIMENSION_TYPE),
    ("Eta", ETA_TYPE),
]

PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# Lineage columns stamped by the loader on every raw record.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("raw_id", T.StringType()),
    ("extracted_at", T.TimestampType()),
    ("generation_id", T.LongType()),
    ("source_file_url", T.StringType()),
    ("source_file_modified", T.TimestampType()),
]

PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PAYLOAD_FIELDS])

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in LINEAGE_FIELDS + PAYLOAD_FIELDS]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Columns of the gold current-state table, in published order.
GOLD_COLUMNS = [
    "unique_row_id",
    "user_id",
    "name",
    "imo_number",
    "latitude",
    "longitude",
    "speed_over_ground_knots",
    "speed_over_ground_kmh",
    "course_over_ground_degrees",
    "navigation_status",
    "dimension_length_meters",
    "dimension_width_meters",
    "eta_date",
    "type",
    "extracted_at",
    "vessel_description",
    "vessel_flag_country",
    "destination_country_code",
    "destination_country",
    "port_name",
    "latitude_destination",
    "longitude_destination",
    "distance_to_destination_kilometers",
]

# The message types the collector keeps; long-range broadcasts are dropped.
DEFAULT_MESSAGE_TYPES = (
    "PositionReport",
    "ShipStaticData",
    "StandardClassBPositionReport",
)

# The whole world as one [[lat, lon], [lat, lon]] box.
WORLD_BOX = [[-90.0, -180.0], [90.0, 180.0]]
