"""Declared schemas and the constants that define the summary format."""

from __future__ import annotations

from pyspark.sql import types as T

# The string a recorder writes when no traffic signal is in view.
NO_SIGNAL = "None"

# Object classes that a summary reports, in the order of its columns.
REPORTED_CLASSES = ("PEDESTRIAN", "VEHICLE", "BICYCLE")

# Encounter kinds of a summary: signal intervals first, then the reported classes lower-cased.
KINDS = ("traffic_light", "pedestrian", "vehicle", "bicycle")

# The six count columns of a summary, and the keys a ranking may sort by.
COUNT_COLUMNS = (
    "traffic_light_count",
    "pedestrian_count",
    "vehicle_count",
    "bicycle_count",
    "frame_count",
    "object_encounter_count",
)
SORT_KEYS = COUNT_COLUMNS + ("record_name",)

# Shortest signal run reported as an interval.
MIN_SIGNAL_FRAMES = 2

# Text format of every time a result shows (UTC, whole seconds).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CAR = T.StructType(
    [
        T.StructField("timestampSec", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("positionX", T.DoubleType()),
        T.StructField("positionY", T.DoubleType()),
    ]
)
SIGNAL = T.StructType([T.StructField("currentSignal", T.StringType())])
DETECTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestampSec", T.DoubleType()),
    ]
)
OBJECTS = T.ArrayType(DETECTION)

# One row per stored frame document.
FRAMES = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("record_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("frame_pos", T.LongType()),
        T.StructField("sequenceNum", T.LongType()),
        T.StructField("autoDrivingCar", CAR),
        T.StructField("trafficSignal", SIGNAL),
        T.StructField("object", OBJECTS),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
FRAME_COLUMNS = tuple(f.name for f in FRAMES.fields)

# The frame store adds the original JSON text of each frame.
STORE = T.StructType(FRAMES.fields + [T.StructField("payload", T.StringType())])

# Columns a load of landing files produces.
LOADED_COLUMNS = (
    "record_name",
    "source_file",
    "frame_pos",
    "sequenceNum",
    "autoDrivingCar",
    "trafficSignal",
    "object",
    "payload",
)

# One landing file.
RECORDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

SIGNAL_ENCOUNTER = T.StructType(
    [
        T.StructField("start_time", T.StringType()),
        T.StructField("start_frame", T.LongType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("end_frame", T.LongType()),
    ]
)
TRACK_ENCOUNTER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("start_frame", T.LongType()),
        T.StructField("end_frame", T.LongType()),
    ]
)

# One summary per recording.
SUMMARY = T.StructType(
    [T.StructField("record_name", T.StringType())]
    + [T.StructField("traffic_light_time", T.ArrayType(SIGNAL_ENCOUNTER))]
    + [T.StructField(f"{k}_time", T.ArrayType(TRACK_ENCOUNTER)) for k in KINDS[1:]]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY.fields)

# Stored summary documents carry a document id and the time they were written.
STORED_SUMMARY = T.StructType(
    [T.StructField("summary_id", T.StringType())]
    + SUMMARY.fields
    + [T.StructField("stored_at", T.TimestampType())]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("record_name", T.StringType()),
        T.StructField("frame_start", T.StringType()),
        T.StructField("frame_end", T.StringType()),
        T.StructField("sort_key", T.StringType()),
    ]
)

# The drive log: which car made a recording, and where.
DRIVES = T.StructType(
    [
        T.StructField("drive_id", T.LongType()),
        T.StructField("record_name", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Routes of the serving layer.
FRAME_ROUTE = "/api_request_frame"
RANK_ROUTE = "/api_spark_search"
LIST_ROUTE = "/api_get_records_array"
