"""Fixed schemas of every input, declared up front and never inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

CALL_COLUMNS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]

# Typed call records: times are epoch milliseconds, durations seconds.
CALL_RECORD = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("call_out", T.StringType()),
    T.StructField("call_in", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("call_time", T.LongType()),
    T.StructField("duration", T.LongType()),
])

CALL_LOG = T.StructType(CALL_RECORD.fields + [
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.LongType()),
])

CALL_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

OP_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("operate_type", T.StringType()),
    T.StructField("time", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Broker records carry the same columns as Spark's Kafka source.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

BASE_VOLTAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("system_id", T.StringType()),
    T.StructField("mrid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nomkv", T.StringType()),
    T.StructField("last_refresh_time", T.TimestampNTZType()),
])

VOLTAGE_LEVEL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("system_id", T.StringType()),
    T.StructField("mrid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("substation", T.StringType()),
    T.StructField("base_voltage", T.StringType()),
    T.StructField("last_refresh_time", T.TimestampNTZType()),
])

PHONE_BOOK = T.StructType([
    T.StructField("phone_number", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The ten string fields of a voltage-level message, in declaration order.
GRID_FIELDS = ["pathName", "Substation", "mRID", "BaseVoltage", "system_id", "Num", "name",
               "lowkV", "type", "highkV"]

GRID_MESSAGE = T.StructType([T.StructField(f, T.StringType()) for f in GRID_FIELDS])

BASE_VOLTAGE_READ = T.StructType([T.StructField("read_id", T.LongType()), T.StructField("mrid", T.StringType()), T.StructField("name", T.StringType()),
                                  T.StructField("nomkv", T.StringType()), T.StructField("arrival_time", T.LongType())])

VOLTAGE_LEVEL_READ = T.StructType([T.StructField("read_id", T.LongType()), T.StructField("mrid", T.StringType()), T.StructField("name", T.StringType()),
                                   T.StructField("substation", T.StringType()), T.StructField("base_voltage", T.StringType()),
                                   T.StructField("arrival_time", T.LongType())])

SCHEMAS = {
    "base_voltage_reads": BASE_VOLTAGE_READ,
    "voltage_level_reads": VOLTAGE_LEVEL_READ,
    "call_log": CALL_LOG,
    "call_feed": CALL_FEED,
    "login_events": LOGIN_EVENTS,
    "op_events": OP_EVENTS,
    "text_lines": TEXT_LINES,
    "grid_messages": BROKER_RECORD,
    "kv_records": BROKER_RECORD,
    "base_voltage": BASE_VOLTAGE,
    "voltage_level": VOLTAGE_LEVEL,
    "phone_book": PHONE_BOOK,
}
