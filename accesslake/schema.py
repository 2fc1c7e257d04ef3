"""Fixed schemas of the inputs, the log table and the parsed records."""

from pyspark.sql import types as T

# One delivered line as the collector stores it.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
LOG_LINES_COLUMNS = [f.name for f in LOG_LINES_SCHEMA.fields]

# Raw text lines read from files: a single text column.
TEXT_LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# The seven parts the line grammar keeps, in the order the grammar captures them.
PARSED_FIELDS = ["ip", "datetime", "request", "status", "size", "referrer", "useragent"]

# A log record is identified by its seven parsed parts.
RECORD_KEY = list(PARSED_FIELDS)

# The log table, in declared column order; partitioned by `date`.
LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("device", T.StringType()),
    ]
)
LOG_TABLE_COLUMNS = [f.name for f in LOG_TABLE_SCHEMA.fields]
PARTITION_COLUMN = "date"

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rotated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

HOST_RETIREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("retirement_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("returned_at", T.TimestampType()),
    ]
)

HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("log_format", T.StringType()),
        T.StructField("utc_offset", T.StringType()),
        T.StructField("server_software", T.StringType()),
        T.StructField("retired", T.BooleanType()),
    ]
)

IP_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
