"""Column names and schemas shared by the jobs."""

from pyspark.sql import types as T

KEY = "distributor_id"
POS = "pos_id"
AMOUNT = "value"
BATCH = "batch_id"

TRANSACTION_TOPIC = "pos-transactions"

# A message as read from a broker, and the layout of a folder that stands in for a topic.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

ARCHIVE = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField(KEY, T.StringType()),
    T.StructField(POS, T.StringType()),
    T.StructField(AMOUNT, T.DoubleType()),
])

LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One snapshot of the report; the batch id is the folder it lives in.
SNAPSHOT = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("delta_pct", T.DoubleType()),
])

REPORT = T.StructType([T.StructField(BATCH, T.LongType())] + SNAPSHOT.fields)
