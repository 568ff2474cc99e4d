"""Jobs over ``topic_records``: messages as read from the broker.

Only the transaction topic feeds totals; its values must all decode, so a bad value fails
the job, as the consumer would fail its batch. Batches are cut by the record's arrival
``timestamp``; the key (send time) is only printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import transaction_log_line
from ledgerflow.operators.batching import tumbling_batches
from ledgerflow.operators.messages import decode_messages, encode_messages, recover_messages
from ledgerflow.operators.report import export_report_text, format_report
from ledgerflow.operators.totals import batch_sums, final_totals, latest_totals, running_totals
from ledgerflow.schema import AMOUNT, BATCH, KEY, POS, TRANSACTION_TOPIC
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import Topic, publish, read_topic

BATCH_SECONDS = 3

# Messages that one task sorts when a topic is put in another order.
TASK_ROWS = 200_000


def topic_records(spark: SparkSession, folder: str, topic: str | None = TRANSACTION_TOPIC) -> DataFrame:
    """Raw records of one topic (all topics when ``topic`` is None)."""
    records = read_table(spark, folder, "topic_records")
    return records if topic is None else records.where(F.col("topic") == topic)


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(topic_records(spark, folder).select("key", "value", "partition", "offset", "timestamp"))


def _batched(spark: SparkSession, folder: str, width_s: int) -> DataFrame:
    return tumbling_batches(_transactions(spark, folder).select("timestamp", KEY, AMOUNT), "timestamp", width_s)


def decode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Timed transactions of the transaction topic; fails on any undecodable value."""
    return _transactions(spark, folder).select("partition", "offset", "epoch_s", KEY, POS, AMOUNT)


def decode_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every topic, setting undecodable messages aside with a reason.

    The decoded records are written once, split by outcome, into a work table; the
    undecodable ones under ``status=quarantine`` are the quarantine that operators inspect.
    Returns all records with ``error`` null for good ones.
    """
    records = topic_records(spark, folder, topic=None).select("key", "value", "topic", "partition", "offset")
    decoded = decode_messages(records, strict=False)
    out = new_work_dir(spark, "decode_with_quarantine")
    (decoded.withColumn("status", F.when(F.col("error").isNull(), "good").otherwise("quarantine"))
     .write.partitionBy("status").parquet(out))
    return (spark.read.parquet(out)
            .select("topic", "partition", "offset", "epoch_s", KEY, POS, AMOUNT, "error"))


def recover_undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions rescued from messages of any topic that the consumer can't decode, or ``lost`` where no layout fits."""
    return recover_messages(topic_records(spark, folder, topic=None).select("topic", "partition", "offset", "value"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic partition and decode outcome, so a poisoned topic or partition stands out.

    ``error`` is null for messages that decode; the offsets are the first and last with that outcome.
    """
    records = topic_records(spark, folder, topic=None).select("key", "value", "topic", "partition", "offset")
    decoded = decode_messages(records, strict=False)
    return decoded.groupBy("topic", "partition", "error").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def topic_batch_sums(spark: SparkSession, folder: str, width_s: int = BATCH_SECONDS) -> DataFrame:
    """Sum and count of each distributor's amounts per arrival batch of the transaction topic."""
    return batch_sums(_batched(spark, folder, width_s))


def topic_running_totals(spark: SparkSession, folder: str, width_s: int = BATCH_SECONDS) -> DataFrame:
    """Dense report of running totals and delta % per distributor, batches cut by arrival."""
    return running_totals(batch_sums(_batched(spark, folder, width_s)))


def topic_final_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and message count per distributor over the whole transaction topic."""
    return final_totals(_transactions(spark, folder).select(KEY, AMOUNT))


def latest_distributor_totals(spark: SparkSession, folder: str, width_s: int = BATCH_SECONDS) -> DataFrame:
    """Current total and latest delta % of every distributor (the report's last snapshot)."""
    return latest_totals(_batched(spark, folder, width_s)).select(KEY, BATCH, "total", "delta_pct")


def transaction_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One human-readable log line per received transaction."""
    t = _transactions(spark, folder)
    return t.select("partition", "offset",
                    transaction_log_line(F.col("epoch_s"), F.col(KEY), F.col(POS), F.col(AMOUNT)).alias("line"))


def repeated_send_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far repeated sends inflate each distributor's total.

    Messages carry no transaction id, so every copy counts. Messages with the same key and value bytes are one send
    and its repeats; without a key a message is never a repeat. Only keys and values are shuffled to find sends with
    repeats. These few are decoded again, and join the messages as rows that tell how often they came ``again``.
    """
    records = topic_records(spark, folder).select("key", "value", "partition", "offset")
    repeated = records.where(F.col("key").isNotNull()).groupBy("key", "value").agg((F.count("*") - 1).alias("again")).where("again > 0")
    messages = decode_messages(records).select(KEY, AMOUNT, F.lit(0).alias("again"))
    rows = messages.unionByName(decode_messages(repeated, strict=False).select(KEY, AMOUNT, "again"))
    more = F.col("again") > 0
    return rows.groupBy(KEY).agg(
        F.count_if(~more).alias("messages"), F.sum(F.when(~more, F.col(AMOUNT))).alias("total"), F.sum("again").alias("repeats"),
        F.coalesce(F.sum(F.when(more, F.col("again") * F.col(AMOUNT))), F.lit(0.0)).alias("repeated_amount"))


def publish_by_distributor(records: DataFrame, topic: Topic, partitions: int = 8, task_rows: int = TASK_ROWS) -> None:
    """Publish recorded messages again, keyed by distributor, so that each distributor's lie in one partition in order of arrival.

    Send-time keys scatter them. The old partition, offset and key travel as headers; values stay as they are. An
    undecodable value fails the job before anything is published.

    In a folder topic a partition is written by many tasks of about ``task_rows`` messages: the sorted messages pass through a
    work table, and each stretch of a partition is moved up by the number of messages in those before it. A broker numbers
    messages as they arrive, so there one task sends a whole partition.
    """
    place = {"old_partition": F.encode(F.col("partition").cast("string"), "UTF-8"),
             "old_offset": F.encode(F.col("offset").cast("string"), "UTF-8"), "old_key": F.col("old_key")}
    headers = F.array(*[F.struct(F.lit(name).alias("key"), value.alias("value")) for name, value in place.items()])
    decoded = decode_messages(records.select("key", "value", "partition", "offset", "timestamp", F.col("key").alias("old_key"),
                                             F.col("value").alias("bytes")))
    message = [F.encode(KEY, "UTF-8").alias("key"), F.col("bytes").alias("value"), headers.alias("headers")]
    order = ["timestamp", "partition", "offset"]
    if topic.folder is None:
        publish(decoded.repartition(partitions, KEY).sortWithinPartitions(*order).select(*message), topic)
        return
    spark = records.sparkSession
    work = new_work_dir(spark, "publish_by_distributor")
    tasks = max(partitions, -(-records.count() // task_rows))
    (decoded.withColumn("to", F.pmod(F.hash(KEY), F.lit(partitions)))
     .repartitionByRange(tasks, "to", *order).sortWithinPartitions("to", *order)
     .select("to", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"), *message).write.parquet(work))
    rows = spark.read.parquet(work)
    before = Window.partitionBy("to").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("to", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "to", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    publish(rows.join(F.broadcast(stretches), ["to", "task"]).select(
        "key", "value", "headers", F.col("to").alias("partition"), (F.col("row") + F.col("shift")).alias("offset")), topic, placed=True)
    written = spark._jvm.org.apache.hadoop.fs.Path(work)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)


def _positions(messages: DataFrame, block: int = TASK_ROWS) -> DataFrame:
    """Add each message's place among those with its key in ``position``, counted in blocks of offsets, so no task holds a whole key."""
    blocked = messages.withColumn("_block", F.floor(F.col("offset") / block))
    before = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocked.groupBy("key", "_block").agg(F.count("*").alias("_rows")).select(
        "key", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("key", "_block").orderBy("offset"))
    return (blocked.withColumn("_place", place).join(earlier, ["key", "_block"])
            .withColumn("position", F.col("_earlier") + F.col("_place")).drop("_block", "_place", "_earlier"))


def rekey_topic_by_distributor(spark: SparkSession, folder: str, topic_name: str = "pos-transactions-by-distributor",
                               partitions: int = 8) -> DataFrame:
    """The transaction topic keyed by distributor: where each message was, where it is now, and its place among its distributor's."""
    topic = Topic(topic_name, new_work_dir(spark, "rekey_topic_by_distributor"))
    publish_by_distributor(topic_records(spark, folder), topic, partitions)

    def header(name: str) -> Column:
        return F.element_at(F.map_from_entries("headers"), F.lit(name))

    return _positions(read_topic(spark, topic)).select(
        header("old_partition").cast("string").cast("int").alias("old_partition"),
        header("old_offset").cast("string").cast("long").alias("old_offset"), header("old_key").alias("old_key"),
        "key", "value", "partition", "offset", "position")


def format_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The 3-second report rendered as legacy text lines (two decimals, trailing space)."""
    return format_report(topic_running_totals(spark, folder))


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole 3-second report as one legacy text file; returns its numbered lines."""
    out = new_work_dir(spark, "export_report_csv")
    return export_report_text(topic_running_totals(spark, folder), out, single_file=True)


def encode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows as topic messages keyed by their recorded send second."""
    archive = read_table(spark, folder, "txn_archive")
    return encode_messages(archive.withColumn("epoch_s", F.unix_seconds("sent_at")))


# ---- Checking SQL (DuckDB), over the tables registered as views ---------------------

def _varint_sql(vh: str) -> str:
    """DuckDB expression: value of a 1 to 3 byte varint given as hex."""
    b = [f"(CASE WHEN length({vh}) >= {2 * i + 2} THEN TRY_CAST('0x' || substr({vh}, {2 * i + 1}, 2) AS INTEGER) ELSE 0 END)"
         for i in range(3)]
    return f"(({b[0]} & 127) + (({b[1]} & 127) << 7) + (({b[2]} & 127) << 14))"


_VARINT_RE_SQL = "'^((?:[89A-F][0-9A-F]){0,2}[0-7][0-9A-F])'"

# Decoded transactions of the transaction topic: an independent decoder written in SQL.
TOPIC_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", "timestamp", key, hex(value) AS h
  FROM topic_records WHERE topic = 'pos-transactions'),
s1 AS (SELECT *, regexp_extract(h, {_VARINT_RE_SQL}, 1) AS vh1 FROM r),
s2 AS (SELECT *, {_varint_sql('vh1')} // 2 AS len1, substr(h, length(vh1) + 1) AS body1 FROM s1),
s3 AS (SELECT *, substr(body1, 1, 2 * len1) AS kh, substr(body1, 2 * len1 + 1) AS rest1 FROM s2),
s4 AS (SELECT *, regexp_extract(rest1, {_VARINT_RE_SQL}, 1) AS vh2 FROM s3),
s5 AS (SELECT *, {_varint_sql('vh2')} // 2 AS len2, substr(rest1, length(vh2) + 1) AS body2 FROM s4),
s6 AS (SELECT *, substr(body2, 1, 2 * len2) AS ph, substr(body2, 2 * len2 + 1, 16) AS dh FROM s5),
s7 AS (SELECT *, ('0x' || substr(dh, 15, 2) || substr(dh, 13, 2) || substr(dh, 11, 2) || substr(dh, 9, 2)
                   || substr(dh, 7, 2) || substr(dh, 5, 2) || substr(dh, 3, 2) || substr(dh, 1, 2))::UBIGINT AS bits
       FROM s6),
s8 AS (SELECT *, ((bits >> 52) & 2047)::INTEGER AS e, (bits & 4503599627370495)::DOUBLE AS m, bits >> 63 AS neg FROM s7)
SELECT "partition", "offset", "timestamp",
       CASE WHEN key IS NULL THEN NULL
            ELSE ((('0x' || hex(key))::UBIGINT)::HUGEINT
                  - CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
                         THEN 18446744073709551616 ELSE 0 END)::BIGINT END AS epoch_s,
       decode(unhex(kh)) AS distributor_id, decode(unhex(ph)) AS pos_id,
       (CASE WHEN neg = 1 THEN -1.0 ELSE 1.0 END)
       * CASE WHEN e = 2047 THEN CASE WHEN m = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
              WHEN e = 0 THEN m * pow(2.0, -1074)
              ELSE (1.0 + m * pow(2.0, -52)) * pow(2.0, e - 1023) END AS value
FROM s8"""

DECODE_TRANSACTION_MESSAGES_SQL = f"""
SELECT "partition", "offset", epoch_s, distributor_id, pos_id, value FROM ({TOPIC_TRANSACTIONS_SQL})"""

TOPIC_BATCHES_SQL = f"""
SELECT (epoch_ms("timestamp") // 1000) // 3 AS batch_id, distributor_id, value
FROM ({TOPIC_TRANSACTIONS_SQL})"""

TOPIC_BATCH_SUMS_SQL = f"""
SELECT batch_id, distributor_id, sum(value) AS batch_sum, count(*) AS rows
FROM ({TOPIC_BATCHES_SQL}) GROUP BY 1, 2"""

TOPIC_RUNNING_TOTALS_SQL = f"""
WITH b AS ({TOPIC_BATCH_SUMS_SQL}),
grid AS (
  SELECT distributor_id, unnest(generate_series(min(batch_id), (SELECT max(batch_id) FROM b))) AS batch_id
  FROM b GROUP BY distributor_id),
sparse AS (
  SELECT batch_id, distributor_id,
         sum(batch_sum) OVER (PARTITION BY distributor_id ORDER BY batch_id) AS t
  FROM b),
r AS (
  SELECT g.batch_id, g.distributor_id,
         last_value(s.t IGNORE NULLS) OVER (PARTITION BY g.distributor_id ORDER BY g.batch_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM grid g LEFT JOIN sparse s USING (batch_id, distributor_id))
SELECT batch_id, distributor_id, total,
       100 * ((total - coalesce(lag(total) OVER (PARTITION BY distributor_id ORDER BY batch_id), 0))
              / CASE WHEN total = 0 THEN 1 ELSE total END) AS delta_pct
FROM r"""

TOPIC_FINAL_TOTALS_SQL = f"""
SELECT distributor_id, sum(value) AS total, count(*) AS rows FROM ({TOPIC_TRANSACTIONS_SQL}) GROUP BY 1"""

REPEATED_SEND_IMPACT_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", key IS NOT NULL AND row_number() OVER (PARTITION BY key, value) > 1 AS again
  FROM topic_records WHERE topic = 'pos-transactions')
SELECT distributor_id, count(*) AS messages, sum(value) AS total, count(*) FILTER (WHERE again) AS repeats,
       coalesce(sum(value) FILTER (WHERE again), 0) AS repeated_amount
FROM ({TOPIC_TRANSACTIONS_SQL}) JOIN r USING ("partition", "offset") GROUP BY 1"""

LATEST_DISTRIBUTOR_TOTALS_SQL = f"""
WITH t AS ({TOPIC_BATCHES_SQL}), m AS (SELECT max(batch_id) AS last FROM t)
SELECT distributor_id, (SELECT last FROM m) AS batch_id, sum(value) AS total,
       100 * (coalesce(sum(value) FILTER (WHERE batch_id = (SELECT last FROM m)), 0)
              / CASE WHEN sum(value) = 0 THEN 1 ELSE sum(value) END) AS delta_pct
FROM t GROUP BY 1"""

_TWO_DECIMALS_SQL = ("CASE WHEN lower(CAST({x} AS VARCHAR)) LIKE '%nan' THEN 'NaN' "
                     "WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END "
                     "ELSE CASE WHEN CAST({x} AS VARCHAR) LIKE '-%' AND TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 2)) = 0 THEN '-0.00' "
                     "ELSE CAST(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END END")

FORMAT_REPORT_TEXT_SQL = f"""
SELECT batch_id, distributor_id,
       batch_id || ',' || distributor_id || ',' || {_TWO_DECIMALS_SQL.format(x='total')} || ','
       || {_TWO_DECIMALS_SQL.format(x='delta_pct')} || ' ' AS line
FROM ({TOPIC_RUNNING_TOTALS_SQL})"""

EXPORT_REPORT_CSV_SQL = f"""
SELECT 1 AS line_no, 'rdd_id,key,sum,delta %' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY batch_id, encode(distributor_id)) AS line_no, line
FROM ({FORMAT_REPORT_TEXT_SQL})"""

TRANSACTION_LOG_LINES_SQL = f"""
SELECT "partition", "offset",
       '[' || coalesce(regexp_replace(strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%dT%H:%M:%S'),
                                     ':00$', ''), 'null')
       || '] Distributor ID: ' || distributor_id || ' \t  pos ID: ' || pos_id || ' \t value: '
       || CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN 'NaN'
               WHEN isinf(value) THEN CASE WHEN value > 0 THEN 'Infinity' ELSE '-Infinity' END
               ELSE CAST(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR) END
       || ' ' AS line
FROM ({TOPIC_TRANSACTIONS_SQL})"""

# Decode outcome of every message of every topic, with a fault-tolerant SQL decoder.
_OUTCOMES_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", key, value, hex(value) AS h FROM topic_records),
s1 AS (SELECT *, regexp_extract(h, {_VARINT_RE_SQL}, 1) AS vh1 FROM r),
s2 AS (SELECT *, {_varint_sql('vh1')} AS v1, substr(h, length(vh1) + 1) AS body1 FROM s1),
s3 AS (SELECT *, vh1 <> '' AND v1 % 2 = 0 AND length(body1) >= v1 AS ok1 FROM s2),
s4 AS (SELECT *, CASE WHEN ok1 THEN substr(body1, 1, v1) END AS kh,
              CASE WHEN ok1 THEN substr(body1, v1 + 1) END AS rest1 FROM s3),
s5 AS (SELECT *, regexp_extract(rest1, {_VARINT_RE_SQL}, 1) AS vh2 FROM s4),
s6 AS (SELECT *, {_varint_sql('vh2')} AS v2, substr(rest1, length(vh2) + 1) AS body2 FROM s5),
s7 AS (SELECT *, coalesce(ok1 AND vh2 <> '' AND v2 % 2 = 0 AND length(body2) >= v2 + 16, false) AS ok2 FROM s6)
SELECT topic, "partition", "offset", key, body2, v2, try(decode(unhex(kh))) AS k,
       try(decode(unhex(substr(body2, 1, v2)))) AS p,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT ok2 OR try(decode(unhex(kh))) IS NULL OR try(decode(unhex(substr(body2, 1, v2)))) IS NULL
            THEN 'undecodable' END AS error
FROM s7"""

DECODE_WITH_QUARANTINE_SQL = f"""
WITH o AS ({_OUTCOMES_SQL}),
b AS (
  SELECT *, CASE WHEN error IS NULL THEN
              TRY_CAST('0x' || substr(body2, v2 + 15, 2) || substr(body2, v2 + 13, 2) || substr(body2, v2 + 11, 2)
                       || substr(body2, v2 + 9, 2) || substr(body2, v2 + 7, 2) || substr(body2, v2 + 5, 2)
                       || substr(body2, v2 + 3, 2) || substr(body2, v2 + 1, 2) AS UBIGINT) END AS bits
  FROM o),
f AS (SELECT *, ((bits >> 52) & 2047)::INTEGER AS e, (bits & 4503599627370495)::DOUBLE AS m, bits >> 63 AS neg FROM b)
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(key) = 8 THEN
            ((('0x' || hex(key))::UBIGINT)::HUGEINT
             - CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
                    THEN 18446744073709551616 ELSE 0 END)::BIGINT END AS epoch_s,
       CASE WHEN error IS NULL THEN k END AS distributor_id,
       CASE WHEN error IS NULL THEN p END AS pos_id,
       CASE WHEN error IS NULL THEN
         (CASE WHEN neg = 1 THEN -1.0 ELSE 1.0 END)
         * CASE WHEN e = 2047 THEN CASE WHEN m = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
                WHEN e = 0 THEN m * pow(2.0, -1074)
                ELSE (1.0 + m * pow(2.0, -52)) * pow(2.0, e - 1023) END END AS value,
       error
FROM f"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT topic, "partition", error, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM ({_OUTCOMES_SQL}) GROUP BY 1, 2, 3"""


def _varint_hex_sql(n: str) -> str:
    """DuckDB expression: hex of the varint of a non-negative number below 2**21."""
    byte = "lpad(upper(to_hex({x})), 2, '0')"
    return (f"CASE WHEN {n} < 128 THEN {byte.format(x=n)} "
            f"WHEN {n} < 16384 THEN {byte.format(x=f'(({n}) & 127) | 128')} || {byte.format(x=f'({n}) >> 7')} "
            f"ELSE {byte.format(x=f'(({n}) & 127) | 128')} || {byte.format(x=f'((({n}) >> 7) & 127) | 128')} "
            f"|| {byte.format(x=f'({n}) >> 14')} END")


def _string_hex_sql(col: str) -> str:
    return f"({_varint_hex_sql(f'octet_length(encode({col})) * 2')} || hex(encode({col})))"


def encoded_rows_sql(source_sql: str, keep: str, key_sql: str) -> str:
    """DuckDB SQL encoding rows of ``source_sql`` (distributor_id, pos_id, value) as Avro
    values, keeping the columns ``keep`` and adding ``key_sql``. The double's bit pattern is
    rebuilt from its exponent and mantissa."""
    return f"""
WITH a AS (
  SELECT *, abs(value) AS mag, lower(CAST(value AS VARCHAR)) LIKE '%nan' AS is_nan,
         TRY_CAST(floor(log2(abs(value))) AS INTEGER) AS e0
  FROM ({source_sql})),
b AS (
  SELECT *, CASE WHEN is_nan OR mag = 0 OR isinf(mag) THEN 0
                 WHEN pow(2.0, e0) > mag THEN e0 - 1 WHEN pow(2.0, e0 + 1) <= mag THEN e0 + 1 ELSE e0 END AS e
  FROM a),
c AS (
  SELECT *, CASE WHEN is_nan THEN 9221120237041090560::UBIGINT
                 WHEN isinf(mag) THEN 9218868437227405312::UBIGINT
                 WHEN mag = 0 THEN 0::UBIGINT
                 WHEN mag < pow(2.0, -1022) THEN (mag * pow(2.0, 1022) * pow(2.0, 52))::UBIGINT
                 ELSE ((e + 1023)::UBIGINT << 52) | ((mag / pow(2.0, e) - 1.0) * pow(2.0, 52))::UBIGINT END
            | CASE WHEN NOT is_nan AND (value < 0 OR (value = 0 AND CAST(value AS VARCHAR) LIKE '-%'))
                   THEN 9223372036854775808::UBIGINT ELSE 0::UBIGINT END AS bits
  FROM b),
d AS (SELECT *, lpad(upper(to_hex(bits)), 16, '0') AS bh FROM c)
SELECT {keep}{key_sql}
       unhex({_string_hex_sql('distributor_id')} || {_string_hex_sql('pos_id')}
             || substr(bh, 15, 2) || substr(bh, 13, 2) || substr(bh, 11, 2) || substr(bh, 9, 2)
             || substr(bh, 7, 2) || substr(bh, 5, 2) || substr(bh, 3, 2) || substr(bh, 1, 2)) AS value
FROM d"""


# Archive rows as messages: 8-byte big-endian send second, then the Avro datum.
ENCODE_TRANSACTION_MESSAGES_SQL = encoded_rows_sql(
    "SELECT * FROM txn_archive", "",
    "CASE WHEN sent_at IS NOT NULL THEN unhex(lpad(upper(to_hex(epoch_us(sent_at) // 1000000)), 16, '0')) END AS key,")


# The transaction topic's records unchanged; timestamps as UTC wall-clock time.
SUBSCRIBE_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", timestamp_type
FROM topic_records WHERE topic = 'pos-transactions'"""

# Decoded transactions landed with their arrival and send times.
TOPIC_ARCHIVE_SQL = f"""
SELECT "partition", "offset", make_timestamp(epoch_us("timestamp")) AS received_at,
       make_timestamp(epoch_s * 1000000) AS sent_at, distributor_id, pos_id, value
FROM ({TOPIC_TRANSACTIONS_SQL})"""
