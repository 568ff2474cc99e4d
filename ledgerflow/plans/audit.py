"""Jobs that look for lost, wrong or doubled transactions, and the statements that distributors check theirs against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timing import floor_div
from ledgerflow.operators.audit import cut_off_files, implausible, statements, unmatched_refunds
from ledgerflow.operators.ingest import validate_lines
from ledgerflow.operators.messages import decode_messages
from ledgerflow.plans.lines import VALIDATE_TRANSACTION_LINES_SQL
from ledgerflow.plans.topic import TOPIC_TRANSACTIONS_SQL, topic_records
from ledgerflow.schema import AMOUNT, KEY
from ledgerflow.sources.tables import read_table


def implausible_amounts(spark: SparkSession, folder: str, factor: float = 1000.0) -> DataFrame:
    """Archived transactions whose amount can't be right for their distributor; one of them spoils a running total."""
    return implausible(read_table(spark, folder, "txn_archive"), factor)


def refunds_without_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds that take back more than was sold before, a sign of lost sales or fraud."""
    archive = read_table(spark, folder, "txn_archive")
    return unmatched_refunds(archive.select(KEY, AMOUNT, F.coalesce("sent_at", "received_at").alias("at")), "at")


def broken_uploads(lines: DataFrame) -> DataFrame:
    """Export files that are the beginning of another one, left by uploads that broke off, and what they count twice."""
    return cut_off_files(validate_lines(lines), F.count_if(F.col("error").isNull()).alias("good_lines"),
                         F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("double_amount"))


def _month(seconds: Column) -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(F.date_from_unix_date(floor_div(seconds, 86400).cast("int")), "month")


def distributor_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement of every distributor over the archive, the export files and the transaction topic, by arrival."""
    day = F.regexp_extract("file_path", r"/(\d{4}-\d{2}-\d{2})/", 1)
    parts = [
        read_table(spark, folder, "txn_archive").select(KEY, AMOUNT, _month(F.unix_seconds("received_at")).alias("month")),
        validate_lines(read_table(spark, folder, "txn_lines")).where(F.col("error").isNull()).select(
            KEY, AMOUNT, F.trunc(F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd"), "month").alias("month")),
        decode_messages(topic_records(spark, folder).select("key", "value", "partition", "offset", "timestamp")).select(
            KEY, AMOUNT, _month(F.unix_seconds("timestamp")).alias("month"))]
    return statements(parts[0].unionByName(parts[1]).unionByName(parts[2]))


# Checking SQL (DuckDB).
IMPLAUSIBLE_AMOUNTS_SQL = """
WITH u AS (SELECT distributor_id, quantile_cont(abs(value), 0.5) AS usual_amount FROM txn_archive WHERE isfinite(value) GROUP BY 1)
SELECT received_at AT TIME ZONE 'UTC' AS received_at, sent_at AT TIME ZONE 'UTC' AS sent_at, distributor_id, pos_id, value, usual_amount
FROM txn_archive LEFT JOIN u USING (distributor_id)
WHERE NOT isfinite(value) OR abs(value) > 1000 * usual_amount"""

DISTRIBUTOR_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT distributor_id, value, date_trunc('month', received_at)::DATE AS month FROM txn_archive
  UNION ALL SELECT distributor_id, value, date_trunc('month', TRY_CAST(regexp_extract(file_path, '/(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE))::DATE
  FROM ({VALIDATE_TRANSACTION_LINES_SQL}) WHERE error IS NULL
  UNION ALL SELECT distributor_id, value, date_trunc('month', "timestamp")::DATE FROM ({TOPIC_TRANSACTIONS_SQL})),
m AS (
  SELECT distributor_id, month, coalesce(sum(value) FILTER (WHERE value > 0), 0) AS sales,
         coalesce(sum(value) FILTER (WHERE value < 0), 0) AS refunds, count(*) AS transactions
  FROM t GROUP BY 1, 2),
c AS (SELECT *, sum(sales + refunds) OVER (PARTITION BY distributor_id ORDER BY month NULLS FIRST) AS closing FROM m)
SELECT distributor_id, month, lag(closing, 1, 0) OVER (PARTITION BY distributor_id ORDER BY month NULLS FIRST) AS opening,
       sales, refunds, transactions, closing
FROM c"""
