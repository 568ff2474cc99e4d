"""Converting transactions to topic messages and back, older and foreign layouts included.

All of these are plain column expressions (see ``ledgerflow.functions.avro``), so they
apply unchanged to a table or a stream, and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.avro import decode_key, decode_value, encode_key, encode_value, read_strings, short_amount
from ledgerflow.schema import AMOUNT, KEY, POS


def encode_messages(df: DataFrame, epoch_col: str = "epoch_s", keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions (epoch seconds, distributor, point of sale, amount) to ``key, value`` bytes."""
    return df.select(*keep,
                     encode_key(F.col(epoch_col)).alias("key"),
                     encode_value(F.col(KEY), F.col(POS), F.col(AMOUNT)).alias("value"))


def decode_messages(df: DataFrame, strict: bool = True) -> DataFrame:
    """Messages (``key``, ``value`` and any other columns) to timed transactions.

    Adds ``epoch_s`` from the key (null for a null key) and replaces ``value`` by the
    decoded ``distributor_id``, ``pos_id`` and amount ``value``. With ``strict`` an
    undecodable or null value fails the job (or the micro-batch); otherwise the reason is
    kept in an ``error`` column and the decoded fields are null.
    """
    others = [c for c in df.columns if c not in ("key", "value")]
    decoded = decode_value(df.withColumn("epoch_s", decode_key(F.col("key"))), "value")
    out = decoded.select(*others, "epoch_s", KEY, POS, F.col("amount").alias(AMOUNT),
                         F.col("decode_error").alias("error"))
    if not strict:
        return out
    where = [F.lit("undecodable message")]
    for c in ("topic", "partition", "offset"):
        if c in others:
            where += [F.lit(f" {c}="), F.col(c).cast("string")]
    bad = F.col("error").isNotNull()
    failure = F.raise_error(F.concat(*where))
    # A filter fails whatever is read, a count included. Spark never moves a filter below a random column that it
    # reads, so this one stays above the decoding steps; moved down, it would repeat all of them inside itself.
    pinned = out.withColumn("_pin", F.rand(0))
    return pinned.where((F.col("_pin") >= 0) & F.when(bad, failure.cast("boolean")).otherwise(True)).drop("error", "_pin")


def recover_messages(df: DataFrame) -> DataFrame:
    """Read messages that ``decode_messages`` calls undecodable in the other layouts that clients have sent.

    ``layout`` is ``float`` for the two strings with a 4-byte amount, ``json`` for one JSON object with the strings
    ``distributor`` and ``pos`` and the number ``amount``, else ``lost``, without ids and amount. A value of today's layout that
    was cut short to 4 bytes of its amount can't be told from ``float``. All other columns are kept.
    """
    others = [c for c in df.columns if c not in ("key", "value")]
    value, end = F.col("value"), F.col("_r_end")
    read = read_strings(df, "value", "_r")
    bad = read.where(value.isNotNull() & F.coalesce(F.octet_length(value) - end + 1 < 8, F.lit(True)))
    text = value.cast("string")
    # The parser stops after the first JSON value. Inside an array and inside an object, text that goes on fails at least once.
    alone = F.try_parse_json(F.concat(F.lit('{"message":'), text, F.lit("}"))).isNotNull()
    found = F.when(F.is_valid_utf8(text) & alone, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    bad = bad.withColumns({"_short": short_amount(value, end), "_json": found})

    def field(name: str, kinds: str) -> Column:
        part = F.try_variant_get("_json", f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(part).rlike(kinds), part)

    bad = bad.withColumns({"_d": field("distributor", "^STRING$").try_cast("string"), "_p": field("pos", "^STRING$").try_cast("string"),
                           "_a": field("amount", r"^(BIGINT|DOUBLE|DECIMAL\(.*\))$").try_cast("double")})
    single = F.try_variant_get("_json", "$[1]", "variant").isNull()
    layout = (F.when(F.col("_short").isNotNull(), "float")
              .when(F.col("_d").isNotNull() & F.col("_p").isNotNull() & F.col("_a").isNotNull() & single, "json").otherwise("lost"))
    bad = bad.withColumn("layout", layout)

    def rescued(short: str, json: str) -> Column:
        return F.when(F.col("layout") == "float", F.col(short)).when(F.col("layout") == "json", F.col(json))

    return bad.select(*others, "layout", rescued("_r_key", "_d").alias(KEY), rescued("_r_pos", "_p").alias(POS),
                      rescued("_short", "_a").alias(AMOUNT))
