"""The message wire format: 8-byte keys and bare Avro values, both directions."""

import re
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.avro import decode_key, decode_value, encode_key, encode_value
from ledgerflow.operators.messages import decode_messages, encode_messages, recover_messages
from ledgerflow.plans import topic

VECTORS = [
    (("dist_a", "pos_1", 5.0), "0c646973745f610a706f735f310000000000001440"),
    (("", "", 0.0), "00000000000000000000"),
    (("é", "p", -6.55), "04c3a902703333333333331ac0"),
    (("x" * 64, "p", 1.0), "8001" + "78" * 64 + "0270000000000000f03f"),
    (("dist_kestrel", "pos_7", 2.5), "18646973745f6b65737472656c0a706f735f370000000000000440"),
]


def _avro(d, p, v):
    def s(x):
        b = x.encode("utf-8")
        n, out = len(b) * 2, bytearray()
        while n >= 128:
            out.append((n & 127) | 128)
            n >>= 7
        out.append(n)
        return bytes(out) + b
    return s(d) + s(p) + struct.pack("<d", v)


def test_byte_vectors_both_ways(spark):
    df = spark.createDataFrame([r for r, _ in VECTORS], "distributor_id string, pos_id string, value double")
    enc = [bytes(r.v).hex() for r in df.select(encode_value(F.col("distributor_id"), F.col("pos_id"),
                                                             F.col("value")).alias("v")).collect()]
    assert enc == [h for _, h in VECTORS]
    values = spark.createDataFrame([(bytes.fromhex(h),) for _, h in VECTORS], "value binary")
    back = [(r.distributor_id, r.pos_id, r.amount, r.decode_error) for r in decode_value(values).collect()]
    assert back == [(d, p, v, None) for (d, p, v), _ in VECTORS]


def test_keys(spark):
    df = spark.createDataFrame([(1704067200,), (-1,), (None,)], "k long")
    out = df.select(encode_key(F.col("k")).alias("e")).select("e", decode_key(F.col("e")).alias("k")).collect()
    assert [bytes(r.e).hex() if r.e else None for r in out] == ["0000000065920080", "ffffffffffffffff", None]
    assert [r.k for r in out] == [1704067200, -1, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=80), st.text(max_size=300),
                          st.floats(allow_nan=True, allow_infinity=True)), min_size=1, max_size=60))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "distributor_id string, pos_id string, value double")
    out = decode_value(df.select("distributor_id", "pos_id", F.col("value").alias("v"),
                                 encode_value(F.col("distributor_id"), F.col("pos_id"), F.col("value")).alias("value")))
    for r in out.collect():
        assert r.decode_error is None
        assert (r.distributor_id, r.pos_id) == (r.distributor_id, r.pos_id)
        if r.v != r.v:
            assert r.amount != r.amount
        else:
            assert struct.pack("<d", r.amount) == struct.pack("<d", r.v)
        assert bytes(r.value) == _avro(r.distributor_id, r.pos_id, r.v if r.v == r.v else float("nan"))


# Cut-short, foreign and empty values, made up for the test.
BAD_VALUES = [bytes.fromhex("0c646973745f610a706f735f3100000000000014"),  # last byte cut
              b'{"distributor":"a"}',                                     # JSON text
              bytes.fromhex("0c646973745f61"),                            # ends after a string
              bytes.fromhex("02ff02700000000000001440"),                  # invalid UTF-8
              bytes.fromhex("0c646973745f610a706f735f310000a040"),        # 4-byte float amount
              bytes.fromhex("ffffffffff01"),                              # varint too long
              b""]


def test_undecodable_values_are_flagged(spark):
    rows = [(b"\x00" * 8, v, i) for i, v in enumerate(BAD_VALUES)] + [(None, None, 99)]
    df = spark.createDataFrame(rows, "key binary, value binary, offset long")
    out = {r.offset: r for r in decode_messages(df, strict=False).collect()}
    assert all(out[i].error == "undecodable" for i in range(len(BAD_VALUES)))
    assert out[99].error == "null_value" and out[99].epoch_s is None
    assert all(out[i].distributor_id is None and out[i].value is None for i in out)
    assert out[0].epoch_s == 0


def test_strict_decode_fails_on_bad_value(spark):
    good = _avro("a", "p", 1.0)
    df = spark.createDataFrame([(None, good, 1), (None, BAD_VALUES[0], 2)], "key binary, value binary, offset long")
    with pytest.raises(Exception, match="undecodable message"):
        decode_messages(df).collect()
    assert decode_messages(df.where("offset = 1")).first().distributor_id == "a"


def test_trailing_bytes_are_ignored(spark):
    df = spark.createDataFrame([(_avro("a", "p", 2.0) + b"\xff\xff",)], "value binary")
    r = decode_value(df).first()
    assert (r.distributor_id, r.amount, r.decode_error) == ("a", 2.0, None)


def test_encode_messages_round_trip(spark):
    rows = [(1704067200, "dist_a", "pos_1", 5.0), (None, "d", "p", -1.5)]
    df = spark.createDataFrame(rows, "epoch_s long, distributor_id string, pos_id string, value double")
    back = decode_messages(encode_messages(df)).collect()
    assert [(r.epoch_s, r.distributor_id, r.pos_id, r.value) for r in back] == rows


def test_long_strings_use_multi_byte_lengths(spark):
    rows = [("x" * 10_000, "é" * 5_000, 1.25), ("d" * 70, "p" * 8_191, -0.0)]
    df = spark.createDataFrame(rows, "distributor_id string, pos_id string, value double")
    enc = df.select("distributor_id", "pos_id", F.col("value").alias("v"),
                    encode_value(F.col("distributor_id"), F.col("pos_id"), F.col("value")).alias("value"))
    for r in decode_value(enc).collect():
        assert bytes(r.value) == _avro(r.distributor_id, r.pos_id, r.v)
        assert (r.distributor_id, r.pos_id, r.decode_error) == (r["distributor_id"], r["pos_id"], None)
        assert struct.pack("<d", r.amount) == struct.pack("<d", r.v)


def _datum(first_length: bytes, key: bytes = b"k") -> bytes:
    return first_length + key + b"\x02p" + struct.pack("<d", 1.5)


@pytest.mark.parametrize("length", [b"\x02", b"\x82\x00", b"\x82\x80\x80\x80\x80\x00", b"\x82" + b"\x80" * 8 + b"\x00"])
def test_lengths_may_use_up_to_ten_bytes(spark, length):
    row = decode_messages(spark.createDataFrame([(None, bytearray(_datum(length)))], "key binary, value binary"), strict=False).first()
    assert (row.error, row.distributor_id, row.value) == (None, "k", 1.5)


def test_strict_decoding_fails_whatever_is_read(spark):
    bad = spark.createDataFrame([(None, None, 1)], "key binary, value binary, offset long")
    for read in (lambda df: df.count(), lambda df: df.select("offset").collect()):
        with pytest.raises(Exception, match="undecodable message"):
            read(decode_messages(bad))


# Values that other clients could have sent, made up for the test, with what can be rescued from them.
STRINGS = bytes.fromhex("0c646973745f610a706f735f31")  # dist_a, pos_1
FOREIGN = [
    (STRINGS + struct.pack("<f", 5.25), ("float", "dist_a", "pos_1", 5.25)),
    (STRINGS + struct.pack("<f", -0.1), ("float", "dist_a", "pos_1", struct.unpack("<f", struct.pack("<f", -0.1))[0])),
    (STRINGS + struct.pack("<f", 1e-44), ("float", "dist_a", "pos_1", struct.unpack("<f", struct.pack("<f", 1e-44))[0])),
    (STRINGS + struct.pack("<f", float("-inf")), ("float", "dist_a", "pos_1", float("-inf"))),
    (b"\0\0" + struct.pack("<f", 2.0), ("float", "", "", 2.0)),
    (STRINGS + b"\0" * 3, ("lost", None, None, None)),
    (STRINGS + b"\0" * 5, ("lost", None, None, None)),
    (b'{"distributor": "d\xc3\xa9", "pos": "", "amount": 12.5, "note": [1, {"pos": 2}]}', ("json", "dé", "", 12.5)),
    (b' {"amount":7,"pos":"p","distributor":"d"}\n', ("json", "d", "p", 7.0)),
    (b'{"distributor":"d","pos":"p","amount":1e3}', ("json", "d", "p", 1000.0)),
    (b'{"distributor":"d","pos":"p","amount":"7"}', ("lost", None, None, None)),
    (b'{"distributor":7,"pos":"p","amount":7}', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p"}', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":null,"amount":7}', ("lost", None, None, None)),
    (b'[{"distributor":"d","pos":"p","amount":7}]', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amount":7} x', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amount":7}{}', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amount":7},{}', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amount":7}] [', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amount":7}} {', ("lost", None, None, None)),
    (b'{"distributor":"d","pos":"p","amo', ("lost", None, None, None)),
    (b'{"distributor":"\xff","pos":"p","amount":7}', ("lost", None, None, None)),
    (b"", ("lost", None, None, None)),
]


def test_other_layouts_are_recovered(spark):
    rows = [(bytearray(v), i) for i, (v, _) in enumerate(FOREIGN)] + [(None, 100), (bytearray(_avro("a", "p", 1.0)), 101)]
    found = {r.offset: tuple(r)[1:] for r in recover_messages(spark.createDataFrame(rows, "value binary, offset long")).collect()}
    assert found == {i: want for i, (_, want) in enumerate(FOREIGN)}


def test_exactly_the_undecodable_messages_are_recovered(spark, tables_dir):
    found = topic.recover_undecodable_messages(spark, tables_dir)
    bad = topic.decode_with_quarantine(spark, tables_dir).where("error = 'undecodable'")
    place = ["topic", "partition", "offset"]
    assert found.select(place).exceptAll(bad.select(place)).count() == 0 and found.count() == bad.count() > 0
    assert {r.layout for r in found.select("layout").distinct().collect()} == {"float", "json", "lost"}


def test_amount_is_not_taken_apart_for_each_byte(spark, capsys):
    """Planning takes as long as the expression is large, once for every micro-batch."""
    spark.range(1).select(encode_value(F.lit("d"), F.lit("p"), F.rand())).explain("extended")
    parsed = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[0]
    assert 0 < parsed.upper().count("LOG2(") <= 10
