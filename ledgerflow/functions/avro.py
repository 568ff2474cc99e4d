"""The message wire format, written with built-in Spark expressions.

A message key is the send time in epoch seconds as an 8-byte big-endian signed integer. A
message value is one bare Avro datum of the flat record (string DISTRIBUTOR_ID, string
POS_ID, double VALUE), with no container header or schema id: each string is a zigzag
varint byte length followed by its UTF-8 bytes, and the double is 8 little-endian IEEE-754
bytes.

Spark's own ``to_avro`` / ``from_avro`` need the separate Avro connector. These expressions
do the same job for this one record with hex and integer arithmetic, so encoding and
decoding stay inside whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MIN = -(2 ** 63)
_MANTISSA_MASK = (1 << 52) - 1
_SMALLEST_NORMAL = 2.0 ** -1022

# Bytes of the longest varint written for a string length: 35 bits, more than any Spark binary value can hold.
WRITTEN_VARINT_BYTES = 5


def _lit_long(v: int) -> Column:
    return F.lit(v).cast("long")


# ---- 8-byte big-endian keys -------------------------------------------------------------

def encode_key(epoch_s: Column) -> Column:
    """8-byte big-endian two's complement bytes of a BIGINT (null stays null)."""
    return F.unhex(F.lpad(F.hex(epoch_s.cast("long")), 16, "0"))


def decode_key(key: Column) -> Column:
    """BIGINT from an 8-byte big-endian key; null for a null key or one of another length."""
    return F.when(F.octet_length(key) == 8, F.conv(F.hex(key), 16, -10).cast("long"))


# ---- IEEE-754 doubles ----------------------------------------------------------------

def _double_to_bits(x: Column) -> Column:
    """The raw IEEE-754 bit pattern of a double as a BIGINT (canonical NaN)."""
    a = F.abs(x)
    e = F.floor(F.log2(a)).cast("long")
    fraction = a * F.pow(F.lit(2.0), -e)
    # log2 can be off by one next to a power of two, which leaves a fraction outside 1 to 2. The leading 1 adds 1 to the exponent.
    normal = (F.when(fraction < 1, F.shiftleft(e + 1021, 52) + (fraction * F.lit(2.0 ** 53)).cast("long"))
              .when(fraction >= 2, F.shiftleft(e + 1023, 52) + (fraction * F.lit(2.0 ** 51)).cast("long"))
              .otherwise(F.shiftleft(e + 1022, 52) + (fraction * F.lit(2.0 ** 52)).cast("long")))
    subnormal = (a * F.lit(2.0 ** 1022) * F.lit(2.0 ** 52)).cast("long")
    magnitude = (F.when(F.isnan(x), _lit_long(0x7FF8000000000000))
                 .when(a == F.lit(float("inf")), _lit_long(0x7FF0000000000000))
                 .when(a == 0, _lit_long(0))
                 .when(a < F.lit(_SMALLEST_NORMAL), subnormal)
                 .otherwise(normal))
    negative = (x < 0) | ((x == 0) & F.startswith(x.cast("string"), F.lit("-")))
    return magnitude.bitwiseOR(F.when(negative, _lit_long(_LONG_MIN)).otherwise(_lit_long(0)))


def _assemble_number(exponent: Column, mantissa: Column, negative: Column, exponent_bits: int = 11, mantissa_bits: int = 52) -> Column:
    """The double with the value of an IEEE-754 number of the given exponent field, mantissa field and sign."""
    bias = 2 ** (exponent_bits - 1) - 1
    magnitude = (F.when(exponent == 2 * bias + 1,
                        F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
                 .when(exponent == 0, mantissa * F.lit(2.0 ** (1 - bias - mantissa_bits)))
                 .otherwise((F.lit(1.0) + mantissa * F.lit(2.0 ** -mantissa_bits))
                            * F.pow(F.lit(2.0), (exponent - bias).cast("double"))))
    return F.when(negative, -magnitude).otherwise(magnitude)


def _reversed_bytes(data: Column) -> Column:
    return F.encode(F.reverse(F.decode(data, "ISO-8859-1")), "ISO-8859-1")


def double_le(x: Column) -> Column:
    """The 8 little-endian bytes of a double."""
    return _reversed_bytes(encode_key(_double_to_bits(x)))


# ---- varints and strings -------------------------------------------------------------

def _varint(n: Column) -> Column:
    """The base-128 varint of a BIGINT from 128 to below 2**35: seven bits a byte, the lowest first.

    All five bytes are put into one number with the high bit set, except in the last byte used, and cut after that.
    """
    size = F.floor((F.length(F.bin(n)) + 6) / 7).cast("int")
    last = F.call_function("shiftleft", _lit_long(128), 8 * (WRITTEN_VARINT_BYTES - size))
    number = last.bitwiseXOR(_lit_long(0x8080808080))
    for i in range(WRITTEN_VARINT_BYTES):
        number = number.bitwiseOR(F.shiftleft(F.shiftright(n, 7 * i).bitwiseAND(127), 8 * (WRITTEN_VARINT_BYTES - 1 - i)))
    return F.substr(F.unhex(F.hex(number)), F.lit(1), size)


def _string_bytes(s: Column) -> Column:
    """An Avro string: zigzag varint of the UTF-8 byte length, then the bytes. Most lengths take one byte."""
    n = F.octet_length(s).cast("long") * 2
    return F.concat(F.when(n < 128, F.unhex(F.hex(n))).otherwise(_varint(n)), s.cast("binary"))


def encode_value(key: Column, pos: Column, amount: Column) -> Column:
    """Bare Avro datum of (DISTRIBUTOR_ID, POS_ID, VALUE); null if any field is null."""
    return F.concat(_string_bytes(key), _string_bytes(pos), double_le(amount.cast("double")))


# A complete varint at the start of a hex string: up to nine bytes with the high bit set,
# then one without. Writers may use more bytes than a length needs.
_VARINT_HEX = r"^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])"
_LONGEST_VARINT = 10


def _long_varint(varint_hex: Column) -> Column:
    """BIGINT value of a complete varint given as hex: seven bits a byte, the last byte first.

    Numbers too large for any string are cut to one that is too large as well, so none overflows.
    """
    places = F.sequence(F.length(varint_hex) - 1, F.lit(1), F.lit(-2))
    return F.aggregate(places, _lit_long(0), lambda number, at: F.least(number, _lit_long(1 << 40)) * 128
                       + F.conv(F.substr(varint_hex, at, F.lit(2)), 16, 10).cast("long").bitwiseAND(127))


def _read_string(df: DataFrame, value: Column, at: Column, name: str) -> DataFrame:
    """Add ``name``_from and ``name``_to: where a string that starts with its length at byte ``at`` begins, and the byte after it.

    Both are null if the length is negative or incomplete, or if the string runs past the end. Most lengths take one byte; only
    longer ones are looked up in hex. Every step is a column of its own that the next one reads more than once, so Spark
    computes it once.
    """
    first, varint, begin, size = (f"{name}_{c}" for c in ("first", "varint", "from", "size"))
    byte = F.ascii(F.decode(F.substr(value, at, F.lit(1)), "ISO-8859-1"))
    df = df.withColumn(first, F.when(at <= F.octet_length(value), byte))
    hex_text = F.hex(F.substr(value, at, F.lit(_LONGEST_VARINT)))
    df = df.withColumn(varint, F.when(F.col(first) >= 128, F.nullif(F.regexp_extract(hex_text, _VARINT_HEX, 1), F.lit(""))))
    number = F.when(F.col(first) < 128, F.col(first).cast("long")).otherwise(_long_varint(F.col(varint)))
    df = df.withColumns({size: number, begin: at + F.coalesce(F.length(varint) / 2, F.lit(1)).cast("int")})
    end = F.col(begin) + F.shiftright(F.col(size), 1)
    complete = (F.col(size).bitwiseAND(1) == 0) & (end <= F.octet_length(value) + 1)
    return df.withColumn(f"{name}_to", F.when(complete, end.cast("int"))).drop(first, varint, size)


def read_strings(df: DataFrame, value_col: str = "value", prefix: str = "_av") -> DataFrame:
    """Read the two strings at the start of a datum: adds ``prefix``_key, ``prefix``_pos and ``prefix``_end, the byte after them.

    All three are null if the bytes do not begin with two complete strings of valid UTF-8.
    """
    value, key, pos = F.col(value_col), f"{prefix}_k", f"{prefix}_p"
    df = _read_string(df, value, F.lit(1), key)
    df = _read_string(df, value, F.col(f"{key}_to"), pos)
    texts = [F.substr(value, F.col(f"{c}_from"), F.col(f"{c}_to") - F.col(f"{c}_from")).cast("string") for c in (key, pos)]
    df = df.withColumns({f"{prefix}_kt": texts[0], f"{prefix}_pt": texts[1]})
    valid = F.is_valid_utf8(f"{prefix}_kt") & F.is_valid_utf8(f"{prefix}_pt")
    df = df.withColumn(f"{prefix}_end", F.when(valid, F.col(f"{pos}_to")))
    found = F.col(f"{prefix}_end").isNotNull()
    return df.withColumns({f"{prefix}_key": F.when(found, F.col(f"{prefix}_kt")), f"{prefix}_pos": F.when(found, F.col(f"{prefix}_pt"))}).drop(
        *[f"{c}_{x}" for c in (key, pos) for x in ("from", "to")], f"{prefix}_kt", f"{prefix}_pt")


def _little_endian(value: Column, at: Column, size: int) -> Column:
    """BIGINT with the bits of ``size`` little-endian bytes; null if fewer are left."""
    data = F.substr(value, at, F.lit(size))
    return F.when(F.octet_length(data) == size, F.conv(F.hex(_reversed_bytes(data)), 16, -10).cast("long"))


def decode_value(df: DataFrame, value_col: str = "value", prefix: str = "_av") -> DataFrame:
    """Decode a binary Avro datum column into ``distributor_id``, ``pos_id``, ``amount``
    and ``decode_error`` (null, ``null_value`` or ``undecodable``) added to ``df``.

    A value is undecodable when a length is negative, runs past the end or its varint does,
    a string is not valid UTF-8, or fewer than 8 bytes are left for the double. Bytes after
    the double are ignored. Decoded fields are null when the value is not decodable.
    """
    value, bits = F.col(value_col), F.col(f"{prefix}_bits")
    df = read_strings(df, value_col, prefix)
    df = df.withColumn(f"{prefix}_bits", _little_endian(value, F.col(f"{prefix}_end"), 8))
    df = df.withColumns({f"{prefix}_exp": F.shiftright(bits, 52).bitwiseAND(0x7FF),
                         f"{prefix}_man": bits.bitwiseAND(_lit_long(_MANTISSA_MASK)).cast("double")})
    valid = bits.isNotNull()
    return df.withColumns({
        "decode_error": F.when(value.isNull(), F.lit("null_value")).when(~valid, F.lit("undecodable")),
        "distributor_id": F.when(valid, F.col(f"{prefix}_key")),
        "pos_id": F.when(valid, F.col(f"{prefix}_pos")),
        "amount": _assemble_number(F.col(f"{prefix}_exp"), F.col(f"{prefix}_man"), bits < 0),
    }).drop(*[f"{prefix}_{c}" for c in ("key", "pos", "end", "bits", "exp", "man")])


def short_amount(value: Column, at: Column) -> Column:
    """The double equal to the 4-byte float that ends ``value`` at byte ``at``; null unless exactly 4 bytes are left there."""
    bits = F.when(F.octet_length(value) - at + 1 == 4, _little_endian(value, at, 4))
    return _assemble_number(F.shiftright(bits, 23).bitwiseAND(0xFF), bits.bitwiseAND(_lit_long((1 << 23) - 1)).cast("double"),
                            F.shiftright(bits, 31) == 1, exponent_bits=8, mantissa_bits=23)
