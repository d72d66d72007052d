"""Wire forms of money, time and JSON text, as native Spark expressions.

A change feed carries a decimal(10,2) as base64 of the big-endian two's
complement unscaled value (cents), and a date-time as epoch milliseconds of
the naive UTC time.  Reading either as a plain JSON number or string gives
wrong values, so the feed is parsed with these fields as text and long and
converted here, inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import MONEY

# JSON strings are in double quotes only, and NaN is no number.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Largest decimal(10,2) value, in cents.
MAX_CENTS = 9_999_999_999
# First and last millisecond of the years 1 to 9999.
MIN_MILLIS, MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999
# ISO 8601 local date-time: date, 'T' or space, hours and minutes, optional
# seconds and fraction.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"
# Plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_from_wire(c) -> Column:
    """Base64 two's-complement bytes to a bigint number of cents.

    NULL for invalid base64, zero bytes or more than eight bytes.
    """
    h = F.hex(F.try_to_binary(_col(c), F.lit("base64")))
    n = F.length(h)
    # Sign-extend to 16 hex digits, then read as a signed 64-bit integer.
    padded = F.lpad(h, 16, F.when(h >= F.lit("8"), F.lit("F")).otherwise(F.lit("0")))
    signed = F.conv(padded, 16, -10).try_cast("bigint")
    return F.when((n > 0) & (n <= 16), signed)


def money_from_wire(c) -> Column:
    """Base64 wire money to decimal(10,2); NULL if undecodable or out of range."""
    cents = cents_from_wire(c)
    return F.when(
        cents.between(-MAX_CENTS, MAX_CENTS),  # abs() would overflow on the lowest bigint
        (cents.cast("decimal(20,0)") / F.lit(100)).try_cast(MONEY),
    )


def money_to_wire(c) -> Column:
    """decimal(10,2) to base64 of the shortest big-endian two's complement."""
    v = (_col(c) * F.lit(100)).cast("bigint")
    magnitude = F.when(v < 0, F.bitwise_not(v)).otherwise(v)
    nbytes = F.floor(F.length(F.bin(magnitude)) / 8) + 1
    # hex() of a negative bigint is its 16-digit two's complement.
    hex16 = F.lpad(F.hex(v), 16, "0")
    return F.base64(F.unhex(F.right(hex16, (nbytes * 2).cast("int"))))


def millis_to_time(c) -> Column:
    """Epoch milliseconds to a UTC timestamp; NULL outside the years 1 to 9999."""
    millis = _col(c)
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def time_to_millis(c) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(c))


def iso_time(c) -> Column:
    """Naive UTC ISO date-time text to a timestamp, microseconds kept.

    NULL when the text is not an ISO date-time.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


def round_to_second(c) -> Column:
    """Round a timestamp to the nearest whole second, halves up."""
    return F.date_trunc("second", _col(c) + F.expr("INTERVAL 500 MILLISECONDS"))


def money_from_text(c) -> Column:
    """Decimal text rounded half away from zero to cents, as decimal(38,2).

    Digits after the third decimal cannot change the result and are cut first,
    so the number is rounded once.  NULL when the text is not a plain decimal
    number or has too many digits; see :func:`is_decimal`.
    """
    text = _col(c)
    cut = F.regexp_extract(text, r"^[+-]?\d*(\.\d{0,3})?", 0)
    return F.when(is_decimal(text), F.round(cut.try_cast("decimal(38,3)"), 2).try_cast("decimal(38,2)"))


def _only_value(text: Column, schema: T.DataType, pick: Callable[[Column, Column], Column]) -> Column:
    """``pick`` of the JSON values in ``text`` and of whether they are one value and nothing else.

    JSON functions stop reading after the first value.  So the text is parsed
    inside a list that is followed by a checksum of the text: anything beyond one
    value breaks the list, adds to it, or hides the checksum.
    """
    mark = F.crc32(text)
    wrapped = F.concat(F.lit('{"value":['), text, F.lit('],"end":'), mark.cast("string"), F.lit("}"))
    form = T.StructType([T.StructField("value", T.ArrayType(schema)), T.StructField("end", T.LongType())])
    # A list of one element to look at keeps the parse in one place.
    parsed = F.array(F.from_json(wrapped, form, JSON_OPTIONS))
    return F.get(F.transform(parsed, lambda p: pick(p["value"], (F.size(p["value"]) == 1) & (p["end"] == mark))), 0)


def parse_json(c, schema: T.DataType) -> Column:
    """Text parsed as ``schema``; NULL unless it is one valid JSON value and nothing else."""
    return _only_value(_col(c), schema, lambda values, valid: F.when(valid, F.get(values, 0)))


def is_json(c) -> Column:
    """Whether text is one valid JSON value and nothing else; NULL text is not."""
    return F.coalesce(_only_value(_col(c), T.StringType(), lambda _, valid: valid), F.lit(False))


def text_field(c, json, path: str) -> Column:
    """A field parsed as text, but NULL where ``json`` has an object or a list at ``path``.

    Strings, numbers and truth values can be text.  The JSON is looked at again
    only for the few texts that could be something else.
    """
    text = _col(c)
    nested = text.startswith("{") | text.startswith("[")
    return F.when(nested, json_string(F.try_variant_get(F.try_parse_json(_col(json)), path, "variant"))).otherwise(text)


def json_string(c) -> Column:
    """The text of a variant that holds a JSON string; NULL for any other JSON value."""
    return F.when(F.schema_of_variant(_col(c)) == "STRING", _col(c).cast("string"))


def is_decimal(c) -> Column:
    """Whether text is a plain decimal number, of any size."""
    return _col(c).rlike(DECIMAL_TEXT)
