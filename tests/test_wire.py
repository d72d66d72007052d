import datetime as dt
from decimal import Decimal

from rowtide.functions import wire

# Cents values and their wire form: base64 of the big-endian two's complement.
VECTORS = [
    ("0.00", "AA=="),
    ("0.01", "AQ=="),
    ("1.27", "fw=="),
    ("1.28", "AIA="),
    ("2.55", "AP8="),
    ("30.00", "C7g="),
    ("1000.00", "AYag"),
    ("5000.00", "B6Eg"),
    ("99999999.99", "AlQL4/8="),
    ("-0.01", "/w=="),
    ("-1.28", "gA=="),
    ("-1.29", "/38="),
    ("-1000.00", "/nlg"),
    ("-99999999.99", "/av0HAE="),
]


def test_money_decodes_every_vector(spark):
    df = spark.createDataFrame([(w,) for _, w in VECTORS], "w string")
    got = [r[0] for r in df.select(wire.money_from_wire("w")).collect()]
    assert got == [Decimal(v) for v, _ in VECTORS]


def test_money_encodes_every_vector(spark):
    df = spark.createDataFrame([(Decimal(v),) for v, _ in VECTORS], "v decimal(10,2)")
    got = [r[0] for r in df.select(wire.money_to_wire("v")).collect()]
    assert got == [w for _, w in VECTORS]


def test_undecodable_money_is_null(spark):
    # Invalid base64, nothing, more than eight bytes, and a value beyond decimal(10,2).
    df = spark.createDataFrame([("!!",), ("",), ("AAAAAAAAAAAA",), ("AlQL5AA=",), (None,)], "w string")
    assert [r[0] for r in df.select(wire.money_from_wire("w")).collect()] == [None] * 5


def test_millis_are_utc(spark):
    df = spark.createDataFrame([(1758794400000,)], "ms long")
    assert df.select(wire.millis_to_time("ms")).first()[0] == dt.datetime(2025, 9, 25, 10, 0, 0)


def test_text_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("12.345",), ("12",), ("1e3",), ("abc",)], "t string")
    got = [r[0] for r in df.select(wire.money_from_text("t")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("12.35"), Decimal("12.00"), None, None]


def test_times_round_to_the_nearest_second(spark):
    df = spark.createDataFrame(
        [("2026-03-05T23:59:59.5",), ("2026-03-05T10:00:00.499999",), ("2026-03-05T10:00:00",), ("2026-03-05",)],
        "t string",
    )
    got = [r[0] for r in df.select(wire.round_to_second(wire.iso_time("t"))).collect()]
    assert got == [
        dt.datetime(2026, 3, 6, 0, 0, 0),
        dt.datetime(2026, 3, 5, 10, 0, 0),
        dt.datetime(2026, 3, 5, 10, 0, 0),
        None,
    ]


def test_values_out_of_range_give_null(spark):
    df = spark.createDataFrame([("gAAAAAAAAAA=", 9223372036854775807, "12\n", "1" * 30)], "w string, t long, n string, long string")
    row = df.select(
        wire.money_from_wire("w"), wire.millis_to_time("t"), wire.money_from_text("n"), wire.is_decimal("long")
    ).first()
    assert tuple(row) == (None, None, None, True)


def test_money_text_is_rounded_once(spark):
    texts = ["1.0049999999999", "1.005", "-1.005", "2.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wire.money_from_text("t")).collect()]
    assert got == [Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("2.00"), Decimal("0.50")]


def test_json_text_is_one_value_and_nothing_else(spark):
    good = ['{"a": [1]}', ' {"a": 1} \n', "[1]", "5", "null", '"],"']
    # Deliberately broken texts, made up for the test.
    bad = ['{"a":NaN}', "1,2],[", '{"a": 1}],"end":0}', "1,", '{"a": 1} x', '{"a": 1}] x', '{"a": 1},{"b": 2}', "{'a': 1}", "", " ", '{"a": 1', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = rows.orderBy("i").select(wire.is_json("t")).collect()
    assert [r[0] for r in got] == [True] * len(good) + [False] * len(bad)
