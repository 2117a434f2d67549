import math

from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol, parse_decimal, round_half_even


def test_round_half_even_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (-0.00001,), (None,), (12345678.125,)], "x double")
    out = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert out[:4] == [2.67, 0.12, 1.0, 0.0]
    assert math.copysign(1.0, out[3]) == 1.0
    assert out[4] is None
    assert out[5] == 12345678.12


def test_round_four_places(spark):
    df = spark.createDataFrame([(105.00344,), (0.00005,), (0.00015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 4)).collect()] == [105.0034, 0.0001, 0.0001]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    texts = ["12300.0", " 1e3 ", "+.5", "5.", "-2.5E-2", "NaN", "inf", "Infinity", "1.5d", "0x1p3", "-", "n/a",
             "abc", "", None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [12300.0, 1000.0, 0.5, 5.0, -0.025] + [None] * 11


def test_canonical_symbol_strips_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" \tabc\t ",), ("Brk.b",), ("  ",), ("a b",)], "s string")
    assert [r[0] for r in df.select(canonical_symbol("s")).collect()] == ["ABC", "BRK.B", "", "A B"]


def test_format_number_has_no_grouping(spark):
    df = spark.range(1).select(F.call_function("format_number", F.lit(1234567.891), F.lit("0.0###")))
    assert df.first()[0] == "1234567.891"
