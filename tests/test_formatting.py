"""Precision formatting, trimming and number recognition as Spark expressions."""

import decimal
import random

from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE, is_plain_number, parse_integer, trim_space, with_formatted


CASES = [
    ("2.675", 2, "2.68"),
    ("5", 2, "5.00"),
    ("1e-8", 8, "0.00000001"),
    ("-0.001", 2, "0.00"),
    ("-2.5", 0, "-3"),
    ("abc", 2, "abc"),
    ("1d", 2, "1d"),
    ("NaN", 2, "NaN"),
    ("1e21", 2, "1e21"),
    ("n/a", 2, "n/a"),
    ("0x1A", 2, "0x1A"),
    ("1.23456", None, "1.23456"),
    ("+.5", 1, "0.5"),
    ("12345678901234567890", 0, "12345678901234567890"),
    ("123456789012345678901", 0, "123456789012345678901"),
    ("2.67499999999999999999999", 2, "2.67"),
    ("-2.67500000000000000000001", 2, "-2.68"),
    ("1.5", 19, "1.5000000000000000000"),
    ("0.12345678901234567895", 19, "0.1234567890123456790"),
    ("99.99999999999999999999", 3, "100.000"),
    ("9.995e1", 1, "100.0"),
    ("4.9999e-18", 17, "0.00000000000000000"),
    ("-1e-400", 2, "0.00"),
    ("1e999999999999", 2, "1e999999999999"),
    ("99999999999999999999.6", 0, "100000000000000000000"),
    ("1e19", 18, "10000000000000000000.000000000000000000"),
    ("-0e99999999999", 3, "0.000"),
    ("1e-999999999999999999999999", 1, "0.0"),
    ("123456789", 40, "123456789." + "0" * 40),
    ("5", -1, "5"),
]


def test_rounds_once_at_any_precision(spark):
    df = spark.createDataFrame([(i, v, d) for i, (v, d, _) in enumerate(CASES)], "i int, v string, d int")
    found = {r["i"]: r["v"] for r in with_formatted(df, "v", "d").collect()}
    assert {CASES[i][:2]: v for i, v in found.items()} == {c[:2]: c[2] for c in CASES}


def test_rounding_equals_exact_decimals(spark):
    """Made-up digit strings full of nines, zeros and fives, of any length, with and without exponents."""
    rng = random.Random(2)

    def digits(most):
        return "".join(rng.choices("0199995", k=rng.randint(1, most)))

    values = [rng.choice(["", "-", "+"]) + digits(24) + rng.choice(["", f".{digits(40)}"]) + rng.choice(["", f"e{rng.randint(-30, 15)}"]) for _ in range(2000)]
    exact = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)
    rows = [(v, d) for v in values for d in (0, 2, 8, 45)]

    def expected(v, d):
        x = exact.create_decimal(v)
        rounded = exact.quantize(x, decimal.Decimal(1).scaleb(-d))
        return v if abs(x) >= 10**20 else f"{abs(rounded) if not rounded else rounded:f}"

    df = spark.createDataFrame([(i, v, d) for i, (v, d) in enumerate(rows)], "i int, v string, d int")
    found = {r["i"]: r["v"] for r in with_formatted(df, "v", "d").collect()}
    assert found == {i: expected(*row) for i, row in enumerate(rows)}


def test_filters_on_formatted_values_keep_the_plan_small(spark):
    df = with_formatted(spark.createDataFrame([("2.675", 2), ("x", 2)], "v string, d int"), "v", "d")
    numbers = df.where(is_plain_number(F.col("v")) & (F.col("v") > "1") & (F.col("v") != "3"))
    assert [r.v for r in numbers.collect()] == ["2.68"]
    assert len(numbers._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_normalizing_twice_equals_once(spark):
    values = ["2.675", "-0.0049", "7", "1e-3", "x", "99.995", "0.5"]
    df = spark.createDataFrame([(v, d) for v in values for d in range(0, 5)], "v string, d int")
    once = with_formatted(df, "v", "d")
    assert sorted(once.collect()) == sorted(with_formatted(once, "v", "d").collect())


def test_trim_removes_unicode_white_space(spark):
    df = spark.createDataFrame([(" \t5 　",), ("\t",), ("a b",)], "v string")
    assert [r[0] for r in df.select(trim_space(F.col("v"))).collect()] == ["5", "", "a b"]
    assert "\t" in WHITESPACE and " " in WHITESPACE


def test_plain_number(spark):
    df = spark.createDataFrame([("1",), ("-1.5e3",), (".5",), ("5.",), ("inf",), ("1e20",), ("-99999999999999999999",)], "v string")
    assert [r[0] for r in df.select(is_plain_number(F.col("v"))).collect()] == [True, True, True, True, False, False, True]


def test_event_time_out_of_range_is_null(spark):
    import datetime as dt

    from tessera.operators.quality import typed_fragment_view

    # Made-up fragment rows with integer times at and beyond the timestamp range.
    rows = [
        ("s", "p", dt.date(2026, 1, 1), 0, "253402300799999", "1"),
        ("s", "p", dt.date(2026, 1, 1), 1, "9000000000000000000", "1"),
        ("s", "p", dt.date(2026, 1, 1), 2, "17704527181010000000000000000000000000001", "1"),
        ("s", "p", dt.date(2026, 1, 1), 3, "1767225600000", "x"),
    ]
    df = spark.createDataFrame(rows, "set_id string, series string, day date, row_no bigint, time string, value string")
    got = {r.row_no: r.event_time for r in typed_fragment_view(df).collect()}
    assert got[0] is not None and got[0].year == 9999
    assert got[1] is None and got[2] is None
    assert got[3] is not None


def test_integers_are_parsed_without_failing_casts(spark):
    cases = {"12": 12, "+5": 5, "-7": -7, "99999999999999999999": None, "2026-01-15 00:00:00": None, "1.5": None, "": None, None: None}
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", parse_integer(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == cases


def test_trim_removes_every_white_space_character_at_either_end(spark):
    cores = ["a", "~", "!", "a b", "é", "\x7f", "1\t2"]
    texts = [(left + core + right, core) for core in cores for left in ("", *WHITESPACE) for right in ("", *WHITESPACE)]
    df = spark.createDataFrame([*texts, ("", ""), (WHITESPACE, ""), (None, None)], "v string, expected string")
    assert df.where(~trim_space(F.col("v")).eqNullSafe(F.col("expected"))).count() == 0
