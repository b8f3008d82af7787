"""Value parsing, folding and code helpers on hand-made rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from terrastat.functions.values import (
    departement_of,
    fold_label,
    format_fr,
    parse_leading_number,
    parse_value,
    utc_day,
    value_problem,
)

RAW = [
    ("12,5", 12.5, 12.5, None),
    ("12.5", 12.5, 12.5, None),
    (" 12.5 ", 12.5, 12.5, None),
    ("1e3", 1000.0, 1000.0, None),
    ("12,5 %", None, 12.5, "text"),
    ("62 %", None, 62.0, "text"),
    ("nd", None, None, "secret"),
    ("S", None, None, "secret"),
    ("", None, None, "empty"),
    ("   ", None, None, "empty"),
    ("NaN", None, None, "nan"),
    ("nan", None, None, "nan"),
    (None, None, None, "null"),
    ("1.5d", None, 1.5, "text"),
    ("0x10", None, 0.0, "text"),
    ("1,234,5", None, 1.234, "text"),
    ("-3", -3.0, -3.0, None),
    (".5", 0.5, 0.5, None),
]


def test_parse_value_and_problem(spark):
    df = spark.createDataFrame([(r[0],) for r in RAW], "v string")
    got = df.select(
        "v", parse_value("v").alias("x"), parse_leading_number("v").alias("y"),
        value_problem("v").alias("p"),
    ).collect()
    by_text = {r.v: r for r in got}
    for text, strict, lenient, problem in RAW:
        r = by_text[text]
        assert r.x == strict, (text, r.x)
        assert r.y == lenient, (text, r.y)
        assert r.p == problem, (text, r.p)


def test_nan_double_is_not_a_value(spark):
    df = spark.createDataFrame([("NaN",)], "v string")
    x = df.select(parse_value("v")).first()[0]
    assert x is None or not math.isnan(x)


def test_departement_codes(spark):
    df = spark.createDataFrame([("2A004",), ("97105",), ("01001",), ("98801",), ("44",)], "g string")
    got = dict(df.select("g", departement_of("g").alias("d")).collect())
    assert got == {"2A004": "2A", "97105": "971", "01001": "01", "98801": "988", "44": "44"}


def test_fold_label_handles_nfd_and_quotes(spark):
    import unicodedata

    composed = "Chefs d’entreprise ACTIF OCCUPÉ Employés"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed,), (decomposed,)], "l string")
    out = [r[0] for r in df.select(fold_label("l")).collect()]
    assert out == ["chefs d'entreprise actif occupe employes"] * 2


def test_format_fr(spark):
    df = spark.createDataFrame([(1234567.0,), (12.0,)], "v double")
    assert [r[0] for r in df.select(format_fr("v")).collect()] == ["1 234 567", "12"]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 6, 19, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_day("t")).first()[0] == dt.date(2024, 6, 19)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.select(F.col("t")).count() == 1
