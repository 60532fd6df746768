import datetime as dt

from pyspark.sql import functions as F

from podium.functions.parsing import clean_line, split_fields, strict_integer
from podium.functions.text import capitalize_first, csv_line, fill_template, full_name, speaker_label
from podium.functions.times import parse_schedule_time


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_fill_template_replaces_every_known_token_once(spark):
    got = one(spark, fill_template("[a] [a] [b]", {"[a]": F.col("a")}), [("$1",)], "a string")
    assert got == ["$1 $1 [b]"]


def test_fill_template_does_not_rescan_values(spark):
    got = one(spark, fill_template("[a] [b]", {"[a]": F.col("a"), "[b]": F.col("b")}), [("[b]", "x")],
              "a string, b string")
    assert got == ["[b] x"]


def test_fill_template_null_is_empty(spark):
    assert one(spark, fill_template("<[a]>", {"[a]": F.col("a")}), [(None,)], "a string") == ["<>"]


def test_names(spark):
    rows = [("Ana", "Lee"), (None, "Kim"), ("Bo", None)]
    assert one(spark, full_name("f", "l"), rows, "f string, l string") == ["Ana Lee", " Kim", "Bo "]
    assert one(spark, speaker_label("f", "l"), rows, "f string, l string") == ["Ana'Lee", "'Kim", "Bo'"]


def test_capitalize_first_only_touches_first_character(spark):
    rows = [("mcDonald van",), ("",), (None,), ("élise",)]
    assert one(spark, capitalize_first("s"), rows, "s string") == ["McDonald van", "", "", "Élise"]


def test_csv_line_quotes_only_when_needed(spark):
    rows = [("plain", 'say "hi"', "a,b", None, " padded ", "two\nlines")]
    schema = "a string, b string, c string, d string, e string, f string"
    got = one(spark, csv_line("a", "b", "c", "d", "e", "f"), rows, schema)
    assert got == ['plain,"say ""hi""","a,b",, padded ,"two\nlines"']


def test_strict_integer(spark):
    rows = [("12",), ("+12",), ("-3",), (" 5",), ("5\r",), ("1.0",), ("x",), ("",), ("٣",),
            ("9223372036854775807",), ("9223372036854775808",)]
    got = one(spark, strict_integer(F.col("s")), rows, "s string")
    assert got == [12, 12, -3, None, None, None, None, None, None, 9223372036854775807, None]
    assert one(spark, strict_integer(F.col("s"), "int"), [("2147483648",), ("7",)], "s string") == [None, 7]


def test_clean_and_split(spark):
    rows = [("\ufeffa,b,,",), ("a,,b",), ("",), ("a,b,\r",)]
    got = one(spark, F.size(split_fields(clean_line(F.col("s")))), rows, "s string")
    assert got == [2, 3, 1, 3]


def test_parse_schedule_time_is_strict(spark):
    rows = [("2025-06-10 09:00:00",), ("2025-06-10T09:00:00",), ("2025-06-10 09:00",), ("TBD",), ("",),
            (None,), ("2025-02-30 10:00:00",), ("2025-06-10 24:00:00",), ("2025-06-10 09:00:00\n",)]
    got = one(spark, parse_schedule_time("s"), rows, "s string")
    assert got == [dt.datetime(2025, 6, 10, 9, 0)] + [None] * 8
