import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reqflow.functions import (
    account_type, append_message, blank_to_null, code_key, elements, format_date, format_stamp, full_name,
    index_file_name, iso_date, json_scalar, json_scalars, money, parse_document, short_int, split_codes, valid_iso_date,
)


def one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).first()["r"]


def test_blank_to_null(spark):
    rows = spark.createDataFrame([("",), ("   ",), (" a ",), (None,)], "a string")
    got = [r["r"] for r in rows.select(blank_to_null(F.col("a")).alias("r")).collect()]
    assert got == [None, None, " a ", None]


def test_full_name_needs_both_parts(spark):
    df = spark.createDataFrame([("Sam", "Lee"), ("Sam", None), (None, "Lee")], "g string, f string")
    got = [r["r"] for r in df.select(full_name(F.col("g"), F.col("f")).alias("r")).collect()]
    assert got == ["Sam Lee", None, None]


def test_append_message(spark):
    df = spark.createDataFrame([(None,), ("first",)], "a string")
    got = [r["r"] for r in df.select(append_message(F.col("a"), "next").alias("r")).collect()]
    assert got == ["next", "first; next"]


def test_account_type_removes_every_prefix_any_case(spark):
    df = spark.createDataFrame([("Account-Account-BD",), ("account-bd ",), ("Account-CHARITYCARE",)], "a string")
    got = [r["r"] for r in df.select(account_type(F.col("a")).alias("r")).collect()]
    assert got == ["BD", "bd ", "CHARITYCARE"]


def test_code_key_ignores_case_and_trailing_spaces(spark):
    assert one(spark, code_key(F.col("a")), "bd  ") == "BD"
    assert one(spark, code_key(F.col("a")), " bd") == " BD"


def test_split_codes_keeps_empty_pieces(spark):
    assert one(spark, split_codes(F.col("a")), " chrty ,CSUCF,") == ["chrty", "CSUCF", ""]
    assert one(spark, split_codes(F.col("a"), "|"), "A|B") == ["A", "B"]


def test_dates(spark):
    assert one(spark, iso_date(F.col("a")), "2024-01-02T10:00:00") == dt.date(2024, 1, 2)
    assert one(spark, iso_date(F.col("a")), "2023-02-30") is None
    assert one(spark, iso_date(F.col("a")), "01/02/2020") is None
    assert one(spark, iso_date(F.col("a")), "2020") is None
    assert one(spark, valid_iso_date(F.col("a")), "2024-02-29") is True
    assert one(spark, format_date(F.col("a")), dt.date(2024, 3, 4), schema="a date") == "03/04/2024"
    stamp = dt.datetime(2024, 1, 2, 13, 4, 5, 123000)
    assert one(spark, format_stamp(F.col("a")), stamp, schema="a timestamp_ntz") == "2024-01-02 13:04:05:123"


def test_money_rounds_half_away_from_zero(spark):
    assert one(spark, money(F.col("a")), "1.005") == Decimal("1.01")
    assert one(spark, money(F.col("a")), "-1.005") == Decimal("-1.01")
    assert one(spark, money(F.col("a")), "100000000") is None
    assert one(spark, money(F.col("a")), "99999999.99") == Decimal("99999999.99")
    assert one(spark, money(F.col("a")), " ") is None


def test_short_int(spark):
    assert one(spark, short_int(F.col("a")), "2") == 2
    assert one(spark, short_int(F.col("a")), "2.0") == 2
    assert one(spark, short_int(F.col("a")), "2.5") is None
    assert one(spark, short_int(F.col("a")), "40000") is None
    assert one(spark, short_int(F.col("a")), "-32768") == -32768


def test_index_file_name(spark):
    df = spark.createDataFrame([("O'Neil/Ann \"Jo\"", "A1", None)], "n string, a string, m string")
    got = df.select(index_file_name(F.col("n"), F.col("a"), F.col("m")).alias("r")).first()["r"]
    assert got == "O'Neil_Ann \"Jo\"_A1_.DAT"
    df = spark.createDataFrame([("a\\b", None, "M1")], "n string, a string, m string")
    assert df.select(index_file_name(F.col("n"), F.col("a"), F.col("m")).alias("r")).first()["r"] == "a_b__M1.DAT"


def test_json_scalar_and_elements(spark):
    body = '{"o": {"k": 1}, "a": [1, 2], "s": "x", "n": 12345678.125, "z": null, "i": 7}'
    df = spark.createDataFrame([(body,)], "body string").select(parse_document(F.col("body")).alias("v"))
    row = df.select(
        json_scalar(F.col("v"), "$.o").alias("o"),
        json_scalar(F.col("v"), "$.a").alias("a"),
        json_scalar(F.col("v"), "$.s").alias("s"),
        json_scalar(F.col("v"), "$.n").alias("n"),
        json_scalar(F.col("v"), "$.z").alias("z"),
        json_scalar(F.col("v"), "$.i").alias("i"),
        json_scalar(F.col("v"), "$.missing").alias("m"),
        F.size(elements(F.try_variant_get(F.col("v"), "$.o", "variant"))).alias("obj_n"),
        F.size(elements(F.try_variant_get(F.col("v"), "$.a", "variant"))).alias("arr_n"),
        elements(F.try_variant_get(F.col("v"), "$.s", "variant")).isNull().alias("scalar_none"),
    ).first()
    assert (row.o, row.a, row.s, row.n, row.z, row.i, row.m) == (None, None, "x", "12345678.125", None, "7", None)
    assert (row.obj_n, row.arr_n, row.scalar_none) == (1, 2, True)


def test_scalars_read_at_once_equal_those_read_one_by_one(spark):
    nodes = ['{"a": {"b": 1.50, "c": [{"d": "x"}, {"d": "y"}]}, "e": "[not a list"}', '{"a": {"b": {"k": 1}, "c": {"d": "x"}}, "e": [1]}',
             '{"a": [{"b": 1}], "e": "{"}', '{"a": {"b": null, "c": []}, "e": true}', '{"a": "text"}', '"text"', "[1]", "null"]
    paths = {"b": "$.a.b", "d": "$.a.c[0].d", "e": "$.e"}
    df = spark.createDataFrame([(i, n) for i, n in enumerate(nodes)], "i int, body string").select("i", parse_document(F.col("body")).alias("v"))
    at_once = df.select("i", json_scalars(F.array("v"), paths)[0].alias("t")).orderBy("i").select(*[f"t.{name}" for name in paths]).collect()
    one_by_one = df.orderBy("i").select(*[json_scalar(F.col("v"), path).alias(name) for name, path in paths.items()]).collect()
    assert [tuple(r) for r in at_once] == [tuple(r) for r in one_by_one] == [
        ("1.50", "x", "[not a list"), (None, None, None), (None, None, "{"), (None, None, "true"), *[(None, None, None)] * 4]


def test_malformed_json_parses_to_null(spark):
    bodies = [("{'a': 1}",), ('{"a": 1',), ("",), ('{"a": 1}',)]
    df = spark.createDataFrame(bodies, "body string")
    got = [r["v"] for r in df.select(parse_document(F.col("body")).isNull().alias("v")).collect()]
    assert got == [True, True, True, False]


def test_numbers_keep_their_spelling(spark):
    long = "x1-2 " * 100_000
    numbers = ["1.50", "1e3", "-0.0", "12345678901234567890123456789012345678901", "7E-2", "0"]
    body = f'{{"text 5": "{long}\\\\\\" -7", "n": [{", ".join(numbers)}], "b": [true, null]}}'
    v = spark.createDataFrame([(body,)], "body string").select(parse_document(F.col("body")).alias("v"))
    row = v.select(F.try_variant_get("v", "$['text 5']", "string").alias("t"), json_scalar(F.col("v"), "$.b[0]").alias("b"),
                   *[json_scalar(F.col("v"), f"$.n[{i}]").alias(f"n{i}") for i in range(len(numbers))]).first()
    assert row["t"] == long + '\\" -7' and row["b"] == "true" and list(row)[2:] == numbers
    wrong = [("[01]",), ("[1.]",), ("[1, 2e]",), ("[-]",), ("[+1]",), ("[1 2]",), ("[NaN]",)]
    assert all(r[0] for r in spark.createDataFrame(wrong, "body string").select(parse_document(F.col("body")).isNull()).collect())
