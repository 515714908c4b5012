"""Edge cases of the parsers, bands, rounding and the reusable operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercata.functions import numeric, parsing
from mercata.operators import duplicates, relational
from mercata.plans import cleaning


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "text, expected",
    [("1 200.50", 1200.5), (" 42.10 ", 42.1), ("1e3", 1000.0), ("-7.5", -7.5), ("+3", 3.0),
     ("0", 0.0), ("1,5", None), ("12d", None), ("NaN", None), ("$19.99", None), ("abc", None),
     ("12\t", None), ("", None), (None, None), ("1 2 3", 123.0)],
)
def test_spaced_number(spark, text, expected):
    assert one(spark, parsing.parse_spaced_number("v"), text) == expected


def test_plain_number_keeps_inner_spaces_invalid(spark):
    assert one(spark, parsing.parse_number("v"), "1 200") is None
    assert one(spark, parsing.parse_number("v"), " 12.40 ") == 12.4


@pytest.mark.parametrize(
    "text, expected",
    [("2023-01-05", dt.date(2023, 1, 5)), ("2023-02-30", None), ("2023-1-5", None),
     ("31/12/2023", None), ("N/A", None), ("20230415", None), (" 2023-01-05", None), (None, None)],
)
def test_date(spark, text, expected):
    assert one(spark, parsing.parse_date("v"), text) == expected


@pytest.mark.parametrize(
    "text, day, time",
    [("2021-01-03 22:39:36", dt.date(2021, 1, 3), "22:39:36"),
     ("2021-01-03T08:00:01", dt.date(2021, 1, 3), "08:00:01"),
     ("2021-01-03", dt.date(2021, 1, 3), "00:00:00"),
     ("2021-02-30 10:00:00", None, None), ("2021-01-03 25:00:00", None, None), ("", None, None)],
)
def test_review_timestamp(spark, text, day, time):
    d, t = parsing.split_timestamp("v")
    row = spark.createDataFrame([(text,)], "v string").select(d.alias("d"), t.alias("t")).first()
    assert (row.d, row.t) == (day, time)


def test_text_normalisation_keeps_tabs_and_maps_sharp_s(spark):
    assert one(spark, parsing.normalize_text("v"), "  north\t ") == "NORTH\t"
    assert one(spark, parsing.normalize_text("v"), "Hanßcorka") == "HANSSCORKA"
    assert one(spark, parsing.normalize_email("v"), " A.B@X.EXAMPLE ") == "a.b@x.example"


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    assert df.agg(numeric.r2(F.avg(numeric.exact("x"))).alias("m")).first().m == 1.01
    assert one(spark, numeric.r0(numeric.exact(F.col("v"))), -2.5, "v double") == -3.0


def test_review_lines(spark):
    # Made-up review export lines: a header, a short line and a blank line.
    raw = spark.createDataFrame(
        [("REVIEW_ID\tPRODUCT_ID\tX",), ("R1\tP1\tU1",), (None,)], "raw_line string"
    )
    out = cleaning.clean_reviews(raw).collect()
    assert len(out) == 2
    short = [r for r in out if r.REVIEW_ID == "R1"][0]
    assert (short.PRODUCT_CATEGORY, short.RATING_3, short.REVIEW_DATE) == ("", None, None)


def test_inventory_json(spark):
    # Made-up inventory objects: reordered keys, a string number, a missing reorder point.
    raw = spark.createDataFrame(
        [('{"product_id": "P1", "current_stock": 0, "reorder_point": 0}',),
         ('{"current_stock": "5", "product_id": "P2"}',),
         ('{"product_id": "P3", "current_stock": -1}',),
         ('{"product_id": null, "current_stock": 3}',)],
        "raw_data string",
    )
    out = {r.PRODUCT_ID: r for r in cleaning.clean_inventory(raw).collect()}
    assert set(out) == {"P1", "P2"}
    assert out["P1"].REORDER_NEEDED is True and out["P2"].REORDER_NEEDED is False
    assert out["P2"].CURRENT_STOCK == 5.0


def test_inventory_rejects_non_numeric_stock(spark):
    # A made-up broken export: the stock is not a number.
    raw = spark.createDataFrame([('{"product_id": "P1", "current_stock": "x"}',)], "raw_data string")
    with pytest.raises(Exception):
        cleaning.clean_inventory(raw).collect()


def test_store_postal_codes(spark):
    raw = spark.createDataFrame(
        [('{"store_id": "S1", "postal_code": "01144", "square_footage": 10, "employee_count": 2}',),
         ('{"store_id": "S2", "postal_code": 1234, "square_footage": 10, "employee_count": 2}',),
         ('{"store_id": "S3", "postal_code": "9", "square_footage": 10}',)],
        "raw_data string",
    )
    out = {r.STORE_ID: r.POSTAL_CODE for r in cleaning.clean_stores(raw).collect()}
    assert out == {"S1": "01144", "S2": "1234"}


def test_quarantine_and_clean_partition_the_ledger(spark, root):
    from mercata.sources.raw import read_raw

    raw = read_raw(spark, root, "financial_transactions")
    kept = cleaning.clean_transactions(raw).count()
    dropped = cleaning.quarantine_transactions(raw)
    assert kept + dropped.count() == raw.count()
    assert {r.REASON for r in dropped.select("REASON").distinct().collect()} == {"NULL_ID", "BAD_AMOUNT"}


def test_filter_in(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert relational.filter_in(df, {"k": []}).count() == 3
    assert relational.filter_in(df, {"k": None}).count() == 3
    assert relational.filter_in(df, {"k": ["a"]}).count() == 1
    assert relational.filter_in(df, {"k": ["a", None]}).count() == 2
    assert relational.filter_in(df, {"k": ["o'brien"]}).count() == 0


def test_duplicate_rows_reports_every_copy(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "x"), ("b", "y")], "k string, v string")
    assert sorted(tuple(r) for r in duplicates.duplicate_rows(df).collect()) == [("a", None)] * 3


def test_repeat_rows_splits_large_counts(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "PIECE", 3)
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, n long")
    got = sorted(r.k for r in duplicates.repeat_rows(df, "n").collect())
    assert got == ["a"] * 7 + ["b"] + ["c"] * 3


def test_duplicate_json_ignores_key_order_not_types(spark):
    # Made-up JSON objects.
    df = spark.createDataFrame(
        [('{"a": 1, "b": "x"}',), ('{"b": "x",  "a": 1}',), ('{"a": "1", "b": "x"}',)], "raw_data string"
    )
    got = sorted(r.RAW_DATA for r in duplicates.duplicate_json(df).collect())
    assert got == sorted(['{"a": 1, "b": "x"}', '{"b": "x",  "a": 1}'])


def test_duplicate_json_compares_numbers_by_value(spark):
    # Made-up JSON objects, the equal ones in one group.
    groups = [['{"a": 10}', '{"a":1e1}', '{"a": 10.0}'], ['{"a": -0.0, "b": null}', '{"b": null, "a": 0}'], ['{"a": 1.5E3}', '{"a": 1500.00}'],
              ['{"a": "10"}'], ['{"a": 1e-30}'], ['{"a": null}'], ["{}"], ["[10]"]]
    df = spark.createDataFrame([(text,) for group in groups for text in group], "raw_data string")
    got = sorted(r.RAW_DATA for r in duplicates.duplicate_json(df).collect())
    assert got == sorted(text for group in groups if len(group) > 1 for text in group)


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("T1", None, 5.0, "x"), ("T1", dt.date(2024, 1, 1), 1.0, "z"), ("T1", dt.date(2024, 1, 1), 3.0, "y"),
         ("T2", None, 2.0, "a")],
        "id string, d date, amount double, other string",
    )
    out = {r.id: r for r in duplicates.keep_first(df, ["id"], [("d", "desc"), ("amount", "desc")]).collect()}
    assert (out["T1"].amount, out["T1"].other) == (3.0, "y")
    assert out["T2"].other == "a"


def test_broadcast_only_below_the_row_cap(spark):
    from mercata.operators.broadcast import broadcast_all_if_small

    small = spark.range(5)
    large = spark.range(50)
    got_small, got_large = broadcast_all_if_small(small, large, max_rows=10)
    assert got_large is large
    assert got_small is not small


@pytest.mark.parametrize("compare", [duplicates.deduplicate, duplicates.duplicate_rows, duplicates.duplicate_json])
def test_whole_rows_are_dealt_out_before_they_are_compared(spark, capsys, compare):
    compare(spark.createDataFrame([('{"a": 1}',)], "raw_data string")).explain()
    assert "REBALANCE" in capsys.readouterr().out


def test_numbers_and_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12\n", "12\r\n", "2023-01-02\n")], "a string, b string, d string")
    assert tuple(df.select(parsing.parse_number("a"), parsing.parse_spaced_number("b"), parsing.parse_date("d"), *parsing.split_timestamp("d")).first()) == (None,) * 5


@pytest.mark.parametrize(("value", "number"), [("3", 3.0), ("-2.5", -2.5), ("1e3", 1000.0), ('"12"', 12.0), ('"1e2"', 100.0), ("null", None)])
def test_json_numbers(spark, value, number):
    df = spark.createDataFrame([('{"x": %s}' % value,)], "j string")
    assert df.select(parsing.json_number(F.parse_json("j"), "x")).first()[0] == number
    assert df.select(parsing.json_number(F.parse_json("j"), "y")).first()[0] is None


@pytest.mark.parametrize("value", ["true", '"12d"', '"NaN"', '"Infinity"', '"0x1p3"', "[1]", '{"a": 1}', '""', '"12\\n"'])
def test_json_values_that_are_no_number_fail(spark, value):
    df = spark.createDataFrame([('{"x": %s}' % value,)], "j string")
    with pytest.raises(Exception, match="x is no number"):
        df.select(parsing.json_number(F.parse_json("j"), "x")).collect()


def test_ratios_round_once(spark):
    rows = [("200.02", "200.01"), ("200.03", "200.01"), ("1.00", "8.00"), ("-1.00", "8.00"), ("2.00", "3.00"), ("0.00", "5.00"), ("1.00", "0.00")]
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("cast(a as decimal(38,10)) a", "cast(b as decimal(38,10)) b")
    assert [r[0] for r in df.select(numeric.roi_pct("a", "b")).collect()] == [0.0, 0.01, -87.5, -112.5, -33.33, -100.0, None]
    assert [r[0] for r in df.select(numeric.r2(numeric.safe_ratio("a", "b"))).collect()] == [1.0, 1.0, 0.13, -0.13, 0.67, 0.0, None]


def test_amounts_beyond_the_exact_range_fail_instead_of_vanishing(spark):
    df = spark.createDataFrame([(5.0,), (2e29,)], "x double")
    with pytest.raises(Exception, match="cannot be counted exactly"):
        df.agg(F.sum(numeric.exact("x"))).collect()
