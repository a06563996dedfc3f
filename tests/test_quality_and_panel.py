"""Quality rules, panel building and code hierarchy on small rows built here."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from panelcast.operators import conform, features, panel, quality, signals
from panelcast.plans.layer_jobs import future_check

D = dt.date
ROWS = [
    (D(2020, 1, 1), 10.0, "A", "keep", "keep", "keep"),
    (D(2020, 2, 1), 10.0, None, "keep", "keep", "keep"),
    (D(2020, 3, 1), None, "x", "keep", "drop", "drop"),
    (D(2020, 4, 1), 10.0, "r", "keep", "drop", "keep"),
    (D(2020, 5, 1), 0.0, None, "drop", "keep", "keep"),
    (D(2020, 6, 1), None, None, "drop", "keep", "keep"),
    (None, 10.0, "A", "drop", "keep", "keep"),
]


@pytest.fixture()
def typed(spark):
    rows = [(d, "Ontario", "445", "Food [445]", v, s, "20100056", None) for d, v, s, *_ in ROWS]
    return spark.createDataFrame(rows, "ref_date date, geo string, naics_code string, naics_description string, "
                                       "value double, status string, source_table string, pulled_at timestamp")


def _kept_dates(df):
    return sorted((r.ref_date for r in df.collect()), key=lambda d: (d is None, d))


def test_gate_allow_list_and_deny_list(typed):
    def want(i):
        return sorted((r[0] for r in ROWS if r[i] == "keep"), key=lambda d: (d is None, d))

    assert _kept_dates(quality.expect_or_drop(typed, quality.bronze_drop_rules())) == want(3)
    assert _kept_dates(quality.clean_panel(typed)) == want(4)
    assert _kept_dates(quality.drop_suppressed(typed)) == want(5)


def test_rule_counts_count_each_rule_on_the_whole_input(typed):
    got = {r.rule: (r.broken, r.kept) for r in quality.rule_counts(typed, quality.bronze_drop_rules()).collect()}
    assert got == {"valid_date": (1, 4), "positive_or_suppressed": (2, 4), "known_geography": (0, 4)}


def test_fail_rule_aborts_even_when_a_later_filter_would_hide_the_row(spark, typed):
    future = spark.createDataFrame([(D(2999, 1, 1), "Ontario", "445", None, 0.0, None, "20100056", None)],
                                   typed.schema)
    rows = typed.unionByName(future)
    filtered_later = quality.expect_or_drop(rows, quality.bronze_drop_rules())
    assert filtered_later.filter(F.col("ref_date") > D(2021, 1, 1)).count() == 0
    with pytest.raises(quality.QualityRuleViolation):
        quality.expect_or_fail(rows, quality.future_date_rule(F.lit("2021-01-01").cast("date")))
    check = future_check(rows, "2021-01-01").first()
    assert (check.future_rows, check.abort) == (1, True)
    assert future_check(typed, "2021-01-01").first().abort is False


def test_prefix_rollup_and_deepest_code(spark):
    rows = [("Ontario", D(2020, 1, 1), "445", 100.0), ("Ontario", D(2020, 1, 1), "4451", 60.0),
            ("Ontario", D(2020, 1, 1), "4452", 40.0), (None, D(2020, 1, 1), "445", None)]
    df = spark.createDataFrame(rows, "geo string, ref_date date, naics_code string, value double")
    sums = {(r.geo, r.naics_3): r.value_sum for r in panel.rollup_code_prefix(df).collect()}
    assert sums == {("Ontario", "445"): 200.0, (None, "445"): 0.0}
    deepest = {r.geo: (r.naics_code, r.value) for r in panel.deepest_code_per_branch(df).collect()}
    assert deepest == {"Ontario": ("4452", 40.0), None: ("445", None)}


def test_retail_panel_drops_conflicting_keys_and_keeps_copies_once(spark):
    base = ("2021-05", "Ontario", "u1", "Food [445]", 10.0, None, "20100056", "Dollars", "thousands")
    rows = [
        base, base,
        ("2021-06", "Ontario", "u1", "Food [445]", 11.0, None, "20100056", "Dollars", "thousands"),
        ("2021-06-01", "Ontario", "u1", "Food [445]", 12.0, None, "20100056", "Dollars", "thousands"),
        ("2021-07-15", "Ontario", "u1", "Food [445]", 13.0, None, "20100056", "Dollars", "thousands"),
        ("2021-08", "Ontario", "u1", None, 14.0, "A", "20100057", "Dollars", "thousands"),
        ("2021-09", "Ontario", "u1", "Food [445]", 15.0, "x", "20100056", "Dollars", "thousands"),
    ]
    feed = spark.createDataFrame(rows, "ref_date string, geo string, geo_uid string, naics_label string, "
                                       "value double, status string, source_table string, uom string, "
                                       "scalar_factor string")
    got = sorted((r.naics_code, r.ref_date, r.value) for r in panel.retail_panel(feed).collect())
    assert got == [("445", D(2021, 5, 1), 10.0), ("454", D(2021, 8, 1), 14.0)]


def test_retail_panel_deals_rows_once_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 10)
    feed = spark.createDataFrame(
        [(f"20{y}-01", f"Place {g}", "Retail trade [44-45]", 1.0 * y, None, "20100056") for y in range(10, 20) for g in range(10)],
        "ref_date string, geo string, naics_label string, value double, status string, source_table string")
    cleaned = panel.retail_panel(feed)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(naics_code") == plan.count("Exchange ") == 1
    assert "REPARTITION_BY_NUM" in plan and cleaned.count() == 100


def test_retail_panel_needs_one_sort_and_a_bounded_number_of_targets(spark, monkeypatch):
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 1)
    feed = spark.createDataFrame(
        [(f"20{y}-01", f"Place {g}", "Retail trade [44-45]", 1.0 * y, None, "20100056") for y in range(10, 20) for g in range(30)],
        "ref_date string, geo string, naics_label string, value double, status string, source_table string")
    windowed = features.lag_features(panel.retail_panel(feed))
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert int(re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)[1]) == 200
    assert windowed.filter("lag_1m = value - 1").count() == 270


def test_retail_panel_tells_rows_apart_without_exchanging_their_labels(spark):
    schema = "ref_date string, geo string, uom string, scalar string, naics_label string, value double, status string, source_table string"
    label = "Retail trade [44-45]"
    feed = spark.createDataFrame([("2020-01", "A", "x", None, label, 1.0, None, "20100056"), ("2020-01", "A", None, "x", label, 1.0, None, "20100056"),
                                  ("2020-02", "A", "x", None, label, 1.0, None, "20100056")], schema)
    cleaned = panel.retail_panel(feed)
    assert [r.ref_date.month for r in cleaned.collect()] == [2]
    above = cleaned._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]
    assert "_raw_naics_label" not in above and "_raw_uom" not in above


def test_subnational_filter_and_union(spark):
    feed = spark.createDataFrame([("Canada",), ("Ontario",), ("Toronto (1), Ontario",), (None,), (" Canada",)], "geo string")
    assert sorted(r.geo or "" for r in conform.filter_subnational(feed).collect()) == ["", " Canada", "Ontario"]


def test_national_rows_copied_to_each_major_province(spark):
    rows = [(D(2020, 1, 1), "Canada", "445", "s", 1.0, "x", None), (D(2020, 1, 1), "Ontario", "445", "s", 2.0, "x", None),
            (D(2020, 1, 1), None, "445", "s", 3.0, "x", None)]
    df = spark.createDataFrame(rows, "ref_date date, geo string, naics_code string, signal_name string, "
                                     "signal_value double, source string, pulled_at timestamp")
    out = signals.broadcast_national(df)
    assert out.count() == 7
    assert out.filter(F.col("geo") == "Ontario").count() == 2


def test_pivot_keeps_groups_with_only_unknown_names(spark):
    rows = [(D(2020, 1, 1), "Ontario", "445", "cpi", 1.0), (D(2020, 1, 1), "Ontario", "445", "cpi", 3.0),
            (D(2020, 1, 1), "Ontario", "445", "cpi", None), (D(2020, 2, 1), "Ontario", "445", "other", 5.0)]
    df = spark.createDataFrame(rows, "ref_date date, geo string, naics_code string, signal_name string, signal_value double")
    out = {r.ref_date: r.cpi for r in signals.pivot_signals(df).collect()}
    assert out == {D(2020, 1, 1): 2.0, D(2020, 2, 1): None}
