"""Snapshot, reload, keyed merge and replay of the track record, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import metrics, track
from panelcast.session import fresh_dir
from panelcast.sources.tables import Lakehouse, MergeRejected, init_layers

D = dt.date


def _lake(spark):
    return Lakehouse(spark, fresh_dir(spark, "test-lake"))


def _rows(spark, pairs, month=D(2020, 1, 1)):
    return spark.createDataFrame([(month, k, v) for k, v in pairs], "ref_date date, k string, v double")


def test_upsert_updates_inserts_and_is_idempotent(spark):
    lake = _lake(spark)
    lake.upsert(_rows(spark, [("k1", 1.0), ("k2", 2.0)]), "gold", "t", ["ref_date", "k"], "ref_date", fresh_dir(spark, "s"))
    new = _rows(spark, [("k2", 20.0), ("k3", 3.0)])
    for _ in range(2):
        out = lake.upsert(new, "gold", "t", ["ref_date", "k"], "ref_date", fresh_dir(spark, "s"))
    assert sorted((r.k, r.v) for r in out.collect()) == [("k1", 1.0), ("k2", 20.0), ("k3", 3.0)]


def test_upsert_rewrites_only_touched_months(spark):
    lake = _lake(spark)
    lake.upsert(_rows(spark, [("a", 1.0)], D(2020, 1, 1)).unionByName(_rows(spark, [("b", 2.0)], D(2020, 2, 1))),
                "gold", "t", ["ref_date", "k"], "ref_date", fresh_dir(spark, "s"))
    out = lake.upsert(_rows(spark, [("b", 5.0)], D(2020, 2, 1)), "gold", "t", ["ref_date", "k"], "ref_date",
                      fresh_dir(spark, "s"))
    assert sorted((r.ref_date, r.k, r.v) for r in out.collect()) == [(D(2020, 1, 1), "a", 1.0), (D(2020, 2, 1), "b", 5.0)]


def test_upsert_rejects_repeated_or_null_keys_and_writes_nothing(spark):
    lake = _lake(spark)
    with pytest.raises(MergeRejected):
        lake.upsert(_rows(spark, [("a", 1.0), ("a", 2.0)]), "gold", "t", ["ref_date", "k"], "ref_date", fresh_dir(spark, "s"))
    assert not lake.exists("gold", "t")
    with pytest.raises(MergeRejected):
        lake.upsert(_rows(spark, [(None, 1.0)]), "gold", "t", ["ref_date", "k"], "ref_date", fresh_dir(spark, "s"))
    assert not lake.exists("gold", "t")


def test_rows_read_before_a_rewrite_stay_readable(spark):
    lake = _lake(spark)
    t = lake.write_snapshot(_rows(spark, [("a", 1.0)]), "silver", "t")
    new = lake.write_snapshot(t.withColumn("v", F.col("v") + 1), "silver", "t")
    assert [r.v for r in t.collect()] == [1.0] and [r.v for r in new.collect()] == [2.0]
    assert [r.v for r in lake.read("silver", "t").collect()] == [2.0]
    assert [r.v for r in lake.read("silver", "t", version=1).collect()] == [1.0]
    assert lake.snapshot_versions("silver", "t") == [1, 2]


def test_a_failed_snapshot_changes_nothing(spark):
    lake = _lake(spark)
    lake.write_snapshot(_rows(spark, [("a", 1.0)]), "silver", "t")
    with pytest.raises(Exception, match="half way"):
        lake.write_snapshot(_rows(spark, [("b", 2.0)]).withColumn("v", F.raise_error(F.lit("half way")).cast("double")), "silver", "t")
    assert [r.k for r in lake.read("silver", "t").collect()] == ["a"]
    assert lake.snapshot_versions("silver", "t") == [1]


def test_reload_twice_holds_the_union_once(spark):
    lake = _lake(spark)
    a, b = _rows(spark, [("a", 1.0)]), _rows(spark, [("b", 2.0), ("b", 2.0)])
    lake.reload("bronze", "signals", a, b)
    assert lake.reload("bronze", "signals", a, b).count() == 3


def _history(spark):
    rows = [
        ("2025-01-01", "445", "Food", "Ontario", 100.0, 90.0, 10.0, 10.0, "1", "2025-03-01"),
        ("2025-01-01", "445", "Food", "Ontario", 100.0, 95.0, 5.0, 5.0, "1", "2025-04-01"),
        ("2025-02-01", "445", "Food", "Ontario", 100.0, 99.0, 1.0, 1.0, "1", "2025-04-01"),
        # A batch with two different rows for one key is rejected whole.
        ("2025-02-01", "445", "Food", "Ontario", 100.0, 50.0, 50.0, 50.0, "1", "2025-05-01"),
        ("2025-02-01", "445", "Food", "Ontario", 100.0, 60.0, 40.0, 40.0, "1", "2025-05-01"),
        ("2025-03-01", "445", "Food", "Ontario", 100.0, 60.0, 40.0, 40.0, "1", "2025-05-01"),
    ]
    cols = ("ref_date string, naics_code string, category_name string, geo string, actual_value double, "
            "predicted_value double, abs_error double, pct_error double, model_version string, run_date string")
    return track.typed_history(spark.createDataFrame(rows, cols))


def test_replay_keeps_the_latest_accepted_batch_per_key(spark):
    hist = _history(spark)
    lake = _lake(spark)
    replayed = track.replay_batches(spark, hist, lake, "gold", "p", fresh_dir(spark, "s"))
    got = sorted((r.ref_date, r.predicted_value) for r in replayed.collect())
    assert got == [(D(2025, 1, 1), 95.0), (D(2025, 2, 1), 99.0)]
    declarative = sorted((r.ref_date, r.predicted_value) for r in track.latest_accepted(hist).collect())
    assert declarative == got


def test_drift_uses_four_months_from_latest_minus_three(spark):
    rows = [(D(2025, 10, 1), 20.0), (D(2025, 11, 1), 9.0), (D(2025, 12, 1), 5.0), (D(2026, 1, 1), 5.0),
            (D(2026, 2, 1), 5.0)]
    df = spark.createDataFrame(rows, "ref_date date, pct_error double")
    r = metrics.drift_check(df, 4.68).first()
    assert r.recent_mape == pytest.approx(6.0)
    assert r.retrain is True
    empty = metrics.drift_check(df.filter(F.lit(False)), 4.68).first()
    assert empty.retrain is False


def test_init_layers_creates_only_what_is_absent(spark):
    lake = _lake(spark)
    lake.write_snapshot(_rows(spark, [("a", 1.0)]), "bronze", "sales")
    tables = {"bronze": {"sales": "k string", "signals": "day date, amount double"}}
    for _ in range(2):
        listed = {(r.layer, r.table_name): (r.fields, r.rows) for r in init_layers(lake, tables, ["bronze", "ml"]).collect()}
        assert listed == {("bronze", "sales"): (["ref_date date", "k string", "v double"], 1),
                          ("bronze", "signals"): (["day date", "amount double"], 0), ("ml", None): (None, None)}
    assert lake.snapshot_versions("bronze", "sales") == [1]

