"""Restatements, versions of the sales table and what each monthly run knew, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import quality, revisions
from panelcast.plans import revision_jobs

FIELDS = ("ref_date date, geo string, naics_code string, value double, status string, naics_description string, source_table string, "
          "pulled_at timestamp, landed_at timestamp, version int")


def moment(month: int, day: int = 1, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def sale(month: int, value: float | None, pulled: int, landed: dt.datetime | None = None, version: int = 1, geo: str | None = "Ontario"):
    return (dt.date(2023, month, 1), geo, "445", value, None, None, "t", moment(pulled), landed or moment(pulled), version)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        sale(1, 10.0, 1, version=1), sale(1, 12.0, 2, version=2), sale(1, 12.0, 3, version=3), sale(1, 9.0, 4, version=4),
        sale(2, 5.0, 1, version=1), sale(2, 5.0, 1, version=1),  # a repeated row
        sale(3, 7.0, 3, version=2), sale(3, 1.0, 2, version=4),  # an old pull that landed late
        sale(4, None, 1, version=1), sale(4, 3.0, 2, version=3), sale(5, 8.0, 1, version=2, geo=None),
    ]
    return spark.createDataFrame(rows, FIELDS).cache()


def test_restatements_count_pulls_and_changes(sales):
    found = {r.ref_date.month: (r.publications, r.first_value, r.newest_value, r.changes) for r in revisions.restatements(sales).collect()}
    assert found == {1: (4, 10.0, 9.0, 2), 2: (1, 5.0, 5.0, 0), 3: (2, 1.0, 7.0, 1), 4: (1, 3.0, 3.0, 0)}


def test_every_version_equals_a_load_of_the_arrivals_so_far(sales):
    history = revisions.revision_history(sales, "version").cache()
    before = {}
    changes = {r.version: (r.added, r.restated) for r in revisions.version_changes(history).collect()}
    for version in range(1, 5):
        loaded = quality.newest_revision(sales.filter(F.col("version") <= version).drop("version"))
        expected = {(r.ref_date, r.geo): r.value for r in loaded.collect()}
        found = {(r.ref_date, r.geo): r.value for r in revisions.version_rows(history, version).collect()}
        assert found == expected
        assert changes.get(version, (0, 0)) == (
            len(expected.keys() - before.keys()), sum(before[k] != expected[k] for k in before))
        before = expected


def test_a_run_sees_only_what_had_landed_by_six_in_toronto(sales):
    rows = sales.drop("version").limit(0).unionByName(sales.sparkSession.createDataFrame([
        sale(1, 10.0, 1, moment(1, 15)), sale(1, 11.0, 2, moment(2, 1, 10)), sale(1, 12.0, 2, moment(2, 1, 12)),
        sale(2, 20.0, 1, moment(3, 2)),
    ], FIELDS).drop("version"))
    known = revision_jobs.known_sales(rows, revision_jobs.run_dates(dt.date(2024, 1, 1), dt.date(2024, 4, 1)))
    found = {(r.run_date.month, r.ref_date.month): r.value for r in known.collect()}
    # Six in the morning in Toronto is eleven in UTC in winter and ten from April.
    assert found == {(2, 1): 11.0, (3, 1): 12.0, (4, 1): 12.0, (4, 2): 20.0}
