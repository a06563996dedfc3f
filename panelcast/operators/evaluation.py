"""Scoring recorded assistant answers against evaluation cases.

Phrase cases pass when every required phrase occurs and no forbidden one
does (case-insensitive substrings); range cases pass when the first dollar
amount in billions lies in an inclusive range. All of it is one join and
native array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import extract_billions, round_half_up

ANSWER_KEEP_CHARS = 500
NO_AMOUNT_NOTE = "Could not extract dollar value from response"


def _phrases(col: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast("array<string>"))


def _number_text(c: Column) -> Column:
    """A double as text the way a Python float prints (``4.0``, ``0.58``)."""
    return c.cast("string")


def score_answers(cases: DataFrame, answers: DataFrame, range_tier: str = "1b") -> DataFrame:
    """Every answer whose case exists, scored by its case's tier.

    The case table is a fixed list of questions, so it is broadcast: one case
    may hold a large share of the answers without skewing a shuffle join.
    """
    joined = answers.join(cases, "case_id", "inner")
    text = F.lower(F.coalesce(F.col("answer"), F.lit("")))
    missing = F.filter(_phrases("must_contain"), lambda p: ~F.contains(text, F.lower(p)))
    hits = F.filter(_phrases("must_not_contain"), lambda p: F.contains(text, F.lower(p)))
    amount = extract_billions(F.coalesce(F.col("answer"), F.lit("")))
    in_range = amount.between(F.col("expected_low"), F.col("expected_high"))
    is_range = F.col("tier") == range_tier
    rng = F.concat(F.lit(" expected range $"), _number_text(F.col("expected_low")), F.lit("B–$"),
                   _number_text(F.col("expected_high")), F.lit("B"))
    note = F.when(~is_range, F.lit("")).when(amount.isNull(), F.lit(NO_AMOUNT_NOTE)).when(
        in_range, F.concat(F.lit("$"), _number_text(amount), F.lit("B within"), rng)
    ).otherwise(F.concat(F.lit("$"), _number_text(amount), F.lit("B outside"), rng))
    passed = F.when(is_range, F.coalesce(in_range, F.lit(False))).otherwise(
        (F.size(missing) == 0) & (F.size(hits) == 0)
    )
    return joined.select(
        "answer_id", "run_id", "case_id", "tier", "label",
        passed.alias("passed"),
        F.when(is_range, F.array().cast("array<string>")).otherwise(missing).alias("missing"),
        F.when(is_range, F.array().cast("array<string>")).otherwise(hits).alias("forbidden_hits"),
        F.when(is_range, amount).alias("amount_billions"),
        F.substring(F.coalesce(F.col("answer"), F.lit("")), 1, ANSWER_KEEP_CHARS).alias("answer"),
        note.alias("note"),
    )


def eval_summary(results: DataFrame, by=("run_id", "tier")) -> DataFrame:
    """Passed, total and pass percentage to 1 place per group."""
    agg = results.groupBy(*by).agg(F.count_if(F.col("passed")).alias("passed"), F.count(F.lit(1)).alias("total"))
    return agg.withColumn("pass_pct", round_half_up(F.try_divide(F.col("passed") * 100.0, F.col("total")), 1))


def run_changes(results: DataFrame, answers: DataFrame) -> DataFrame:
    """Per run and case, whether it passed, and what changed since the run before that answered the case.

    ``results`` scores the rows of ``answers``. A run starts with its first
    answer; of several answers of a run to one case the last counts.
    """
    starts = answers.groupBy("run_id").agg(F.min("answered_at").alias("_start"))
    timed = results.select("answer_id", "run_id", "case_id", "tier", "passed").join(answers.select("answer_id", "answered_at"), "answer_id")
    last = timed.groupBy("run_id", "case_id").agg(F.max(F.struct("answered_at", "answer_id", "tier", "passed")).alias("a"))
    by_case = Window.partitionBy("case_id").orderBy("_start", "run_id")
    rows = last.join(starts, "run_id").select("run_id", "case_id", "a.tier", "a.passed", "_start").withColumns({
        "previous_run_id": F.lag("run_id").over(by_case), "previous_passed": F.lag("passed").over(by_case)})
    change = (F.when(F.col("previous_run_id").isNull(), "first").when(F.col("passed") == F.col("previous_passed"), "same")
              .when(F.col("passed"), "mended").otherwise("broke"))
    return rows.drop("_start").withColumn("change", change)
