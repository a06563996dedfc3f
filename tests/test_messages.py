"""Screening, context, tool calls and answer scoring on messages built here.

All message texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from panelcast.operators import evaluation

TURNS = "message_id bigint, session_id string, turn int, role string, content string, sent_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _turns(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], TURNS)


def test_answer_scoring(spark):
    cases = spark.createDataFrame([
        ("c1", "1", "phrase", "q", ["low"], ["error"], None, None),
        ("c2", "1b", "range", "q", None, None, 3.8, 4.6),
        ("c3", "2", "empty", "q", None, None, None, None),
    ], "case_id string, tier string, label string, question string, must_contain array<string>, "
       "must_not_contain array<string>, expected_low double, expected_high double")
    answers = spark.createDataFrame([
        (1, "r", "c1", "Below plan", T0), (2, "r", "c1", "An ERROR happened", T0), (3, "r", "c2", "about $4.13 billion", T0),
        (4, "r", "c2", "$582 million", T0), (5, "r", "c2", "$5.0B", T0), (6, "r", "c3", None, T0), (7, "r", "zz", "x", T0),
    ], "answer_id bigint, run_id string, case_id string, answer string, answered_at timestamp")
    res = {r.answer_id: r for r in evaluation.score_answers(cases, answers).collect()}
    assert set(res) == {1, 2, 3, 4, 5, 6}
    assert res[1].passed and not res[2].passed and res[2].missing == ["low"] and res[2].forbidden_hits == ["error"]
    assert res[3].passed and res[3].note == "$4.13B within expected range $3.8B–$4.6B"
    assert not res[4].passed and res[4].note == "Could not extract dollar value from response"
    assert not res[5].passed and res[5].note.startswith("$5.0B outside")
    assert res[6].passed and res[6].answer == ""
    summary = {r.tier: (r.passed, r.total, r.pass_pct) for r in evaluation.eval_summary(
        evaluation.score_answers(cases, answers)).collect()}
    assert summary == {"1": (1, 2, 50.0), "1b": (1, 3, 33.3), "2": (1, 1, 100.0)}


def test_a_message_sent_twice_gets_the_same_answer(spark, small_dir):
    from panelcast.plans.answer_jobs import answer_forecast_questions

    replies = answer_forecast_questions(spark, small_dir).cache()
    asked = replies.where("verdict = 'ok'")
    assert asked.count() > 0 and replies.count() == replies.select("message_id").distinct().count()
    copies = asked.where("session_id is not null").join(
        spark.read.parquet(f"{small_dir}/chat_turns.parquet").select("message_id", "content"), "message_id")
    per_turn = copies.groupBy("session_id", "turn", "content").agg({"reply": "max", "message_id": "count"})
    assert per_turn.count() == copies.select("session_id", "turn", "content", "reply").distinct().count()
