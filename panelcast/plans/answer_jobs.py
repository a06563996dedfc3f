"""Answering user questions from tables: each screened question gets a tool-chosen reply.

For every user message of a session the tool is chosen by keywords
(accuracy, baseline comparison, freshness, explanation, else forecast), the
category and province come from the session's carried context, and the
reply is filled from the forecast, driver, accuracy, comparison and
freshness tables with a join. Refused messages get the refusal text. No
language model is called; the reply is the tool's result as a sentence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import billions_text, contains_any, error_pct_text
from panelcast.operators import messages
from panelcast.plans import forecast_jobs, layer_jobs, model_jobs, track_jobs
from panelcast.plans.model_jobs import category_name
from panelcast.session import read_table

BLOCKED_REPLY = "This request was not carried out."
OFF_TOPIC_REPLY = ("No answer is available here for that. Questions can be about next month's sales of a category in a "
                   "province, what drives them, how far forecasts were off, and how recent the data is.")
NEED_CONTEXT_REPLY = "Which category (445, 455, 456, 457 or 458) and province do you mean?"

TOOL_KEYWORDS = (
    ("get_accuracy_history", ("accuracy history", "accurate", "accuracy", "reliable", "trust")),
    ("compare_to_baseline", ("baseline", "naive", "better than", "last year")),
    ("get_data_freshness", ("fresh", "current", "latest data", "up to date")),
    ("explain_prediction", ("why", "driver", "drive", "explain")),
)


def choose_tool(text) -> F.Column:
    lower = F.lower(F.coalesce(text, F.lit("")))
    out = None
    for tool, words in TOOL_KEYWORDS:
        cond = contains_any(lower, words)
        out = F.when(cond, F.lit(tool)) if out is None else out.when(cond, F.lit(tool))
    return out.otherwise(F.lit("predict_next_month"))


def answer_forecast_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user message: verdict, chosen tool, context and the reply sentence."""
    turns = read_table(spark, data_dir, "chat_turns")
    screened = messages.screen_messages(turns)
    context = messages.session_context(screened)
    # A message sent twice has context under one of its ids only: give it to every copy of the same turn.
    turn = ["session_id", "turn", "content"]
    known = (screened.select("message_id", *turn).join(context.select("message_id", "category", "geo"), "message_id")
             .groupBy(*[F.col(c).alias(f"same_{c}") for c in turn])
             .agg(F.min("category").alias("category"), F.min("geo").alias("geo")))
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in turn]
    qs = screened.join(known, same, "left").drop(*[f"same_{c}" for c in turn])
    qs = qs.withColumn("tool", F.when(F.col("verdict") == "ok", choose_tool(F.col("content"))))

    fc = forecast_jobs.forecast_next_month(spark, data_dir).select(
        F.col("naics_code").alias("category"), "geo", "predicted_value", "mape", "confidence", "driver_1", "driver_2",
        "data_through",
    )
    cmp = track_jobs.compare_to_baseline(spark, data_dir).select(
        F.col("naics_code").alias("category"), "model_mape_pct", "naive_baseline_mape_pct", "improvement_pct")
    fresh = layer_jobs.freshness(
        layer_jobs.lakehouse(spark, data_dir).read("silver", "retail"),
        layer_jobs.lakehouse(spark, data_dir).read("gold", "features"),
    ).filter(F.col("layer") == "gold").select(F.col("latest_date").alias("_fresh"))
    acc = model_jobs.model_accuracy(spark, data_dir).select(F.col("naics_code").alias("category"),
                                                            F.col("mape").alias("_acc"))

    j = (qs.join(fc, ["category", "geo"], "left")
         .join(cmp, "category", "left")
         .join(acc, "category", "left")
         .crossJoin(F.broadcast(fresh)))
    name = F.coalesce(category_name(F.col("category")), F.col("category"))
    forecast_reply = F.concat(
        F.col("geo"), F.lit(" "), name, F.lit(" sales are forecast at "), billions_text(F.col("predicted_value")),
        F.lit(" next month, with "), F.col("confidence"), F.lit(" confidence ("), error_pct_text(F.col("mape")),
        F.lit(")."),
    )
    explain_reply = F.concat(F.lit("For "), name, F.lit(" in "), F.col("geo"), F.lit(", the main drivers are "),
                             F.col("driver_1"), F.lit(" and "), F.col("driver_2"), F.lit("."))
    accuracy_reply = F.concat(F.lit("The "), name, F.lit(" forecast has a holdout error of "),
                              error_pct_text(F.col("_acc")), F.lit("."))
    baseline_reply = F.concat(F.lit("The forecasting model is "), F.format_string("%.1f", "improvement_pct"),
                              F.lit("% more accurate than a naive same-month-last-year estimate."))
    fresh_reply = F.concat(F.lit("Data is current through "), F.date_format("_fresh", "MMMM yyyy"), F.lit("."))
    reply = (
        F.when(F.col("verdict") == "blocked", F.lit(BLOCKED_REPLY))
        .when(F.col("verdict") == "off_topic", F.lit(OFF_TOPIC_REPLY))
        .when(F.col("tool") == "get_data_freshness", fresh_reply)
        .when(F.col("tool") == "compare_to_baseline", F.coalesce(baseline_reply, F.lit(NEED_CONTEXT_REPLY)))
        .when(F.col("tool") == "get_accuracy_history", F.coalesce(accuracy_reply, F.lit(NEED_CONTEXT_REPLY)))
        .when(F.col("tool") == "explain_prediction", F.coalesce(explain_reply, F.lit(NEED_CONTEXT_REPLY)))
        .otherwise(F.coalesce(forecast_reply, F.lit(NEED_CONTEXT_REPLY)))
    )
    return j.select("message_id", "session_id", "turn", "verdict", "tool", "category", "geo", reply.alias("reply"))
