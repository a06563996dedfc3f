"""SQL table functions over the written tables, for callers that speak SQL.

``data_freshness()`` returns ``(layer, latest_date, row_count)``;
``explain_prediction(category, geo)`` returns every ``(feature,
mean_abs_shap, rank)`` of a category, ignoring ``geo``. Both are temporary
SQL functions whose bodies scan the tables by path; call them unqualified.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_data_freshness(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION data_freshness()
RETURNS TABLE (layer STRING, latest_date DATE, row_count BIGINT)
RETURN
  SELECT 'silver', max(ref_date), count(1) FROM parquet.`{silver_path}`
  UNION ALL
  SELECT 'gold', max(ref_date), count(1) FROM parquet.`{gold_path}`
""")


def register_explain_prediction(spark: SparkSession, importance_path: str) -> None:
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION explain_prediction(category STRING, geo STRING)
RETURNS TABLE (feature STRING, mean_abs_shap DOUBLE, rank INT)
RETURN
  SELECT feature, mean_abs_shap, rank FROM parquet.`{importance_path}`
  WHERE naics_code = explain_prediction.category
""")
