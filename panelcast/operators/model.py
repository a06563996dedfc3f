"""The pooled boosted-tree model: training, scoring and holdout accuracy.

One squared-error gradient-boosted tree ensemble is fitted on the rows of
all series at once with MLlib, which grows each tree with distributed
aggregates over the partitions of the training frame, so the fit scales
with the cluster rather than a single machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.constants import FEATURES, MODEL_PARAMS
from panelcast.operators.features import complete_rows
from panelcast.operators.metrics import ape

# Quantile bins per feature; series differ in size by orders of magnitude, so the
# default of 32 bins would leave the lag features coarse.
MAX_BINS = 256
# Training rows of one task: each tree is several short jobs, so tasks of few rows cost more than they compute.
LEAST_ROWS_PER_TASK, MOST_ROWS_PER_TASK = 10_000, 500_000


def gbt_estimator(params: Mapping[str, object] = MODEL_PARAMS, label: str = "value") -> GBTRegressor:
    """A squared-error GBT regressor with the given boosting settings."""
    return GBTRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", lossType="squared",
        maxIter=int(params["n_estimators"]), maxDepth=int(params["max_depth"]),
        stepSize=float(params["learning_rate"]), subsamplingRate=float(params["subsample"]),
        seed=int(params["random_state"]), maxBins=MAX_BINS,
    )


# Features measured in the units of the series; they are divided by the scale in a scale-free model.
LEVEL_FEATURES = FEATURES[:7]
SCALE = "_scale"


def positive_scale(scale_by: str, level_cols: Sequence[str] = LEVEL_FEATURES) -> Column:
    """The row's scale: its own scale column, else its greatest level feature, else 1 for a history of zeros."""
    found = [F.when(F.col(c).cast("double") > 0, F.col(c).cast("double")) for c in level_cols]
    own = F.when(F.col(scale_by).cast("double") > 0, F.col(scale_by).cast("double"))
    return F.coalesce(own, F.greatest(*found), F.lit(1.0))


def scale_free(df: DataFrame, scale_by: str, level_cols: Sequence[str] = LEVEL_FEATURES,
               label: str = "value") -> DataFrame:
    """Express level features and the target as ratios to each row's own scale.

    A panel whose series differ in size by orders of magnitude cannot be fitted
    by one tree ensemble on raw levels: trees are piecewise constant and do not
    extrapolate. Dividing by a scale known at forecast time (such as the
    trailing six-row mean) puts every series on one footing; predictions are
    multiplied back. Every row has a positive scale, see :func:`positive_scale`.
    """
    out = df.withColumn(SCALE, positive_scale(scale_by, level_cols))
    return out.withColumns({c: F.col(c).cast("double") / F.col(SCALE) for c in [*level_cols, label] if c in df.columns})


def fit_tasks(rows: int, cores: int) -> int:
    """Tasks to fit ``rows`` rows with: one per core, fewer for small sets, more once a task would hold too many rows."""
    return max(min(cores, rows // LEAST_ROWS_PER_TASK + 1), rows // MOST_ROWS_PER_TASK + 1)


def train_pooled_model(train: DataFrame, features: Sequence[str] = FEATURES,
                       params: Mapping[str, object] = MODEL_PARAMS, label: str = "value",
                       scale_by: str | None = None) -> PipelineModel:
    """Fit one model for all series on the complete training rows.

    Rows with a null or NaN feature or target are unused. With ``scale_by``
    the model is fitted scale-free (see :func:`scale_free`). MLlib reads the training frame a few times
    before the first tree and then keeps binned rows of its own in memory, so the frame is persisted on disk only.
    Every tree is several jobs over the binned rows; they run in as many tasks as :func:`fit_tasks` finds worthwhile.
    """
    cols = [*features, label]
    train = complete_rows(train, cols)
    if scale_by is not None:
        train = scale_free(train, scale_by, label=label)
    kept = train.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.DISK_ONLY)
    try:
        # Checked on the stored ratios; a filter before that would compute every row's scale once per condition.
        rows = complete_rows(kept, cols)
        tasks = fit_tasks(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                                    gbt_estimator(params, label)])
        return pipeline.fit(rows.coalesce(tasks))
    finally:
        kept.unpersist()


def score(model: PipelineModel, df: DataFrame, features: Sequence[str] = FEATURES,
          scale_by: str | None = None) -> DataFrame:
    """Add ``prediction`` to each complete feature row; other rows are dropped.

    A model fitted with ``scale_by`` must be scored with the same column; its
    ratio prediction is multiplied back by the row's scale. Input columns keep
    their values.
    """
    rows = complete_rows(df, features)
    if scale_by is None:
        cast = rows.withColumns({c: F.col(c).cast("double") for c in features})
        return model.transform(cast).drop("features")
    keep = rows.columns
    ratios = scale_free(rows.select(*keep, *[F.col(c).alias(f"_orig_{c}") for c in keep]), scale_by)
    cast = ratios.withColumns({c: F.col(c).cast("double") for c in features})
    out = model.transform(cast).withColumn("prediction", F.col("prediction") * F.col(SCALE))
    return out.select(*[F.col(f"_orig_{c}").alias(c) for c in keep], "prediction")


def holdout_mape(scored: DataFrame, by: str | None = None, actual: str = "value") -> DataFrame:
    """Test-row MAPE (fraction) and rows, overall or per group; zero actuals are skipped."""
    e = ape(F.col(actual), F.col("prediction"))
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mape")]
    return scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)


def holdout_errors(scored: DataFrame, by: str, actual: str = "value") -> DataFrame:
    """Rows and MAPE per group and, with ``overall`` true, of all rows, in one pass."""
    errors = scored.withColumn("_e", ape(F.col(actual), F.col("prediction"))).rollup(by).agg(
        F.grouping_id().alias("_all"), F.count(F.lit(1)).alias("rows"), F.avg("_e").alias("mape"))
    return errors.select(by, "rows", "mape", (F.col("_all") == 1).alias("overall"))


def fit_together(train_sets: Mapping[object, DataFrame], params: Mapping[str, object] = MODEL_PARAMS) -> dict[object, PipelineModel]:
    """Fit one model per training set at the same time; the fits share the cluster.

    Boosting rounds follow one another and leave most of a cluster idle on small
    sets, so independent fits run side by side, a few at once. A set without rows gets no model.
    """
    def fit(rows: DataFrame) -> PipelineModel | None:
        return None if complete_rows(rows, [*FEATURES, "value"]).isEmpty() else train_pooled_model(rows, params=params)

    with ThreadPoolExecutor(max_workers=8) as pool:
        fits = {name: pool.submit(fit, rows) for name, rows in train_sets.items()}
        return {name: done.result() for name, done in fits.items() if done.result() is not None}


def compare_feature_sets(sets, params: Mapping[str, object] = MODEL_PARAMS, label: str = "value"):
    """Fit and test one model per feature set on the same split; MAPE, sizes and change against the first.

    ``sets`` maps a name to ``(rows, features)``, where ``rows`` carry a
    ``split`` column of ``train`` and ``test``. Returns, per set in order,
    ``(name, mape, train_rows, test_rows, n_features, relative_change)``;
    only these figures reach the driver.
    """
    results = []
    for name, (rows, feats) in sets.items():
        fitted = train_pooled_model(rows.filter(F.col("split") == "train"), feats, params, label)
        scored = score(fitted, rows.filter(F.col("split") == "test"), feats)
        m = holdout_mape(scored, actual=label).first()["mape"]
        sizes = rows.agg(F.count_if(F.col("split") == "train").alias("train"),
                         F.count_if(F.col("split") == "test").alias("test")).first()
        results.append((name, m, sizes["train"], sizes["test"], len(feats)))
    base = results[0][1] if results else None
    return [(*r, ((r[1] - base) / base) if base and r[1] is not None else None) for r in results]
