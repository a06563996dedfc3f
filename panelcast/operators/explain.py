"""Exact path-dependent tree Shapley values for a fitted tree ensemble.

The ensemble's trees are read from the saved model's node table (a small,
bounded table: at most ``trees * 2**depth`` leaves), flattened to
root-to-leaf paths on the driver and shipped to every task. Each task then
explains its rows in vectorised NumPy with ``mapInPandas``, so the work is
spread over the partitions of the data and no row leaves its task.

For one leaf with weighted value ``v`` and distinct path features ``D``
(``d`` of them), let ``z[k]`` be the product of child-to-parent training
count ratios over the path's splits on feature ``k`` and ``o[k]`` be 1 when
the row satisfies all of those splits. The leaf adds, to each ``j`` in ``D``,

    v * (o[j] - z[j]) * sum over S subset of D - {j} of
        |S|! (d - |S| - 1)! / d! * prod(o[k], k in S) * prod(z[k], k in D - S - {j})

and ``sum(v * prod(z[k], k in D))`` to the base value (Lundberg, Erion and
Lee, Consistent Individualized Feature Attribution for Tree Ensembles).
A row goes left when its value is at most the split threshold.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    left: bool
    ratio: float


@dataclass(frozen=True)
class Leaf:
    value: float
    splits: tuple[Split, ...]


def nodes_from_saved_model(spark: SparkSession, model_path: str, stage_index: int, stage_uid: str) -> list[dict]:
    """Read the node table of the saved boosted-tree stage of a pipeline model.

    A saved pipeline keeps stage ``i`` under ``stages/<i>_<uid>``; its ``data``
    folder holds one row per tree node.
    """
    gbt = f"{model_path.rstrip('/')}/stages/{stage_index}_{stage_uid}"
    data = spark.read.parquet(f"{gbt}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    )
    return [r.asDict() for r in data.collect()]


def leaves_from_pipeline(spark: SparkSession, model, model_path: str) -> list["Leaf"]:
    """Root-to-leaf paths of the boosted-tree stage of a saved pipeline model."""
    index = len(model.stages) - 1
    gbt = model.stages[index]
    nodes = nodes_from_saved_model(spark, model_path, index, gbt.uid)
    return leaves_from_nodes(nodes, [float(w) for w in gbt.treeWeights])


def leaves_from_nodes(nodes: list[dict], weights: Sequence[float]) -> list[Leaf]:
    """Root-to-leaf paths of every tree, each leaf value scaled by its tree's weight."""
    by_tree: dict[int, dict[int, dict]] = {}
    for n in nodes:
        by_tree.setdefault(n["treeID"], {})[n["id"]] = n
    out: list[Leaf] = []
    for tree_id in sorted(by_tree):
        tree = by_tree[tree_id]
        w = weights[tree_id]
        root = min(tree)

        def walk(node_id: int, path: tuple[Split, ...]) -> None:
            node = tree[node_id]
            if node["leftChild"] < 0:
                out.append(Leaf(w * float(node["prediction"]), path))
                return
            thr = float(node["leftCategoriesOrThreshold"][0])
            parent = float(node["rawCount"]) or 1.0
            for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
                ratio = float(tree[child]["rawCount"]) / parent
                walk(child, path + (Split(int(node["featureIndex"]), thr, left, ratio),))

        walk(root, ())
    return out


def leaves_from_table(rows: Sequence[tuple]) -> list[Leaf]:
    """Leaves from a literal table of ``(tree, node, value, count, left, right, feature, threshold)``.

    Node ids are per tree; a leaf has ``left = -1``. All trees weigh 1.
    """
    nodes = [dict(treeID=t, id=i, prediction=v, rawCount=c, leftChild=l, rightChild=r, featureIndex=f,
                  leftCategoriesOrThreshold=[thr]) for t, i, v, c, l, r, f, thr in rows]
    n_trees = len({n["treeID"] for n in nodes})
    return leaves_from_nodes(nodes, [1.0] * n_trees)


def _leaf_plan(leaves: Sequence[Leaf]) -> list[tuple]:
    """Per leaf, as plain values: its value, its distinct features with their splits and
    count-ratio products, and the Shapley subset weights by subset size."""
    plan = []
    for leaf in leaves:
        feats = sorted({s.feature for s in leaf.splits})
        d = len(feats)
        groups = [(k, [(s.threshold, s.left) for s in leaf.splits if s.feature == k],
                   math.prod(s.ratio for s in leaf.splits if s.feature == k)) for k in feats]
        coef = [math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d) for size in range(d)]
        plan.append((leaf.value, groups, coef))
    return plan


def make_explainer(plan: list[tuple]):
    """A self-contained function ``x -> (phi, base)`` over a leaf plan.

    It is defined here, not at module level, so that it is shipped to Python
    workers by value together with the plan and needs only NumPy there.
    """

    def explain_matrix(x):
        n, m = x.shape
        phi = np.zeros((n, m))
        base = 0.0
        for value, groups, coef in plan:
            d = len(groups)
            if d == 0:
                base += value
                continue
            o = []
            z = []
            for k, splits, ratio in groups:
                ok = np.ones(n, dtype=bool)
                for thr, left in splits:
                    ok &= (x[:, k] <= thr) if left else (x[:, k] > thr)
                o.append(ok.astype(float))
                z.append(ratio)
            zprod = 1.0
            for r in z:
                zprod *= r
            base += value * zprod
            for j in range(d):
                others = [i for i in range(d) if i != j]
                total = np.zeros(n)
                for size in range(len(others) + 1):
                    for subset in itertools.combinations(others, size):
                        term = np.full(n, coef[size])
                        for i in others:
                            term = term * (o[i] if i in subset else z[i])
                        total += term
                phi[:, groups[j][0]] += value * (o[j] - z[j]) * total
        return phi, base

    return explain_matrix


def shap_matrix(x: np.ndarray, leaves: Sequence[Leaf]) -> tuple[np.ndarray, float]:
    """Attributions (rows by features) and the base value for a feature matrix."""
    return make_explainer(_leaf_plan(leaves))(x)


def shap_values(df: DataFrame, leaves: Sequence[Leaf], features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per row: ``keep`` columns, ``prediction``, ``base_value`` and ``shap`` (one value per feature).

    ``prediction`` is the ensemble's output recomputed from the same paths,
    so base plus attributions equals it exactly.
    """
    explain_matrix = make_explainer(_leaf_plan(leaves))
    feats = list(features)
    keep = [c for c in keep if c not in ("prediction", "base_value", "shap")]
    fields = list(df.select(*keep).schema.fields)
    schema = StructType(fields + [StructField("prediction", DoubleType()), StructField("base_value", DoubleType()),
                                  StructField("shap", ArrayType(DoubleType()))])

    def explain(batches):
        for batch in batches:
            x = batch[feats].to_numpy(dtype=float)
            phi, base = explain_matrix(x)
            out = batch[list(keep)].copy()
            out["prediction"] = base + phi.sum(axis=1)
            out["base_value"] = base
            out["shap"] = list(phi)
            yield out

    cols = [*keep, *[F.col(c).cast("double").alias(c) for c in feats if c not in keep]]
    return df.select(*cols).mapInPandas(explain, schema)


def explode_shap(shap: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per explained row and feature: ``feature`` and ``shap_value``."""
    names = F.array(*[F.lit(f) for f in features])
    return shap.select("*", F.posexplode("shap").alias("_i", "shap_value")).withColumn(
        "feature", F.element_at(names, F.col("_i") + 1)
    ).drop("_i", "shap")


def global_importance(shap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean absolute attribution per feature over all rows, ranked highest first (ties by name)."""
    long = explode_shap(shap, features)
    agg = long.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def category_importance(shap: DataFrame, features: Sequence[str], by: str = "naics_code",
                        description: str = "naics_description") -> DataFrame:
    """Mean absolute attribution per category and feature, ranked within each category."""
    long = explode_shap(shap, features)
    agg = long.groupBy(by, "feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"), F.min(description).alias(description)
    )
    w = Window.partitionBy(by).orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).select(
        by, description, "feature", "mean_abs_shap", "rank"
    )
