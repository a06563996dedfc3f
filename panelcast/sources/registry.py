"""Stored models: their versions, and which one is the champion.

Versions and moves of the champion alias are appended to two tables of the
lakehouse, so any later session reads the same state. A model is saved
before its version is listed; one that failed half way is never found.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import CHAMPION_ALIAS, MODEL_NAME
from panelcast.sources.tables import Lakehouse

VERSIONS, ALIASES = "model_versions", "model_aliases"
_VERSION_FIELDS = ("model string, version int, run_id string, mape double, path string, cutoff date, scale_by string, "
                   "registered_at timestamp")
_ALIAS_FIELDS = "model string, alias string, version int, reason string, moved_at timestamp"


@dataclass(frozen=True)
class ModelVersion:
    """One stored model. ``cutoff`` is the last month allowed in its training."""

    model: str
    version: int
    run_id: str
    mape: float | None
    path: str
    cutoff: dt.date | None
    scale_by: str | None = None

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.path)


class ModelRegistry:
    """The versions of one named model in a lakehouse."""

    def __init__(self, lake: Lakehouse, model: str = MODEL_NAME):
        self.lake, self.model = lake, model

    def _own(self, table: str, fields: str) -> DataFrame:
        if not self.lake.exists("ml", table):
            return self.lake.spark.createDataFrame([], fields)
        return self.lake.spark.read.schema(fields).parquet(self.lake.path("ml", table)).filter(F.col("model") == self.model)

    def versions(self) -> list[ModelVersion]:
        """All versions, oldest first."""
        rows = self._own(VERSIONS, _VERSION_FIELDS).drop("registered_at").orderBy("version").collect()
        return [ModelVersion(**r.asDict()) for r in rows]

    def register(self, fitted: PipelineModel, run_id: str, cutoff: dt.date | None, mape: float | None = None,
                 scale_by: str | None = None) -> ModelVersion:
        """Save a fitted model and list it as the next version."""
        path = self.lake.path("ml", f"models/{self.model}/{run_id}")
        fitted.write().overwrite().save(path)
        version = max((v.version for v in self.versions()), default=0) + 1
        row = (self.model, version, run_id, mape, path, cutoff, scale_by, dt.datetime.now(dt.timezone.utc))
        self.lake.append(self.lake.spark.createDataFrame([row], _VERSION_FIELDS), "ml", VERSIONS)
        return ModelVersion(*row[:-1])

    def promote(self, version: int, reason: str) -> None:
        """Make a version the champion; the newest move counts."""
        row = (self.model, CHAMPION_ALIAS, version, reason, dt.datetime.now(dt.timezone.utc))
        self.lake.append(self.lake.spark.createDataFrame([row], _ALIAS_FIELDS), "ml", ALIASES)

    def champion(self) -> ModelVersion | None:
        """The standing champion, or None before the first promotion."""
        moves = self._own(ALIASES, _ALIAS_FIELDS).filter(F.col("alias") == CHAMPION_ALIAS)
        newest = moves.agg(F.max(F.struct("moved_at", "version")).alias("m")).select("m.version").first()["version"]
        return next((v for v in self.versions() if v.version == newest), None)

    def challenge(self, challenger: int, errors: dict[int, float | None]) -> int:
        """Promote ``challenger`` only if its error is below the champion's; return the champion's version.

        ``errors`` holds the error of both versions on the same rows.
        """
        standing, mine = self.champion(), errors[challenger]
        theirs = errors.get(standing.version) if standing else None
        if standing and (mine is None or theirs is not None and mine >= theirs):
            return standing.version
        self.promote(challenger, f"error {mine} against {theirs}")
        return challenger
