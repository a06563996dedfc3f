"""Layered Parquet tables: snapshot, reload, append and keyed merge.

A :class:`Lakehouse` maps ``(layer, name)`` to a folder under one root,
mirroring the bronze, silver, gold, governance, ml and monitoring layers.
Tables are plain Parquet with explicit schemas; each write is one Spark job.

A snapshot is written to a folder of its own and becomes current only when it
is complete, by one row in the table's list of snapshots. A write that fails
changes nothing, and rows read from an older snapshot stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.session import table_exists

SNAPSHOT_FIELDS = "version int, folder string, written_at timestamp"
LAYERS = ("bronze", "silver", "gold", "governance", "ml", "monitoring")


class MergeRejected(ValueError):
    """A batch with null or repeated keys; nothing was written."""


class Lakehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _snapshots(self, layer: str, name: str) -> DataFrame | None:
        listed = f"{self.path(layer, name)}.snapshots"
        return self.spark.read.schema(SNAPSHOT_FIELDS).parquet(listed) if table_exists(self.spark, listed) else None

    def snapshot_versions(self, layer: str, name: str) -> list[int]:
        """The numbers of all complete snapshots of a table, oldest first."""
        listed = self._snapshots(layer, name)
        return sorted(r["version"] for r in listed.select("version").distinct().collect()) if listed is not None else []

    def location(self, layer: str, name: str, version: int | None = None) -> str:
        """The folder that holds a table's rows: its newest snapshot or the given one."""
        listed = self._snapshots(layer, name)
        if listed is None:
            return self.path(layer, name)
        if version is not None:
            listed = listed.filter(F.col("version") == version)
        newest = listed.agg(F.max(F.struct("version", "written_at", "folder")).alias("s")).select("s.folder").first()["folder"]
        if newest is None:
            raise ValueError(f"{layer}.{name} has no snapshot {version}")
        return f"{self.path(layer, name)}/{newest}"

    def exists(self, layer: str, name: str) -> bool:
        return self._snapshots(layer, name) is not None or table_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(layer, name, version))

    def write_snapshot(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace both the rows and the schema of a table, then scan it back.

        The rows may come from the table itself. Older snapshots keep their
        folders; remove those that no reader needs any more as for any data.
        """
        folder = f"snapshot-{uuid.uuid4().hex}"
        target = f"{self.path(layer, name)}/{folder}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        version = max(self.snapshot_versions(layer, name), default=0) + 1
        row = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"),
                                         F.current_timestamp().alias("written_at"))
        row.write.mode("append").parquet(f"{self.path(layer, name)}.snapshots")
        return self.spark.read.parquet(target)

    def reload(self, layer: str, name: str, *frames: DataFrame) -> DataFrame:
        """Empty the table and fill it with each source, in one overwrite.

        After any number of runs it holds exactly the union of the sources once.
        """
        union = reduce(lambda a, b: a.unionByName(b), frames)
        return self.write_snapshot(union, layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append all rows of a batch in one write."""
        df.write.mode("append").parquet(self.path(layer, name))

    def append_batch(self, df: DataFrame, layer: str, name: str, staging: str) -> DataFrame:
        """Append a batch whose rows carry generated ids or clock times, and return exactly those rows.

        The batch is first written to ``staging``, which fixes every generated
        value, then that written copy is appended in one write.
        """
        df.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        staged.write.mode("append").parquet(self.path(layer, name))
        return staged

    def upsert(self, new: DataFrame, layer: str, name: str, keys: Sequence[str], partition_col: str,
               staging: str) -> DataFrame:
        """Keyed merge: update every column of matched keys and insert the rest.

        The table is partitioned by ``partition_col`` (a key column, such as
        the month) and only the partitions the batch touches are rewritten.
        A batch with a null key part or two different rows for one key is
        rejected whole before anything is written; exact copies count once.
        The first accepted batch creates the table. The merged partitions are
        written to ``staging`` first, which cuts the lineage to the table
        being replaced, then swapped in with dynamic partition overwrite.
        """
        new = new.dropDuplicates()
        key_cols = [F.col(k) for k in keys]
        null_key = F.lit(False)
        for c in key_cols:
            null_key = null_key | c.isNull()
        check = new.agg(
            F.count_if(null_key).alias("null_keys"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*key_cols))).alias("repeated"),
        ).first()
        nulls, repeated = int(check["null_keys"]), int(check["repeated"])
        if nulls or repeated:
            raise MergeRejected(f"batch rejected: {nulls} rows with a null key, {repeated} repeated keys")
        target = self.path(layer, name)
        cols = new.columns
        if not table_exists(self.spark, target):
            new.write.mode("overwrite").partitionBy(partition_col).parquet(target)
            return self.read(layer, name)
        old = self.read(layer, name).select(*cols)
        touched = new.select(partition_col).distinct()
        old_touched = old.join(touched, partition_col, "left_semi")
        merged = old_touched.join(new.select(*keys), list(keys), "left_anti").unionByName(new)
        merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
        staged = self.spark.read.parquet(staging).select(*cols)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(target))
        return self.read(layer, name)


def init_layers(lake: Lakehouse, tables: Mapping[str, Mapping[str, str]], layers: Sequence[str] = LAYERS) -> DataFrame:
    """Create the absent tables of each layer, empty and typed, then list all tables of ``tables``.

    ``tables`` maps a layer to its table names and their columns as DDL text.
    Existing tables and their rows stay as they are. A layer without tables
    is listed by one row of nulls.
    """
    spark, listed = lake.spark, []
    for layer in layers:
        for name, fields in tables.get(layer, {}).items():
            if not lake.exists(layer, name):
                lake.write_snapshot(spark.createDataFrame([], fields), layer, name)
            table = lake.read(layer, name)
            listed.append((layer, name, [f"{column} {kind}" for column, kind in table.dtypes], table.count()))
        if not tables.get(layer):
            listed.append((layer, None, None, None))
    return spark.createDataFrame(listed, "layer string, table_name string, fields array<string>, rows bigint")
