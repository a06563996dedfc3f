"""Running array code over text columns, and keeping intermediate tables.

Every operator reads only the columns it names, so a table may carry any
others, and each returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.textarrays import Texts, sliced
from panelcast.session import fresh_dir

#: Parquet writers hold a row group in memory; whole texts are kept in small ones.
ROW_GROUP_BYTES = 16 << 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared folder and read it back, so later steps never recompute it.

    The copy outlives any executor. It stays in the shared folder, since the
    returned rows may be read long after the call; clear that folder between
    runs as for any checkpoint.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    compute: Callable[[Texts, pa.RecordBatch], dict[str, np.ndarray | pa.Array | list]],
    fields: str,
    use: Sequence[str] = (),
) -> DataFrame:
    """Add columns that ``compute`` derives from a text column to the columns ``keep``.

    ``compute`` gets slices of bounded size: the words of the texts, and the
    columns ``keep`` and ``use`` of the same rows. It returns the columns that
    ``fields``, a DDL string, declares.
    """
    taken = docs.select(*[F.col(f"`{c}`") for c in (*keep, *use)], F.col(f"`{text}`").cast("string").alias("_text"))
    added = StructType.fromDDL(fields)

    def run(batches):
        for batch in batches:
            rows = batch.select([*keep, *use])
            for part, texts in sliced(batch.column("_text")):
                own = rows.slice(part.start, part.stop - part.start)
                new = compute(texts, own)
                columns = [pa.array(new[f.name]) if not isinstance(new[f.name], pa.Array) else new[f.name] for f in added]
                yield pa.RecordBatch.from_arrays([*own.columns[: len(keep)], *columns], [*keep, *added.names])

    return taken.mapInArrow(run, StructType([*taken.schema.fields[: len(keep)], *added.fields]))


def filter_texts(docs: DataFrame, text: str, keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """Whole rows of ``docs``, every column unchanged, for which ``keep`` is true of their text.

    Only the texts go to Python, and only the answers come back.
    """

    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *[keep(texts) for _, texts in sliced(column)]]))

    return docs.where(kept(F.col(f"`{text}`").cast("string")))


def joined_by_group(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """Join rows to the one row of ``groups`` for their group, without sending a large group to one task.

    ``size`` names the column of ``groups`` that holds how many rows each group has.
    Groups with a hundredth of all rows or more, of which there are at most a
    hundred, are broadcast; the others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * 100 >= total).drop(size)
    small = groups.where(F.col(size) * 100 < total).drop(size)
    rest = rows.join(F.broadcast(large.select(on)), on, "left_anti")
    return rows.join(F.broadcast(large), on).unionByName(rest.join(small, on))
