"""Exact deduplication that no large group of copies can hold up.

Copies are merged in three steps, each with the same rule: within the batches a
task reads, then within a digest and one of its salts, then within a digest. A
text copied into a third of all rows is down to one row per batch before the
first shuffle, and to one row per salt before the last. Every step compares the
full normalised texts, not only their digests.

Texts are equal when they are identical without white space. Of equal texts
the one with the most characters stays, then the one with the smallest key.
Null counts as empty text, and a null key as the largest. All rows count,
repeated ones too.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.textarrays import WHITESPACE

SALTS = 16
_ADDED = StructType().add("_digest", "binary").add("_chars", "long").add("_copies", "long")


def _normal(text: pa.Scalar) -> bytes:
    buffer = text.as_buffer() if text.is_valid else None
    return bytes(buffer).translate(None, WHITESPACE) if buffer is not None else b""


def _digesting(columns: list[str], text: str):
    """Add the digest and the number of characters of each row's text."""

    def run(batches):
        for batch in batches:
            bodies = batch.column(columns.index(text))
            digests = [hashlib.sha256(_normal(x)).digest() for x in bodies]
            chars = pc.fill_null(pc.utf8_length(bodies), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(digests, pa.binary()), chars, pa.array([1] * len(batch), pa.int64())],
                [*columns, *_ADDED.names])

    return run


def _merging(names: list[str], key: str, text: str):
    """Merge neighbouring rows of equal text into the one that stays, adding up their copies.

    A group that runs over several batches is carried from one to the next, so
    memory holds one batch and one more row.
    """

    def better(a: dict, b: dict) -> dict:
        order = lambda r: (-r["_chars"], r[key] is None, r[key] if r[key] is not None else 0)
        return a if order(a) <= order(b) else b

    def run(batches):
        held = None  # the last row so far, whose group may go on in the next batch
        for batch in batches:
            digests = batch.column(names.index("_digest")).to_pylist()
            ranks = batch.select(["_chars", key]).to_pylist()
            copies = batch.column(names.index("_copies")).to_pylist()
            bodies = batch.column(names.index(text))
            stay, counts = [], []
            place: dict[bytes, int] = {}
            for i, digest in enumerate(digests):
                if digest in place:
                    at = place[digest]
                    if _normal(bodies[i]) != _normal(bodies[stay[at]]):
                        raise ValueError("two different texts share one SHA-256 digest")
                    counts[at] += copies[i]
                    if better(ranks[stay[at]], ranks[i]) is ranks[i]:
                        stay[at] = i
                else:
                    place[digest] = len(stay)
                    stay.append(i)
                    counts.append(copies[i])
            if held and held.column(names.index("_digest"))[0].as_py() in place:
                digest = held.column(names.index("_digest"))[0].as_py()
                at = place[digest]
                if _normal(held.column(names.index(text))[0]) != _normal(bodies[stay[at]]):
                    raise ValueError("two different texts share one SHA-256 digest")
                counts[at] += held.column(names.index("_copies"))[0].as_py()
                mine = held.select(["_chars", key]).to_pylist()[0]
                if better(mine, ranks[stay[at]]) is mine:
                    batch = pa.Table.from_batches([batch, held]).combine_chunks().to_batches()[0]
                    stay[at] = len(batch) - 1
            elif held:
                yield held
            held = None
            if stay:
                out = batch.take(pa.array(stay, pa.int64()))
                out = out.set_column(names.index("_copies"), "_copies", pa.array(counts, pa.int64()))
                yield out.slice(0, len(out) - 1)
                held = out.slice(len(out) - 1)
        if held:
            yield held

    return run


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row that stays of each group of equal texts, with ``_digest`` and its number of ``_copies``."""
    docs = docs.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
    schema = StructType([*docs.schema.fields, *_ADDED.fields])
    digest, merge = _digesting(docs.columns, text), _merging(schema.names, key, text)
    rows = docs.mapInArrow(lambda batches: merge(digest(batches)), schema)
    for group in (("_digest", "_salt"), ("_digest",)):
        rows = rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(merge, schema)
    return rows


def keep_distinct(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    names = docs.columns
    plain = [f"c{i}" for i in range(len(names))]  # no column of the table can clash with those added here
    kept = distinct_texts(docs.toDF(*plain), plain[names.index(key)], plain[names.index(text)])
    return kept.select(plain).toDF(*names)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the key that its group keeps, the group's size and the digest of its text."""
    rows = docs.select(F.col(key), F.col(text).cast("string").alias(text))
    groups = distinct_texts(rows, key, text).select(
        "_digest", F.col(key).alias("keep_id"), F.col("_copies").alias("group_size"))

    def digests(batches):
        for batch in batches:
            found = [hashlib.sha256(_normal(x)).digest() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], [key, "_digest"])

    members = rows.mapInArrow(digests, rows.select(key).schema.add("_digest", "binary"))
    return members.join(groups, "_digest").select(
        F.col(key), "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))
