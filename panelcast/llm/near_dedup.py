"""Near-duplicate documents by MinHash buckets and exact confirmation.

A text's set holds its distinct runs of a few words. One permutation hashing
gives a signature in one pass: the set's hashes fall into bins and the least of
each counts; an empty bin borrows from another that a fixed random order names.
Signature bands of a few rows name buckets, and texts that share one are
candidates.

A bucket links its members to its most central one, not each to each. Members
that this leaves in different groups are linked again through other members, more
of them each time, until every pair of a bucket is in one group or was ruled out.
What two texts share is at most what both share with the central one, and what
they share beside it; that rules out most of these pairs before their sets are
read. Links are confirmed on the full sets. Texts of equal sets are handled as one
throughout, so a large group of copies costs no more than a single text.

A text of fewer words than a run has is one run. A text without words, or null,
has an empty set and is linked with nothing. Keys must be unique.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from panelcast.llm.components import components
from panelcast.llm.frames import map_texts, written
from panelcast.llm.textarrays import Texts, mixed, runs

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: With 32 bands of 4 rows, a pair at 80 percent is missed about once in twenty million.
BANDS, BAND_ROWS = 32, 4

#: How many times more members link a bucket's rest in each further round.
HUB_GROWTH = 256

_BINS = BANDS * BAND_ROWS
_EDGES = np.arange(_BINS, dtype=np.uint64) << np.uint64(64 - _BINS.bit_length() + 1)
_random = np.random.default_rng(7)
_LENDERS = np.stack([_random.permutation(_BINS) for _ in range(_BINS)])
_MIX = _random.integers(0, 2**64, (BANDS, BAND_ROWS), np.uint64) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted hashes of every text's distinct runs of ``size`` words, A to Z taken as lower case."""
    texts = replace(texts, data=_LOWER[texts.data])
    words = texts.word_hashes()
    hashes = runs(words, size)
    found = []
    for a, b in zip(texts.bounds.tolist(), texts.bounds[1:].tolist()):
        own = hashes[a : b - size + 1] if b - a >= size else runs(words[a:b], b - a)[:1] if b > a else hashes[:0]
        found.append(np.unique(own))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin; empty bins take that of the first filled bin in their own random order."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    least = shingles[np.minimum(at, len(shingles) - 1)]
    if filled.all():
        return least
    lender = _LENDERS[np.arange(_BINS), filled[_LENDERS].argmax(1)]
    return np.where(filled, least, mixed(least[lender]))


def _bands(shingles: np.ndarray) -> np.ndarray:
    return mixed((signature(shingles).reshape(BANDS, BAND_ROWS) * _MIX).sum(1, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document its number of runs, a digest of its set and the set's bucket in each band."""

    def sketch(texts: Texts, _: pa.RecordBatch) -> dict:
        sets = shingle_sets(texts, size)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "bands": pa.array([_bands(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
        }

    return map_texts(docs, text, [key], sketch, "n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    def collect(texts: Texts, _: pa.RecordBatch) -> dict:
        return {"shingles": [s.tobytes() for s in shingle_sets(texts, size)]}

    return map_texts(docs, text, [key], collect, "shingles binary").toDF("doc", "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")

    def compare(batches):
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "a_set", "b_set").mapInArrow(compare, pairs.select("a", "b").schema)


def _beside_hub(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``doc`` and ``first``: the size of doc's set, how much of it ``first`` has, and the rest of it."""
    own, other = sets.toDF("doc", "own"), sets.toDF("first", "other")

    def compare(batches):
        for batch in batches:
            n, common, beside = [], [], []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                left = np.setdiff1d(x, y, assume_unique=True)
                n.append(len(x))
                common.append(len(x) - len(left))
                beside.append(left.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(common, pa.int64()), pa.array(beside, pa.list_(pa.int64()))],
                ["doc", "first", "n", "common", "beside"])

    schema = pairs.select("doc", "first").schema.add("n", "long").add("common", "long").add("beside", ArrayType(LongType()))
    return pairs.join(own, "doc").join(other, "first").select("doc", "first", "own", "other").mapInArrow(compare, schema)


def _shared_buckets(members: DataFrame) -> DataFrame:
    """The rows ``bucket`` and ``doc`` of buckets with several members, one bucket for each set of members.

    ``weight`` adds up the sizes of a document's buckets. It is largest for the
    text that the others of a group were made from, which resembles most of them.
    """
    members = members.repartition("bucket")  # one exchange serves the counts and the join
    alike = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"))
    alike = alike.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("times"))
    rows = members.join(alike.select("bucket", (F.col("n") * F.col("times")).alias("size")), "bucket")
    return rows.join(rows.groupBy("doc").agg(F.sum("size").alias("weight")), "doc").select("bucket", "doc", "weight")


def _still_split(rest: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that lie in several groups, each with its group's ``root`` and the bucket's largest group."""
    grouped = rest.join(roots.toDF("doc", "root"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    sizes = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("m"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    return grouped.join(largest.select("bucket", F.col("m.root").alias("main"), F.col("m.n").alias("main_size")), "bucket")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: its number of distinct runs, the smallest key its links reach, and whether it is that one."""
    sketched = written(sketches(docs, key, text, size), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min(key).alias("doc"))
    classes = written(classes, "set-classes")
    single = sketched.join(classes.select(F.col("doc").alias(key)), key, "left_semi")
    members = single.select(F.col(key).alias("doc"), F.explode("bands").alias("bucket"))
    lengths = single.select(F.col(key).alias("doc"), F.col("n_shingles").alias("length"))
    buckets = written(_shared_buckets(members).join(lengths, "doc"), "buckets")

    # Written first, so that Spark knows its size and shuffles the texts only if there are too many candidates to broadcast.
    candidates = written(buckets.select(F.col("doc").alias(key)).distinct(), "candidates")
    sets = written(_full_sets(docs.select(key, text).join(candidates, key, "left_semi"), key, text, size), "shingle-sets")
    buckets = buckets.withColumns({"root": F.col("doc"), "main": F.col("doc"), "main_size": F.lit(1)})
    alike = F.least("length", "hub_length") * 100 >= F.greatest("length", "hub_length") * percent
    roots, hubs_each, measures, possible = None, 1, (), F.lit(True)
    while True:
        able = buckets.where((F.col("root") == F.col("main")) | (F.col("main_size") <= hubs_each))
        hubs = able.groupBy("bucket", F.pmod(F.xxhash64("doc"), F.lit(hubs_each)).alias("_part")).agg(
            F.max_by(F.struct("doc", "root", "length", *measures), F.struct("weight", "doc")).alias("h"))
        hubs = written(hubs.select("bucket", *[F.col(f"h.{c}").alias(f"hub_{c}") for c in ("doc", "root", "length", *measures)]), "hubs")
        pairs = buckets.join(hubs, "bucket").where((F.col("root") != F.col("hub_root")) & alike & possible).withColumnRenamed("hub_doc", "hub")
        pairs = pairs.select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).distinct()
        found = written(_confirmed(pairs, sets, percent), "near-links")
        if roots is None:
            roots = components(found)
        elif not found.isEmpty():
            roots = components(roots.toDF("a", "b").unionByName(found))
        # A hub was compared with all of its bucket that lay in other groups. The others matter where they lie in several.
        rest = buckets.drop("root", "main", "main_size").join(hubs.select("bucket", F.col("hub_doc").alias("doc")), ["bucket", "doc"], "left_anti")
        if not measures:
            rest = rest.join(hubs.select("bucket", F.col("hub_doc").alias("first")), "bucket")
        buckets = written(_still_split(rest, roots), "buckets")
        if buckets.isEmpty():
            break
        if not measures:
            beside = _beside_hub(buckets.select("doc", "first").distinct(), sets)
            buckets = written(buckets.join(beside, ["doc", "first"]).drop("first"), "buckets")
            measures = ("n", "common", "beside")
            shared = F.least("common", "hub_common") + F.size(F.array_intersect("beside", "hub_beside"))
            possible = shared * (100 + percent) >= (F.col("n") + F.col("hub_n")) * percent
        hubs_each *= HUB_GROWTH

    groups = classes.join(roots.toDF("doc", "root"), "doc", "left").select("digest", F.coalesce("root", "doc").alias("_root"))
    return sketched.join(groups, "digest", "left").select(
        key, "n_shingles", F.coalesce("_root", key).alias("component_id"),
        (F.coalesce("_root", key) == F.col(key)).alias("kept"))


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    kept = near_duplicate_groups(docs, key, text, size, percent).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(docs.columns)
