"""Scoring documents by how much more they read like good text than like the corpus.

Two bigram language models share one vocabulary: the target model counts the
documents marked as good, the background model counts all. A document's score
is the mean over its words of the target's loss less the background's, in nats;
the lower, the closer to the target.

Every distinct word and word pair of the corpus has counts of its own, under a
64-bit hash whose last bit tells words from pairs. No task holds them all: the
documents are dealt into blocks of bounded size, the hashes into as many ranges.
Each block sends its distinct hashes with its own counts to their ranges, and
gets back the counts of the corpus for just those hashes. Background counts are
scaled to the target's size, so that smoothing weighs the same in both.

Null text counts as empty; a text without words has null scores. Repeated rows
count and are scored each by itself. Without target documents the two models
are equal to their smoothing and the background, and scores mean little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.textarrays import runs, sliced, sums_by_text

#: Bytes of text in a block, about.
BLOCK_BYTES = 16 << 20
#: Weight of the pair model against the single-word model it falls back on.
PAIR_WEIGHT = 0.6
#: Added to every word's count.
SMOOTHING = 0.5

_CODEC = pa.Codec("zstd", compression_level=1)
_IS_PAIR = np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their like bytes side by side."""
    return _CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), asbytes=True)


def _unpacked(data: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    raw = np.frombuffer(_CODEC.decompress(data, decompressed_size=8 * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, size).T).reshape(-1).view(kind)


@dataclass
class Block:
    """The words of a block of documents, and the distinct words and pairs among them."""

    bounds: np.ndarray  # document i has the words bounds[i] to bounds[i + 1]
    follows: np.ndarray  # whether a word has one before it in its document
    grams: np.ndarray  # sorted distinct hashes
    word: np.ndarray  # each word's place in grams
    pair: np.ndarray  # the place of the pair each word ends, for the words that follow another

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Block:
        counts, words = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
        for chunk in column.chunks:
            for _, texts in sliced(chunk):
                counts.append(texts.n_words)
                words.append(texts.word_hashes())
        bounds, words = np.cumsum(np.concatenate(counts)), np.concatenate(words)
        follows = np.ones(len(words), bool)
        follows[bounds[:-1][np.diff(bounds) > 0]] = False
        pairs = runs(words, 2)[follows[1:]]
        grams, place = np.unique(np.concatenate([words & ~_IS_PAIR, pairs | _IS_PAIR]), return_inverse=True)
        return cls(bounds, follows, grams, place[: len(words)], place[len(words) :])

    def counts(self, taken: np.ndarray) -> np.ndarray:
        """How often each of ``grams`` occurs in the documents marked in ``taken``."""
        own = np.repeat(taken, np.diff(self.bounds))
        return np.bincount(np.concatenate([self.word[own], self.pair[own[self.follows]]]), minlength=len(self.grams))

    def loss(self, counts: np.ndarray, total: float, vocabulary: int) -> np.ndarray:
        """The negative log probability of each word after the one before it, by the corpus counts of ``grams``."""
        single = counts[self.word]
        alone = (single + SMOOTHING) / (total + SMOOTHING * vocabulary)
        before = np.append(0, single[:-1])[: len(single)]
        weight = np.where(self.follows & (before > 0), PAIR_WEIGHT, 0)
        together = np.zeros(len(single))
        together[self.follows] = counts[self.pair]
        return -np.log(weight * np.minimum(together / np.maximum(before, 1e-9), 1) + (1 - weight) * alone)


def _sum_range(rows: pa.Table) -> pa.Table:
    """Replace every block's own counts in one range of hashes by those of all blocks; add the range's totals."""
    sizes = rows.column("size").to_pylist()
    grams, place = np.unique(np.concatenate([
        np.cumsum(_unpacked(g, n, np.uint64), dtype=np.uint64) for g, n in zip(rows.column("grams").to_pylist(), sizes)]), return_inverse=True)
    is_word, ends = (grams & _IS_PAIR) == 0, np.cumsum(sizes)
    out = {"block": rows.column("block"), "range": rows.column("range"), "size": rows.column("size"),
           "vocabulary": np.full(len(sizes), is_word.sum())}
    for name in ("every", "good"):
        sums = np.zeros(len(grams), np.int64)
        np.add.at(sums, place, np.concatenate([_unpacked(c, n) for c, n in zip(rows.column(name).to_pylist(), sizes)]))
        out[name] = pa.array([_packed(sums[place[end - n : end]]) for end, n in zip(ends, sizes)], pa.binary())
        out[f"{name}_words"] = np.full(len(sizes), sums[is_word].sum())
    return pa.table(out)


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its words, its mean loss under each model and their difference.

    The column ``key`` of ``target`` lists the documents that the target model
    counts. The documents are read three times, so they must stay the same.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES) or 1
    starts = np.array([(i << 64) // n for i in range(n)], np.uint64)
    kind = docs.schema[key].dataType
    taken = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # Documents without a key are dealt by their text, so that they don't all meet in one block.
    dealt = taken.select(F.pmod(F.xxhash64(F.coalesce(F.col("key").cast("string"), "text")), F.lit(n)).alias("block"), "key", "text")
    wanted = target.select(F.col(key).cast(kind).alias("key")).where("key IS NOT NULL").distinct()
    wanted = wanted.select(F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(n)).alias("block"), "key")

    def count(rows: pa.Table, good: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({f: [] for f in counted.names})
        block = Block.of(rows.column("text"))
        marks = pc.is_in(rows.column("key"), value_set=good.column("key").combine_chunks()).to_numpy()
        every, own = block.counts(np.ones(len(rows), bool)), block.counts(marks)
        edges = np.append(np.searchsorted(block.grams, starts), len(block.grams))
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({
            "block": pa.array([rows.column("block")[0].as_py()] * n, pa.int64()), "range": np.arange(n), "size": np.diff(edges),
            "grams": pa.array([_packed(np.diff(block.grams[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "every": pa.array([_packed(every[p]) for p in parts], pa.binary()),
            "good": pa.array([_packed(own[p]) for p in parts], pa.binary())})

    def score(rows: pa.Table, sums: pa.Table) -> pa.Table:
        block, sums = Block.of(rows.column("text")), sums.sort_by("range")
        sizes, n_words = sums.column("size").to_pylist(), np.diff(block.bounds)
        if sum(sizes) != len(block.grams):
            raise ValueError("the documents changed while they were scored")
        every, good = (np.concatenate([_unpacked(c, s) for c, s in zip(sums.column(name).to_pylist(), sizes)])
                       for name in ("every", "good"))
        vocabulary, total, near_total = (pc.sum(sums.column(c)).as_py() for c in ("vocabulary", "every_words", "good_words"))
        scale = near_total / total if near_total else 1.0
        near, far = (sums_by_text(block.loss(counts, words, vocabulary), block.bounds) / np.maximum(1, n_words)
                     for counts, words in ((good, near_total), (every * scale, total * scale)))
        empty = n_words == 0
        return pa.table({"key": rows.column("key"), "n_words": n_words, "target_loss": pa.array(near, mask=empty),
                         "background_loss": pa.array(far, mask=empty), "score": pa.array(near - far, mask=empty)})

    counted = StructType.fromDDL("block long, range long, size long, grams binary, every binary, good binary")
    summed = "block long, range long, size long, vocabulary long, every binary, every_words long, good binary, good_words long"
    scored = StructType.fromDDL("n_words long, target_loss double, background_loss double, score double")
    own = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(count, counted)
    sums = own.groupBy("range").applyInArrow(_sum_range, summed)
    found = dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        score, StructType([*taken.select("key").schema.fields, *scored.fields]))
    return found.withColumnRenamed("key", key)
