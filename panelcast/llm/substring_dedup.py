"""Removal of word sequences that already stand earlier in the corpus.

Every run of 20 words is the beginning of a suffix of its document. In a tree
of all suffixes, those that begin alike meet in an inner node at least 20 words
deep. One such tree would hold the whole corpus, so the suffixes are split
into small trees: by the least hash among the six-word runs in a suffix's first
20 words, which suffixes that begin alike share. Neighbouring suffixes mostly
share it too and travel as one row. Within a tree, suffixes come in document
order, and all but the first below a deep node are repeats. Only that depth of
a tree matters, so it is kept as one hash of 20 words for each suffix.

A passage in very many documents is thinned out before the shuffle: a task
sends on only its first occurrences.

Earlier means a smaller key, or the same document and an earlier place. Repeats
are judged on the texts as they came. Null counts as empty text. Keys must be
unique whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import map_texts
from panelcast.llm.textarrays import Texts, covered, mixed, repeated, runs, sliced

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Repeats within a slice of texts from which a task remembers a window for its later slices.
FREQUENT = 8
#: Windows that a task remembers; more are sent on, which costs time but changes nothing.
MAX_REMEMBERED = 200_000

_HASH_BYTES = 6  # of a window's hash, beside the 8 of the group it is compared in
_ROW_WINDOWS = 60


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == size else np.minimum(values[: len(values) - size + span], values[size - span :])


class _Remembered:
    """The first place so far of windows that a task sees again and again."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)

    def repeats(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Mark windows that were sent on before from an earlier place."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        first = self.places[at]
        later = (places[:, 0] > first[:, 0]) | ((places[:, 0] == first[:, 0]) & (places[:, 1] > first[:, 1]))
        return later & (self.hashes[at] == hashes)

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        new = ~np.isin(hashes, self.hashes)
        if new.any() and len(self.hashes) + new.sum() <= MAX_REMEMBERED:
            every, places = np.concatenate([self.hashes, hashes[new]]), np.concatenate([self.places, places[new]])
            order = np.argsort(every)
            self.hashes, self.places = every[order], places[order]


def _suffix_rows(texts: Texts, keys: np.ndarray, size: int, known: _Remembered) -> pa.RecordBatch | None:
    words = texts.word_hashes()
    hashes, first = texts.windows(words, size)
    if not len(hashes):
        return None
    least = _least_of(runs(words, ANCHOR_WORDS), size - ANCHOR_WORDS + 1)[first]
    owner = texts.text_of_word()[first]
    places = np.stack([keys[owner], first - texts.bounds[owner]], 1)

    order = np.lexsort((places[:, 1], places[:, 0], hashes)) if (np.diff(keys) < 0).any() else np.argsort(hashes, kind="stable")
    same = np.append(False, hashes[order][1:] == hashes[order][:-1])
    heads = np.flatnonzero(~same)
    often = order[heads[np.diff(heads, append=len(order)) >= FREQUENT]]
    done = known.repeats(hashes, places)
    done[order[same]] = True
    known.add(hashes[often], places[often])

    opens = np.ones(len(hashes), bool)
    opens[1:] = (least[1:] != least[:-1]) | (np.diff(first) != 1) | (np.diff(owner) != 0)
    start = np.flatnonzero(opens)
    since = np.arange(len(hashes)) - np.repeat(start, np.diff(start, append=len(hashes)))
    start = np.flatnonzero(since % _ROW_WINDOWS == 0)
    lengths = np.diff(start, append=len(hashes))
    bit = np.arange(len(hashes)) - np.repeat(start, lengths)
    marks = np.bitwise_or.reduceat(done.astype(np.int64) << bit, start)
    finished = marks == (1 << lengths) - 1

    tree = least[start].copy()
    tree[finished] = mixed(mixed(places[start[finished], 0].astype(np.uint64)) + places[start[finished], 1].astype(np.uint64))
    sent = np.repeat(~finished, lengths)
    raw = hashes[sent].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
    offsets = np.append(0, np.cumsum(np.where(finished, 0, lengths * _HASH_BYTES))).astype(np.int32)
    payload = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(raw.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(tree.view(np.int64)), pa.array(places[start, 0]), pa.array(places[start, 1].astype(np.int32)),
         pa.array(marks), payload], ["tree", "doc", "start", "marks", "suffixes"])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in a column of packed rows, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(-1, _HASH_BYTES)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, :_HASH_BYTES] = raw
    return full.view("<u8").ravel(), np.diff(offsets) // _HASH_BYTES


def _repeats_in_trees(batches):
    """Mark in each row the suffixes that begin like an earlier one of their tree.

    Rows come sorted by tree and place. Of a tree that goes on in the next
    batch, only the distinct beginnings are held.
    """
    held_tree, held = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        tree = batch.column(0).to_numpy().view(np.uint64)
        hashes, lengths = _unpacked(batch.column(4))
        owner = np.repeat(tree, lengths)
        if held_tree == tree[0]:
            hashes, owner = np.concatenate([held, hashes]), np.concatenate([np.full(len(held), held_tree), owner])
            ahead = len(held)
        else:
            ahead = 0
        _, later = repeated(hashes, owner)
        last = owner == tree[-1]
        held_tree, held = tree[-1], hashes[last & ~later]
        begin = np.cumsum(lengths) - lengths
        marks = batch.column(3).to_numpy().copy()
        full = np.flatnonzero(lengths)
        if len(full):
            bit = np.arange(lengths.sum()) - np.repeat(begin, lengths)
            marks[full] |= np.bitwise_or.reduceat(later[ahead:].astype(np.int64) << bit, begin[full])
        found = np.flatnonzero(marks)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).take(pa.array(found)), batch.column(2).take(pa.array(found)), pa.array(marks[found])],
            ["doc", "start", "marks"])


def repeated_windows(docs: DataFrame, key: str, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Windows that also start earlier: ``doc``, ``start`` in words, and ``marks``, whose bit i stands for start + i."""
    taken = docs.select(F.col(key).cast("long"), F.col(text).cast("string"))

    def split(batches):
        known = _Remembered()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part, texts in sliced(batch.column(1)):
                rows = _suffix_rows(texts, keys[part], size, known)
                if rows:
                    yield rows

    rows = taken.mapInArrow(split, "tree long, doc long, start int, marks long, suffixes binary")
    rows = rows.repartition("tree").sortWithinPartitions("tree", "doc", "start")
    return rows.mapInArrow(_repeats_in_trees, "doc long, start int, marks long")


def _with_repeats(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    found = repeated_windows(docs, key, text, size).groupBy("doc").agg(F.collect_list(F.struct("start", "marks")).alias("_found"))
    found = found.select(F.col("doc").alias("_doc"), F.col("_found.start").alias("_starts"), F.col("_found.marks").alias("_marks"))
    return docs.join(found, F.col(key) == F.col("_doc"), "left").drop("_doc")


def _removed(texts: Texts, starts: pa.Array, marks: pa.Array, size: int) -> np.ndarray:
    """Mark the words that repeated windows cover."""
    counts = np.array([len(s) if s.is_valid else 0 for s in starts], np.int64)
    first = starts.flatten().to_numpy() + np.repeat(texts.bounds[:-1], counts)
    bits = np.unpackbits(marks.flatten().to_numpy().astype("<i8").view(np.uint8), bitorder="little").reshape(-1, 64)
    row, bit = np.nonzero(bits)
    return covered(len(texts.starts), first[row] + bit, size)


def repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per document its words, how many are removed, and a SHA-256 digest of the rest joined by one space."""

    def count(texts: Texts, rows: pa.RecordBatch) -> dict:
        gone = _removed(texts, rows.column("_starts"), rows.column("_marks"), size)
        removed = np.add.reduceat(np.append(gone, False), texts.bounds[:-1], dtype=np.int64) * (texts.n_words > 0)
        raw, digests = texts.data.tobytes(), []
        for i, n in enumerate(removed.tolist()):
            words = raw[texts.offsets[i] : texts.offsets[i + 1]].split()
            if n:
                words = [w for w, g in zip(words, gone[texts.bounds[i] : texts.bounds[i + 1]].tolist()) if not g]
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return {"n_words": texts.n_words.astype(np.int64), "n_removed": removed, "kept_sha256": digests}

    rows = _with_repeats(docs.select(key, text), key, text, size)
    return map_texts(rows, text, [key], count, "n_words long, n_removed long, kept_sha256 string", ["_starts", "_marks"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS,
                    chars: str = "n_chars") -> DataFrame:
    """The documents without repeated words; one that loses all its words goes.

    Words that stay keep the white space after them. A column ``chars``, if
    there is one, gets the new length.
    """

    def cut(texts: Texts, rows: pa.RecordBatch) -> dict:
        gone = _removed(texts, rows.column("_starts"), rows.column("_marks"), size)
        left = np.diff(np.append(0, np.cumsum(~gone))[texts.bounds])
        ends = np.append(texts.starts[1:], len(texts.data))
        owner = texts.text_of_word()
        ends = np.minimum(ends, texts.offsets[1:][owner])
        steps = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(steps, texts.starts[gone], 1)
        np.add.at(steps, ends[gone], -1)
        stays = np.cumsum(steps[:-1]) == 0
        offsets = np.append(0, np.cumsum(stays))[texts.offsets]
        body = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                    pa.py_buffer(texts.data[stays].tobytes())])
        return {"_left": body.cast(pa.string()), "_lost": (left == 0) & (texts.n_words > 0)}

    names = docs.columns
    plain = [f"c{i}" for i in range(len(names))]
    own_key, own_text = plain[names.index(key)], plain[names.index(text)]
    rest = [c for c in plain if c != own_text]
    rows = _with_repeats(docs.toDF(*plain), own_key, own_text, size)
    cut_rows = map_texts(rows, own_text, rest, cut, "_left string, _lost boolean", ["_starts", "_marks"]).where("not _lost")
    out = cut_rows.select(*[F.col("_left").alias(c) if c == own_text else F.col(c) for c in plain]).toDF(*names)
    return out.withColumn(chars, F.length(text).cast(docs.schema[chars].dataType)) if chars in names else out
