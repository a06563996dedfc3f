"""Phrases that stand together more often than their parts, mined from counts in sorted order.

Every word of a text starts one window of up to four words. Sorted by their words,
from the first to the last, windows with a common beginning lie together. So one pass
over the sorted stream counts every phrase of one to four words: each is the beginning
of the windows that start where it occurs. Only counts that reach a least number go on,
as no part of a frequent phrase is rarer than the phrase.

Those counts are then merge-joined in the order of their first words for the left part
of a cut phrase, and in the order of their last words for the right part. Extensions are
counts of phrases one word longer. A longer phrase needs no look: every phrase
between is at least as frequent.

Texts are split into pieces at punctuation and line ends, pieces into words at spaces
and tabs; A to Z count as lower case. Null text has no words. A null language counts as
``und``. Repeated documents count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import written
from panelcast.llm.textarrays import Texts, sliced

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if one that contains it has this share of its occurrences.
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
# Words are joined by the least byte, so that a phrase sorts right before those that continue it.
# A zero byte in a word becomes a tab, which no word holds.
_JOINT = 0
_CODED = np.arange(256, dtype=np.uint8)
_CODED[65:91] += 32
_CODED[_JOINT] = 9
_SHOWN = np.arange(256, dtype=np.uint8)
_SHOWN[[_JOINT, 9]] = 32, 0
#: Windows counted together before they are sorted.
_WINDOWS = 1 << 20


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` from ``starts`` to ``ends``, which may overlap, as strings."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[place]))


def _windows(texts: Texts, size: int) -> tuple[np.ndarray, pa.Array]:
    """For every word the number of its text and the window of up to ``size`` words that it starts."""
    data = np.insert(texts.data, texts.offsets[1:], ord("\n"))
    inside = _KIND[data] == _WORD
    change = np.diff(inside, prepend=False)
    starts, ends = np.flatnonzero(change & inside), np.flatnonzero(change & ~inside)
    piece = np.cumsum(_KIND[data] == _BREAK)[starts]
    owner = np.searchsorted(texts.offsets[1:] + np.arange(1, len(texts) + 1), starts, side="right")
    joined = np.where(inside, _CODED[data], _JOINT)[inside | change]
    last = np.minimum(np.arange(len(starts)) + size, np.searchsorted(piece, piece, side="right")) - 1
    stops = np.cumsum(ends - starts + 1) - 1
    return owner, _strings(joined.astype(np.uint8), stops - (ends - starts), stops[last])


def windows(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = LONGEST) -> DataFrame:
    """Windows of every language with how often they occur; a window may stand in several rows."""

    def counted(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(parts).group_by(["lang", "window"]).aggregate([([], "count_all")])
        yield from table.rename_columns(["lang", "window", "n"]).to_batches(1 << 14)

    def run(batches):
        parts, rows = [], 0
        for batch in batches:
            for part, texts in sliced(batch.column(1)):
                owner, found = _windows(texts, size)
                own = batch.column(0).slice(part.start, part.stop - part.start)
                parts.append(pa.table({"lang": own.take(pa.array(owner)), "window": found}))
                rows += len(found)
                if rows >= _WINDOWS:
                    yield from counted(parts)
                    parts, rows = [], 0
        if parts:
            yield from counted(parts)

    taken = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN_LANGUAGE)), F.col(f"`{text}`").cast("string"))
    return taken.mapInArrow(run, "lang string, window string, n long")


def _beginnings(window: pa.Array, n: np.ndarray, size: int, least: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Count the phrases that sorted windows begin with: number of words, phrases and counts.

    A phrase whose windows all lie inside the batch goes on if it is frequent. The
    first and last phrase of a batch always do, as neighbouring batches may add to them.
    """
    window = window.cast(pa.large_string())
    offsets = np.frombuffer(window.buffers()[1], np.int64)[window.offset : window.offset + len(window) + 1]
    data = np.frombuffer(window.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    # How many bytes each window has in common with the one before.
    shorter = np.minimum(lengths[1:], lengths[:-1])
    first = np.cumsum(shorter) - shorter
    place = np.arange(shorter.sum()) + np.repeat(offsets[1:-1] - first, shorter)
    differ = np.append(np.flatnonzero(data[place] != data[place - np.repeat(lengths[:-1], shorter)]), len(place))
    common = np.minimum(differ[np.searchsorted(differ, first)] - first, shorter)

    joints = np.append(np.flatnonzero(data == _JOINT), len(data))
    before = np.searchsorted(joints, offsets[:-1])
    words = np.searchsorted(joints, offsets[1:]) - before + 1
    for k in range(size + 1):
        rows = np.flatnonzero(words >= k)
        end = np.where(words == k, offsets[1:], joints[np.minimum(before + k - 1, len(joints) - 1)]) if k else offsets[:-1]
        length = end - offsets[:-1]
        goes_on = np.append(False, (length[1:] == length[:-1]) & (common >= length[1:]) & (words[:-1] >= k))
        heads = np.flatnonzero(~goes_on[rows])
        if len(heads):
            sums = np.add.reduceat(n[rows], heads)
            chosen = sums >= least
            chosen[[0, -1]] = True
            at = rows[heads[chosen]]
            yield k, _strings(_SHOWN[data], offsets[at], end[at]), sums[chosen]


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Per language the phrases of up to ``size`` words that occur at least ``least`` times.

    ``words`` is a phrase's number of words. The phrase without words counts all words of its language.
    """

    def count(batches):
        for batch in batches:
            for name in batch.column(0).unique():
                own = batch.filter(pc.equal(batch.column(0), name))
                for words, phrase, n in _beginnings(own.column(1), own.column(2).to_numpy(), size, least):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(n)), phrase, pa.array(np.full(len(n), words)), pa.array(n)], ["lang", "phrase", "words", "n"])

    # Windows are dealt by language first, so few partitions hold several. Sorting by the window alone is faster and enough.
    ordered = windows(docs, text, lang, size).repartitionByRange("lang", "window").sortWithinPartitions("window")
    parts = ordered.mapInArrow(count, "lang string, phrase string, words long, n long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _first_words(phrase: str, n: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n.cast("int"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _best_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of every language, chosen in many parts of it before they are ranked together."""
    order = "order by score desc, a desc, phrase"
    parts = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    chosen = parts.withColumn("rank", F.expr(f"row_number() over (partition by lang, part {order})")).where(F.col("rank") <= top)
    return chosen.withColumn("rank", F.expr(f"cast(row_number() over (partition by lang {order}) as long)")).where(F.col("rank") <= top).drop("part")


def collocations(docs: DataFrame, top: int, text: str = "text", lang: str = "lang", size: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of every language whose words stand together most firmly.

    A phrase of ``a`` occurrences is cut where its parts, of ``l`` and ``r``
    occurrences, hold together least; its score is their Dice coefficient there, in
    millionths. Equal scores are ordered by occurrences, then by bytes. A phrase that mostly occurs inside a
    longer frequent one is left out. ``n`` counts all words of the language.
    """
    counts = written(phrase_counts(docs, text, lang, size, least), "phrase-counts")
    phrases = counts.where("words >= 2")
    prefixes = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    suffixes = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))))
    cuts = cuts.withColumns({"left": _first_words("phrase", F.col("cut")), "right": _first_words("phrase", F.col("cut") - F.col("words"))})
    score = F.expr(f"cast(n as decimal(20,0)) * {SCORE_SCALE} div (cast(l as decimal(20,0)) + r)")
    scored = (cuts.join(prefixes, ["lang", "left"]).join(suffixes, ["lang", "right"])
              .groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")))

    longer = phrases.where("words > 2").select("lang", "n", F.explode(F.array(
        _first_words("phrase", F.col("words") - 1), _first_words("phrase", 1 - F.col("words")))).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("n").alias("extended")).hint("merge")
    alone = F.col("extended").isNull() | (_exact("extended") * 100 < _exact("a") * CONTAINED_PERCENT)
    kept = scored.join(extended, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "least.*")

    totals = counts.where("words = 0").select("lang", F.col("n"))
    return _best_of_each(kept, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
