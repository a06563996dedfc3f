"""Quality rules: fixed base rules, then a calibrated n-gram classifier against a fixed threshold.

The classifier is a logistic regression over hashed word n-grams (one and two
words) and character n-grams (four bytes of UTF-8). Each kind is averaged over
a text, so length alone decides nothing. It is fitted on labelled rows, its
scores are turned into probabilities on rows held back from the fit, and texts
are scored in Arrow batches.

Null text counts as empty and fails the base rules. Repeated rows are judged
alike, each by itself. Without labelled rows of both kinds there is no
classifier, and a text that passes the base rules is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import filter_texts, map_texts
from panelcast.llm.textarrays import Texts, covered, repeated, runs, sums_by_text

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_PROBABILITY = 0.5
HASH_BITS = 17
#: At most this many labelled rows are used to fit the classifier; they are chosen by a hash of their key.
MAX_LABELLED_ROWS = 2000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_LETTER = np.ones(256, bool)  # bytes that begin a character of a word
_LETTER[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False


def text_counts(texts: Texts, words: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, repeated lines and words in repeated windows."""
    return {
        "n_words": texts.n_words.astype(np.int64),
        "word_chars": sums_by_text(_LETTER[texts.data], texts.offsets),
        "n_symbols": sums_by_text(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(texts, words),
    }


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    owner = np.searchsorted(texts.offsets[1:], breaks, side="right")
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    owner_of = np.concatenate([np.arange(len(texts)), owner])
    order = np.lexsort((starts, owner_of))
    starts, owner_of = starts[order], owner_of[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = np.append(owner_of[1:] != owner_of[:-1], True)[: len(starts)]
    ends[last] = texts.offsets[1:][owner_of[last]]
    full = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, owner_of = starts[full], ends[full], owner_of[full]
    _, later = repeated(texts.hashes(starts, ends), owner_of)
    return np.bincount(owner_of[later], minlength=len(texts)).astype(np.int64)


def _repeated_words(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Words that lie in a window found twice or more in their text."""
    hashes, first = texts.windows(words, REPEAT_WINDOW)
    often, _ = repeated(hashes, texts.text_of_word()[first])
    return sums_by_text(covered(len(words), first[often], REPEAT_WINDOW), texts.bounds)


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def hashed_ngrams(texts: Texts, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of the word and the character n-grams, each with the bounds of every text."""
    shift = np.uint64(64 - HASH_BITS)
    pairs = np.zeros(len(words), np.uint64)
    pairs[: max(0, len(words) - 1)] = runs(words, 2)
    ends = texts.bounds[1:][texts.n_words > 0] - 1
    pairs[ends] = words[ends]  # the last word of a text has no follower
    both = np.empty(2 * len(words), np.uint64)
    both[0::2], both[1::2] = words, pairs
    padded = np.zeros(len(texts.data) + 3, np.uint32)
    padded[: len(texts.data)] = texts.data
    n = len(texts.data)
    grams = padded[:n] | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3 : n + 3] << 24
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
    return [((both >> shift).astype(np.int64), 2 * texts.bounds), (grams.astype(np.int64) + (1 << HASH_BITS), texts.offsets)]


@dataclass
class QualityModel:
    """Weights of the two kinds of n-grams, and the line from score to log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, texts: Texts, words: np.ndarray) -> np.ndarray:
        score = np.zeros(len(texts))
        for index, bounds in hashed_ngrams(texts, words):
            score += sums_by_text(self.weights[index], bounds) / np.maximum(1, np.diff(bounds))
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -500, 500)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = MAX_LABELLED_ROWS,
) -> QualityModel | None:
    """Fit on at most ``max_rows`` labelled texts; None without both labels.

    A key with several labels counts by its lowest.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    )
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_body")).join(F.broadcast(chosen), "_key")

    def features(texts: Texts, own: pa.RecordBatch) -> dict:
        found = {"index": [], "share": []}
        grams = hashed_ngrams(texts, texts.word_hashes())
        for i in range(len(texts)):
            index, share = [], []
            for numbers, bounds in grams:
                one, count = np.unique(numbers[bounds[i] : bounds[i + 1]], return_counts=True)
                index.append(one)
                share.append(count / max(1, count.sum()))
            found["index"].append(np.concatenate(index).astype(np.int32).tobytes())
            found["share"].append(np.concatenate(share).astype(np.float32).tobytes())
        return found

    table = map_texts(rows, "_body", ["_key", "_label"], features, "index binary, share binary").toArrow()
    table = table.sort_by([("_key", "ascending"), ("index", "ascending")])
    y = table.column("_label").to_numpy().astype(np.float64)
    if not 0 < y.sum() < len(y):
        return None
    index = [np.frombuffer(x, np.int32) for x in table.column("index").to_pylist()]
    share = [np.frombuffer(x, np.float32) for x in table.column("share").to_pylist()]
    held = np.arange(len(y)) % 4 == 3
    weights = _logistic(index, share, y, ~held)
    score = np.array([weights[i] @ s for i, s in zip(index, share)])
    use = held if 0 < y[held].sum() < held.sum() else ~held
    slope, shift = _calibrated(score[use], y[use])
    return QualityModel(weights.astype(np.float32), slope, shift)


def _logistic(index, share, y, use, steps: int = 80, rate: float = 0.5, penalty: float = 1e-6) -> np.ndarray:
    """Full-batch logistic regression with per-weight step sizes (Adam)."""
    picked = np.flatnonzero(use)
    columns = np.concatenate([index[i] for i in picked])
    values = np.concatenate([share[i] for i in picked])
    row = np.repeat(np.arange(len(picked)), [len(index[i]) for i in picked])
    target = y[picked]
    balance = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
    size = 2 << HASH_BITS
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=w[columns] * values, minlength=len(picked))
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - target) * balance
        slope = np.bincount(columns, weights=values * error[row], minlength=size) + penalty * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w


def _calibrated(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt scaling: the slope and shift that make scores log odds, with softened targets."""
    good, bad = y.sum(), (1 - y).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = np.std(score) or 1.0
    x = np.stack([score / scale, np.ones(len(y))], 1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * line), -2, 2)
    return float(line[0] / scale), float(line[1])


def judge_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text",
                  threshold: float = KEEP_PROBABILITY) -> DataFrame:
    """One row per document with its counts, ``base_failed``, the ``quality`` probability and ``kept``.

    ``quality`` is null without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Texts, _: pa.RecordBatch) -> dict:
        words, found = texts.word_hashes(), shared.value
        counts = text_counts(texts, words)
        failed = fails_base(counts)
        chance = found.probability(texts, words) if found else None
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (chance >= threshold) if found else ~failed,
            "quality": chance if found else pa.nulls(len(texts), pa.float64()),
        }

    return map_texts(docs, text, [key], judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                               "n_repeat_words long, base_failed boolean, kept boolean, quality double")


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text",
              threshold: float = KEEP_PROBABILITY) -> DataFrame:
    """The documents that pass the base rules and the classifier, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passes(texts: Texts) -> np.ndarray:
        words, found = texts.word_hashes(), shared.value
        good = ~fails_base(text_counts(texts, words))
        return good & (found.probability(texts, words) >= threshold) if found else good

    return filter_texts(docs, text, passes)
