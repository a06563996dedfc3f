"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Every text is reduced to a few transformed statistics. Each class gets a mean
and a covariance, shrunk towards its diagonal, and a score compares the two
Gaussian log densities, computed as Mahalanobis distances with Cholesky factors
that are made once. The moments are sums over all labelled rows, so no row has
to leave its task.

Null text counts as empty; it is scored from the statistics of an empty text.
Repeated rows are scored alike. Without labelled rows of both classes every
score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import map_texts
from panelcast.llm.quality_rules import text_counts
from panelcast.llm.textarrays import Texts, repeated, sums_by_text

#: Share of a class's covariance that is replaced by its diagonal.
SHRINKAGE = 0.2
#: Added to each variance, so that a constant statistic stays usable.
RIDGE = 1e-3
#: Log density differences are divided by this before they become probabilities.
TEMPERATURE = 4.0

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "symbols", "capitals", "digits",
              "punctuation", "other_letters", "lines", "repeated_lines", "bars", "exclamations")

_KINDS = ("capitals", "digits", "punctuation", "other_letters", "lines", "bars", "exclamations")
_KIND = np.full(256, len(_KINDS), np.uint8)
_KIND[33:128] = _KINDS.index("punctuation")
_KIND[97:123] = len(_KINDS)
_KIND[65:91] = _KINDS.index("capitals")
_KIND[48:58] = _KINDS.index("digits")
_KIND[192:] = _KINDS.index("other_letters")
_KIND[10] = _KINDS.index("lines")
_KIND[ord("|")] = _KINDS.index("bars")
_KIND[ord("!")] = _KINDS.index("exclamations")


def document_statistics(texts: Texts) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of counts, square roots of shares."""
    words = texts.word_hashes()
    counts = text_counts(texts, words)
    _, later = repeated(words, texts.text_of_word())
    width = len(_KINDS) + 1
    owner = np.repeat(np.arange(len(texts)) * width, np.diff(texts.offsets))
    kinds = np.bincount(owner + _KIND[texts.data], minlength=width * len(texts)).reshape(-1, width)
    n = np.maximum(1, counts["n_words"])
    letters = np.maximum(1, counts["word_chars"])
    found = {
        "words": np.log1p(counts["n_words"]),
        "word_length": np.log1p(counts["word_chars"] / n),
        "distinct_words": np.sqrt(1 - sums_by_text(later, texts.bounds) / n),
        "repeated_words": np.sqrt(counts["n_repeat_words"] / n),
        "symbols": np.sqrt(counts["n_symbols"] / letters),
        "repeated_lines": np.sqrt(counts["n_dup_lines"] / (1 + kinds[:, _KINDS.index("lines")])),
    }
    for i, kind in enumerate(_KINDS):
        found[kind] = np.sqrt(kinds[:, i] / letters) if kind != "lines" else np.log1p(kinds[:, i] / n)
    return np.stack([found[name] for name in STATISTICS], 1)


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and its text's statistics, as an array in the order of ``STATISTICS``."""

    def measure(texts: Texts, _: pa.RecordBatch) -> dict:
        return {"statistics": list(document_statistics(texts))}

    return map_texts(docs, text, [key], measure, "statistics array<double>")


@dataclass
class Discriminant:
    """For each class its mean, the inverse Cholesky factor of its covariance and its log determinant."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_volume: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the second class with equal prior weight."""
        density = []
        for mean, whiten, volume in zip(self.means, self.whiten, self.log_volume):
            distance = (((rows - mean) @ whiten.T) ** 2).sum(1)
            density.append(-0.5 * distance - volume)
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / TEMPERATURE, -500, 500)))


def fit_discriminant(labelled: DataFrame, label: str, statistics: str = "statistics") -> Discriminant | None:
    """Fit on every row of ``labelled``; None unless both labels 0 and 1 occur."""
    size = len(STATISTICS)

    def moments(batches):
        for batch in batches:
            y = batch.column("_label").to_numpy(zero_copy_only=False)
            x = np.array(batch.column("_stats").to_pylist(), np.float64).reshape(-1, size)
            x = np.concatenate([np.ones((len(x), 1)), x], 1)
            for kind in (0, 1):
                own = x[y == kind]
                if len(own):
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array(np.full((size + 1) ** 2, kind, np.int32)),
                        "place": pa.array(np.arange((size + 1) ** 2, dtype=np.int32)),
                        "total": (own.T @ own).ravel(),
                    })

    rows = labelled.select(F.col(label).cast("int").alias("_label"), F.col(statistics).alias("_stats"))
    sums = (rows.where("_label in (0, 1)").mapInArrow(moments, "label int, place int, total double")
            .groupBy("label", "place").agg(F.sum("total").alias("total")).toArrow().sort_by([("label", "ascending"), ("place", "ascending")]))
    total = sums.column("total").to_numpy()
    if len(total) != 2 * (size + 1) ** 2:
        return None
    found = Discriminant([], [], [])
    for square in total.reshape(2, size + 1, size + 1):
        n, mean = square[0, 0], square[0, 1:] / square[0, 0]
        spread = square[1:, 1:] / n - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + np.diag(SHRINKAGE * np.diag(spread) + RIDGE)
        root = np.linalg.cholesky(spread)
        found.means.append(mean)
        found.whiten.append(np.linalg.inv(root))
        found.log_volume.append(float(np.log(np.diag(root)).sum()))
    return found


def score_statistics(table: DataFrame, model: Discriminant | None, statistics: str = "statistics") -> DataFrame:
    """Replace the statistics column by ``score``, the probability of good quality."""
    rest = [c for c in table.columns if c != statistics]

    def run(batches):
        for batch in batches:
            x = np.array(batch.column(statistics).to_pylist(), np.float64).reshape(-1, len(STATISTICS))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(score)], [*rest, "score"])

    schema = table.select(*rest).schema.add("score", "double")
    return table.mapInArrow(run, schema)
