"""URL filter: host and path rules first, then a classifier of the characters in host and path.

A rule blocks or allows a host with all its subdomains, for paths that begin
with the rule's path; the longest rule that fits decides. Any other URL is
judged by a logistic regression over hashed character n-grams, trained on a
small table of labelled URLs. It knows unwanted sites by the words of their
names, or parts of them; a name without any such word is mostly allowed.

A null URL, or one without ``://``, has an empty host and path and is judged by
the classifier like any other. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import map_texts
from panelcast.llm.textarrays import Texts, sliced, sums_by_text

#: (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words that are common in the names of unwanted and of ordinary sites, by subject. The classifier learns from URLs made of them.
UNWANTED = {
    "gambling": "poker roulette blackjack slots jackpot bingo lottery wager bookmaker casino betting odds croupier baccarat",
    "medicine without prescription": "pharmacy pills tablets steroids slimming viagra painkiller dosage generic potency",
    "adult content": "porn escort webcam erotic naked hookup adult fetish strip lust",
    "advertising": "banner popup tracker adserver pixel clicks affiliate ads sponsor impression retarget",
    "money promises": "payday loans giveaway prize giftcard crypto profit millionaire cashback jackpots investor",
    "spam and piracy": "spam warez keygen torrent cracked backlinks mailer phishing malware botnet replica",
}
ORDINARY = {
    "learning": "library school university science chemistry history physics lecture students teacher archive dictionary",
    "public life": "council parliament ministry museum police hospital court election census harbour fire post",
    "home": "garden recipes kitchen bakery furniture knitting family cooking bread flowers repair paint",
    "outdoors": "weather mountain river hiking birds forest cycling sailing island trail climate camping",
    "culture": "theatre orchestra gallery cinema poetry novel painting guitar choir festival magazine photo",
    "work and travel": "railway airport hotel engineering software bank farming factory market office shipping travel",
    "plain names": "north green smith anderson oak valley stone bridge lake hill summer central",
}
_DOMAINS = ("example.com", "example.org", "example.net")
_PATHS = ("/", "/en/12", "/news/today", "/shop", "/a/b.html", "/de/7", "/about", "/index.php", "/fr/3", "/list/all")

#: Chosen on words left out of the table: fewer than a tenth of ordinary names are blocked for chance likeness.
BLOCK_PROBABILITY = 0.65
HASH_BITS = 16
GRAM_SIZES = (3, 4, 5)


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all sizes inside each text, and the bounds of every text."""
    n, found, owner = len(texts.data), [], np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    owners = []
    for size in GRAM_SIZES:
        count = max(0, n - size + 1)
        value = np.full(count, size, np.uint32)
        for step in range(size):
            value = value * np.uint32(16777619) ^ texts.data[step : step + count]
        inside = owner[:count] == owner[size - 1 :][:count]
        found.append((value[inside] * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS))
        owners.append(owner[:count][inside])
    number = np.concatenate(owners)
    order = np.argsort(number, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.searchsorted(number[order], np.arange(len(texts) + 1))


@dataclass
class UrlModel:
    """Weights of hashed n-grams; a URL's log odds are their sum over the root of their number."""

    weights: np.ndarray
    shift: float

    def probability(self, texts: Texts) -> np.ndarray:
        """How likely each host and path belong to an unwanted site."""
        index, bounds = _grams(texts)
        score = sums_by_text(self.weights[index], bounds) / np.sqrt(np.maximum(1, np.diff(bounds)))
        return 1 / (1 + np.exp(-np.clip(score + self.shift, -500, 500)))


def _joined(host: str | Column, path: str | Column):
    return F.concat(F.lit("^"), host, F.lit("$"), path)


def fit_url_model(labelled: DataFrame, url: str = "url", label: str = "unwanted", steps: int = 300) -> UrlModel:
    """Fit on a small table of URLs with labels 0 and 1. It is gathered on the driver, so keep it to thousands of rows."""
    rows = labelled.select(F.col(label).cast("double").alias("_label"),
                           _joined(host_of(F.col(url)), path_of(F.col(url))).alias("_text"))
    collected = rows.toArrow().sort_by([("_text", "ascending"), ("_label", "ascending")])
    texts = next(part for _, part in sliced(collected.column("_text"), limit=1 << 40))
    y = collected.column("_label").to_numpy()
    index, bounds = _grams(texts)
    row = np.repeat(np.arange(len(y)), np.diff(bounds))
    scale = 1 / np.sqrt(np.maximum(1, np.diff(bounds)))[row]
    weights, shift = np.zeros(1 << HASH_BITS), 0.0
    for _ in range(steps):
        score = np.bincount(row, weights=weights[index] * scale, minlength=len(y)) + shift
        error = 1 / (1 + np.exp(-score)) - y
        weights -= 0.1 * (np.bincount(index, weights=scale * error[row], minlength=len(weights)) + 0.01 * weights)
        shift -= 0.01 * error.sum()
    return UrlModel(weights, shift)


def made_urls(words: Sequence[str]) -> list[str]:
    """URLs whose host names are each word alone and joined with the two words after it. Domains and paths tell nothing."""
    names = [w for i, word in enumerate(words) for w in (
        word, f"{word}-{words[(i + 1) % len(words)]}", f"{words[(i + 2) % len(words)]}{word}")]
    return [f"https://{('', 'www.', 'm.', 'blog.')[i % 4]}{name}.{_DOMAINS[i % 3]}{_PATHS[i % 10]}" for i, name in enumerate(names)]


def known_urls(spark, without: Sequence[str] = ()) -> DataFrame:
    """Labelled URLs as a table of ``url`` and ``unwanted``; words in ``without`` are left out, to measure on them."""
    rows = []
    for unwanted, subjects in ((1, UNWANTED), (0, ORDINARY)):
        words = [w for subject in subjects.values() for w in subject.split() if w not in without]
        rows += [(url, unwanted) for url in made_urls(words)]
    return spark.createDataFrame(rows, "url string, unwanted int")


def judge_urls(pages: DataFrame, model: UrlModel, key: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: host, path, the rule that decides or null, the verdict and the classifier's probability."""
    host, path = F.col("host"), F.col("path")
    rule = verdict = F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the longest comes last and wins
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        rule, verdict = F.when(fits, site + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    parsed = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.select(key, "host", "path", rule.alias("rule"), verdict.alias("_said"), _joined("host", "path").alias("_url"))

    def score(texts: Texts, _: pa.RecordBatch) -> dict:
        return {"unwanted": model.probability(texts)}

    scored = map_texts(ruled, "_url", [key, "host", "path", "rule", "_said"], score, "unwanted double")
    judged = F.when(F.col("unwanted") >= BLOCK_PROBABILITY, "block").otherwise("allow")
    return scored.select(key, "host", "path", "rule", F.coalesce("_said", judged).alias("verdict"), "unwanted")
