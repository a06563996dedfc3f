"""Phrase mining and SimHash groups against brute force on small rows. All texts are made up for the tests."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import phrases, simhash

SCHEMA = "doc_id long, text string, lang string, window string, fingerprint int"


def counted_phrases(rows, least, top):
    counts, totals, result = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * found[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_phrases_equal_brute_force(spark):
    chance = np.random.default_rng(4)
    words = ["the", "of", "Old", "house", "a\0b", "a", "a\x01", "é", "日本", "x" * 300, "on", "hill"]
    texts = [" ".join(chance.choice(words, 30)) for _ in range(40)] + ["The  old\thouse, on the hill. The old house", "", " . ", None] * 4
    rows = [(i, t, (None, "en", "de", "en")[i % 4], "w", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for top in (5, 1000):
        found = sorted(map(tuple, phrases.collocations(df, top, least=3).collect()))
        assert found == counted_phrases([(r[2], r[1]) for r in rows], 3, top) and found
    assert phrases.collocations(df.limit(0), 5).count() == 0


def test_fingerprints_equal_those_of_spark_hashes(spark):
    texts = ["One two  three\nfour five", "one two", "", None, " \t", "Été ÉTÉ x y", "la la la la la la"]
    df = spark.createDataFrame([(i, t, None, "w", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [r[0] % 2**64 for r in spark.createDataFrame([(r,) for r in runs], "r string").select(F.xxhash64("r")).collect()]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[i] % 2**64 == expected


@pytest.mark.parametrize("near", [5, 64])
def test_no_link_between_close_fingerprints_is_lost(spark, near):
    """Chains of fingerprints up to three bits apart, in few bits and in all, beside unrelated ones."""
    chance = np.random.default_rng(near)
    prints = [0, *map(int, chance.integers(0, 2**64, 60, np.uint64))]
    for _ in range(200):
        changed = prints[chance.integers(len(prints))]
        for bit in chance.choice(near, chance.integers(1, 5), replace=False):
            changed ^= 1 << int(bit)
        prints.append(changed)
    prints = np.unique(np.array(prints, np.uint64))
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    root = np.arange(len(prints))
    for _ in range(len(prints)):
        root = np.where(close, root, len(prints)).min(1)
    links = simhash.linked_fingerprints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long").repartition(3)).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    found = np.arange(len(prints))
    for _ in range(len(prints)):
        for a, b in links:
            found[place[a]] = found[place[b]] = min(found[place[a]], found[place[b]])
    assert (found == root).all()


def test_simhash_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    texts = [None, text, text.upper(), "", text + " end", "something else entirely here", "  "]
    df = spark.createDataFrame([(i, t, None, "w", 1) for i, t in enumerate(texts)], SCHEMA)
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(df).collect()}
    assert groups[0] == groups[3] == groups[6] == ("0" * 16, 0)
    assert groups[1] == groups[2] and groups[1][1] == 1 and groups[5][1] == 5
    assert simhash.simhash_groups(df.limit(0)).count() == 0
