"""The corpus operators against brute force on small rows, with nulls, empty texts, repeats and odd columns."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality_discriminant,
    quality_rules,
    substring_dedup,
    url_filter,
)
from panelcast.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, _text string, digest int"


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("aeioustrnl"), random.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, other = prose(1, 120), prose(2, 60)
    words = base.split()
    found = {
        0: base, 1: base, 2: base.replace(" ", "\n  "), 3: " ".join(words[:60] + ["new"] + words[61:]), 4: None, 5: "", 6: " \t\n",
        7: "one", 8: "one", 9: "One two", 10: other + "\n" + " ".join(words[20:55]), 11: other + "\nCafé Été ß <|endoftext|> 12 日本",
        12: "la la la " * 40, 13: "a line of some words here\n" * 5 + prose(3, 30), 14: "x" * 5000, 15: prose(4, 3000),
        16: " ".join(words[:58] + ["other", "words"] + words[60:]), 17: "### *** %%% " * 20,
    }
    return found | {20 + i: prose(5, 40) for i in range(30)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def labelled(spark):
    """Invented good prose, and shouted symbols as poor text."""
    good = [(i, prose(100 + i, 60), 1) for i in range(40)]
    poor = [(100 + i, prose(300 + i, 60).upper().replace(" ", "!! ### "), 0) for i in range(40)]
    return spark.createDataFrame(good + poor, "doc_id long, text string, quality int")


def test_base_counts_match_a_plain_count(docs, texts):
    found = by_id(quality_rules.judge_quality(docs, None))
    for i, text in texts.items():
        text = text or ""
        words, seen, repeated_lines, covered = WORD.findall(text), set(), 0, set()
        windows = collections.Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        for j in range(len(words) - 7):
            if windows[tuple(words[j : j + 8])] > 1:
                covered.update(range(j, j + 8))
        for line in filter(WORD.search, text.split("\n")):
            repeated_lines += line in seen
            seen.add(line)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))
        assert tuple(found[i][1:6]) == expected, i
        assert found[i]["kept"] == (len(words) >= 20 and 10 * len(covered) <= 3 * len(words))


def test_quality_classifiers_separate_held_out_rows(spark, empty):
    rows = labelled(spark)
    train, held = rows.where("doc_id % 4 > 0"), rows.where("doc_id % 4 = 0")
    model = quality_rules.fit_quality_model(train, train.drop("text"))
    kept = {r["doc_id"] for r in quality_rules.keep_good(held, model).collect()}
    assert kept == {r["doc_id"] for r in held.where("quality = 1").collect()}
    assert quality_rules.fit_quality_model(empty, train.drop("text")) is None

    stats = quality_discriminant.with_statistics(rows)
    fitted = quality_discriminant.fit_discriminant(stats.join(train.drop("text"), "doc_id"), "quality")
    scores = quality_discriminant.score_statistics(stats, fitted).join(held, "doc_id").collect()
    assert len(scores) == 20 and all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scores)
    assert quality_discriminant.fit_discriminant(stats.join(train.where("quality = 1").drop("text"), "doc_id"), "quality") is None


def test_encoding_equals_the_tokenizer_library(docs, texts):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    ids = by_id(bpe.encoded(docs, path))
    digests = by_id(bpe.encoded_digests(docs, path))
    back = by_id(bpe.decoded(bpe.encoded(docs, path), path))
    for i, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids
        plain = library.decode(expected, skip_special_tokens=False)
        assert ids[i]["ids"] == expected
        assert back[i]["text"] == plain
        assert digests[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(plain.encode()).hexdigest()


def test_packed_sequences_hold_every_token_once(docs, texts):
    path = bpe.vocabulary_path()
    placed = packing.pack_documents(docs, path, size=256).cache()
    pieces = sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    library, end = Tokenizer.from_file(path), collections.Counter()
    for r in pieces:
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
        ids = (library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1])[r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] and zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
    gaps = []
    for length in sorted((r["length"] for r in pieces), reverse=True):  # plain first fit, longest first
        fit = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if fit is None:
            gaps.append(256 - length)
        else:
            gaps[fit] -= length
    assert max(end.values()) <= 256 and len(end) <= len(gaps)
    assert sum(len(r["ids"]) for r in packing.sequences(docs, path, placed, size=256).collect()) == sum(end.values())


def test_best_two_fit_trades_the_smallest_piece():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)  # 6 + 3 leaves 1; 6 + 2 + 2 leaves none
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_exact_copies(docs, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = by_id(exact_dedup.duplicate_groups(docs))
    for text, members in groups.items():
        for _, i in members:
            assert (found[i]["keep_id"], found[i]["group_size"]) == (min(members)[1], len(members))
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.keep_distinct(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(m)[1] for m in groups.values()}


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_dedup.near_duplicate_groups(docs))
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_components_follow_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(50, 50), (51, 50)}


def test_repeated_passages(docs, texts):
    seen, kept = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        kept[i] = [w for w, g in zip(words, gone) if not g]
    found = by_id(substring_dedup.repeated_words(docs))
    assert {i: r["kept_sha256"] for i, r in found.items()} == {
        i: hashlib.sha256(" ".join(w).encode()).hexdigest() for i, w in kept.items()}
    left = substring_dedup.without_repeats(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: WORD.findall(r["text"]) for r in left.collect()} == {
        i: w for i, w in kept.items() if w or not WORD.search(texts[i] or "")}


def test_similar_lines(docs, texts):
    earlier, expected = [], {}
    for i in sorted(texts):
        expected[i] = []
        for n, line in enumerate((texts[i] or "").split("\n")):
            words = set(WORD.findall(line))
            if words and any(5 * len(words & s) >= 4 * len(words | s) for s in earlier):
                expected[i].append(n)
            if words:
                earlier.append(words)
    found = line_dedup.removed_lines(docs)
    assert {r["doc_id"]: r["removed_lines"] for r in found.collect()} == expected
    assert line_dedup.without_similar_lines(docs).columns == docs.columns


def test_near_copies_of_a_line_are_compared_once_each(spark, monkeypatch):
    """Thirty near copies make 435 pairs, but one match decides on a line; the texts are made up for the test."""
    lines = [" ".join([f"word{i}" for i in range(20)] + [f"own{n}"]) for n in range(30)]
    compared, confirmed = [], line_dedup._confirmed
    monkeypatch.setattr(line_dedup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    found = line_dedup.removed_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == {n: int(n > 0) for n in range(30)}
    assert compared == [29, 0]


def test_language_models_prefer_the_target(spark):
    rows = labelled(spark).selectExpr("*", "quality = 1 good")
    scores = lm_scoring.score_documents(rows, rows.where("good")).join(rows, "doc_id").collect()
    assert max(r["score"] for r in scores if r["good"]) < min(r["score"] for r in scores if not r["good"])


def test_language_models_count_every_word_and_pair_by_itself(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 20_000)  # several blocks
    many = " ".join(f"w{i}" for i in range(300_000))  # made up: more distinct words than a table of 2**18 slots has
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(99, many), (3, texts[3]), (None, "one two")], "doc_id long, text string"))
    given = [*texts.items(), (99, many), (3, texts[3]), (None, "one two")]
    good = {0, 3, 9, 15}
    counts = [collections.Counter(), collections.Counter()]
    for i, text in given:
        words = WORD.findall(text or "")
        for count in counts[: 2 if i in good else 1]:
            count.update(words)
            count.update(zip(words, words[1:]))
    totals = [sum(n for gram, n in count.items() if isinstance(gram, str)) for count in counts]
    vocabulary = sum(isinstance(gram, str) for gram in counts[0])

    def loss(words, count, scale):
        found = 0.0
        for before, word in zip([None, *words], words):
            alone = (count[word] * scale + 0.5) / (totals[1] + 0.5 * vocabulary)
            found -= np.log(0.6 * count[before, word] / count[before] + 0.4 * alone if count[before] else alone)
        return found / len(words)

    expected = []
    for i, text in given:
        words = WORD.findall(text or "")
        near, far = (loss(words, counts[1], 1), loss(words, counts[0], totals[1] / totals[0])) if words else (None, None)
        expected.append((i, len(words), near, far))
    order = lambda r: (r[0] is None, r[0] or 0)
    target = spark.createDataFrame([(i,) for i in [*good, 3, 12345]], "doc_id int")
    found = sorted(map(tuple, lm_scoring.score_documents(rows, target).drop("score").collect()), key=order)
    assert [r[:2] for r in found] == [r[:2] for r in sorted(expected, key=order)]
    for mine, theirs in zip(found, sorted(expected, key=order)):
        assert mine[2:] == (None, None) if theirs[2] is None else mine[2:] == pytest.approx(theirs[2:], rel=1e-9)


def test_urls(spark):
    urls = [None, "no scheme", "http://a.NET/x", "https://w.example.net/en/1?q=/", "http://example.com/de/2#a", "http://net",
            "http://x.org/fr/", "http://casino-bets.example.com/en/1", "http://village-school.example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.fit_url_model(url_filter.known_urls(spark))
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, model).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"),
        ("w.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/2", "example.com/de/", "block"),
        ("net", "", None, found[5][3]), ("x.org", "/fr/", "org/fr/", "allow"),
        ("casino-bets.example.com", "/en/1", None, "block"), ("village-school.example.com", "/en/1", None, "allow")]


def test_labelled_urls_name_no_host_of_the_sample_pages(spark, small_dir):
    name = F.regexp_extract(url_filter.host_of(F.col("url")), r"([^.]+)\.[^.]+\.[^.]+$", 1).alias("name")
    pages = spark.read.parquet(f"{small_dir}/../sf0.01/pages.parquet").select(name).where("name <> ''")
    assert pages.join(url_filter.known_urls(spark).select(name), "name").count() == 0


def test_urls_of_words_left_out_of_training(spark):
    """Names of unknown words are mostly allowed; unwanted ones are caught more often than ordinary ones are blocked."""
    blocked = {0: [], 1: []}
    for fold in range(3):
        held = {label: [w for subject in subjects.values() for i, w in enumerate(subject.split()) if i % 3 == fold]
                for label, subjects in ((1, url_filter.UNWANTED), (0, url_filter.ORDINARY))}
        model = url_filter.fit_url_model(url_filter.known_urls(spark, [*held[0], *held[1]]))
        for label, words in held.items():
            urls = spark.createDataFrame([(i, u) for i, u in enumerate(url_filter.made_urls(words))], "page_id long, url string")
            blocked[label] += [r.verdict == "block" for r in url_filter.judge_urls(urls, model, rules=()).collect()]
    assert np.mean(blocked[0]) < 0.12 and np.mean(blocked[1]) > 1.3 * np.mean(blocked[0])


def test_empty_tables(empty):
    path = bpe.vocabulary_path()
    nothing = [
        quality_rules.judge_quality(empty, None), bpe.encoded_digests(empty, path), packing.pack_documents(empty, path),
        exact_dedup.duplicate_groups(empty), near_dedup.near_duplicate_groups(empty), substring_dedup.repeated_words(empty),
        line_dedup.removed_lines(empty), lm_scoring.score_documents(empty, empty)]
    assert [df.count() for df in nothing] == [0] * len(nothing)
