"""Removal of lines that nearly repeat an earlier line, as an exact set-similarity join.

Two lines match when their sets of words share at least four fifths of their
union. Words are ordered by rarity. Two matching lines must share a word within
their first fifth in that order, so only those words are joined on, among lines
of fitting size. A pair goes on if the words left after the shared one can still
suffice, and if bitmaps of the two sets differ in few enough places. A bitmap
tells for each of 128 places whether an odd number of words fall there, so it
stays telling for long lines. Then the full sets are compared, each line's
likeliest partner first, since one match decides.

Lines of equal sets are joined as one, so a line that stands in very many
documents costs as much as any other. Rarity is read from a table of fixed size
that counts words by hash; it decides how many pairs are looked at, never which
match.

Lines come in order of key and number. A line goes if any earlier line matches
it, whether or not that one stays. Lines without a word stay. Null text has no
lines. Keys must be unique. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import written

_SPACE = r"[\x20\x09-\x0D]+"
_BUCKETS = 1 << 16
_HASH_BITS = 54
#: Bits in each value of Spark's bitmap aggregate.
_BITMAP = 1 << 15


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), _SPACE)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line with a word: ``doc``, its number ``line`` and its ``body``."""
    return (docs.select(F.col(key).alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "body"))
            .where(F.btrim("body", F.lit(" \t\n\x0b\x0c\r")) != ""))


def word_weights(docs: DataFrame, key: str, text: str) -> Column:
    """How common the words of each hash bucket are, on a logarithmic scale, as a constant array."""
    words = docs.select(F.explode(_words(F.col(text))).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(_BUCKETS)).cast("int").alias("bucket")).count()
    weight = dict.fromkeys(range(_BUCKETS), 0)
    weight.update((b, int(8 * math.log2(1 + n))) for b, n in counts.collect())
    return F.split(F.lit(",".join(map(str, weight.values()))), ",").cast("array<int>")


def _keyed(lines: DataFrame, weights: Column) -> DataFrame:
    """Add ``words``: the line's distinct words as numbers, the rarest first."""
    def number(word: Column) -> Column:
        code = F.xxhash64(word)
        weight = F.element_at(weights, (F.pmod(code, F.lit(_BUCKETS)) + 1).cast("int")).cast("long")
        return F.shiftleft(weight, _HASH_BITS).bitwiseOR(code.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))

    return lines.select("doc", "line", F.sort_array(F.array_distinct(F.transform(_words(F.col("body")), number))).alias("words"))


def _set_hashes() -> list[Column]:
    return [F.xxhash64(F.lit(seed), "words").alias(f"set_{seed}") for seed in (1, 2)]


def _marks(wanted: DataFrame) -> tuple[DataFrame, int]:
    """Bitmaps of the hashes of ``wanted`` lines, sixteen bits or more a line, and how many bitmaps there are."""
    number = max(1, wanted.count() * 16 // _BITMAP)
    slots = wanted.select(F.pmod(F.xxhash64("doc", "line"), F.lit(number * _BITMAP)).alias("slot"))
    return slots.groupBy((F.col("slot") / _BITMAP).cast("int").alias("map")).agg(
        F.bitmap_construct_agg(F.col("slot") % _BITMAP).alias("marked")), number


def _confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The later line of every pair whose full sets match, with its text.

    Lines are first held against small bitmaps of those wanted, so that hardly any other text is exchanged.
    """
    wanted = written(pairs.selectExpr("doc", "line").unionByName(pairs.selectExpr("by_doc doc", "by_line line")).distinct(), "line-ends")
    marks, number = _marks(wanted)
    slot = F.pmod(F.xxhash64("doc", "line"), F.lit(number * _BITMAP))
    near = (_lines(docs, key, text).withColumns({"map": (slot / _BITMAP).cast("int"), "bit": slot % _BITMAP})
            .join(F.broadcast(marks), "map")
            .where("cast(conv(hex(substring(marked, cast(bit div 8 as int) + 1, 1)), 16, 10) as int) & shiftleft(1, cast(bit % 8 as int)) <> 0"))
    # An inner join, as a semi-join would be planned before the bitmaps.
    bodies = written(near.select("doc", "line", "body").join(wanted, ["doc", "line"]), "line-texts")
    both = (pairs.alias("p").join(bodies.alias("x"), F.expr("p.doc = x.doc and p.line = x.line"))
            .join(bodies.alias("y"), F.expr("p.by_doc = y.doc and p.by_line = y.line")))
    a, b = (F.array_distinct(F.transform(_words(F.col(f"{side}.body")), lambda w: F.xxhash64(w))) for side in "xy")
    sets = both.select("p.doc", "p.line", "x.body", a.alias("a"), b.alias("b"))
    return sets.where("9 * size(array_intersect(a, b)) >= 4 * (size(a) + size(b))").select("doc", "line", "body").distinct()


def _later_matches(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The later lines of ``pairs`` that match an earlier one, with their text.

    One match is enough. Each line is compared with its likeliest partner
    first, and only lines without a match there with all their others.
    """
    first = pairs.groupBy("doc", "line").agg(F.min(F.struct("apart", "by_doc", "by_line")).alias("s"))
    likeliest = written(first.select("doc", "line", "s.by_doc", "s.by_line"), "line-partners")
    found = written(_confirmed(likeliest, docs, key, text), "line-matches")
    rest = written(pairs.drop("apart").join(found, ["doc", "line"], "left_anti")
                   .join(likeliest, ["doc", "line", "by_doc", "by_line"], "left_anti"), "line-partners")
    return found.unionByName(_confirmed(rest, docs, key, text))


def similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: ``doc`` and ``line``, counted from 0."""
    weights = word_weights(docs, key, text)
    lines = _keyed(_lines(docs, key, text), weights)
    lines = written(lines.select(
        "doc", "line", F.size("words").alias("n"), *_set_hashes(),
        F.expr("aggregate(words, 0L, (b, w) -> b ^ shiftleft(shiftright(w, 6) & 1L, cast(w & 63 as int)))").alias("odd_1"),
        F.expr("aggregate(words, 0L, (b, w) -> b ^ shiftleft(shiftright(~w, 6) & 1L, cast(w & 63 as int)))").alias("odd_2"),
        F.expr("transform(slice(words, 1, size(words) - (4 * size(words) + 4) div 5 + 1), w -> cast((w & 4294967295) - 2147483648 as int))")
        .alias("rare")), "lines")

    rare = (lines.groupBy("set_1", "set_2").agg(F.min(F.struct("doc", "line", "n", "odd_1", "odd_2", "rare")).alias("s"))
            .select("s.doc", "s.line", "s.n", "s.odd_1", "s.odd_2", F.posexplode("s.rare").alias("at", "word"))
            # Size and place share a column, which makes the exchange smaller; a place beyond 255 only rules out less.
            .selectExpr("doc", "line", "odd_1", "odd_2", "word", "shiftleft(cast(n as long), 8) | least(at, 255) size"))
    a, b = "shiftright(a.size, 8)", "shiftright(b.size, 8)"
    need, apart = f"(4 * ({a} + {b}) + 8) div 9", "bit_count(a.odd_1 ^ b.odd_1) + bit_count(a.odd_2 ^ b.odd_2)"
    pairs = rare.alias("a").join(rare.alias("b"), F.expr(f"""
        a.word = b.word and {a} <= {b} and 4 * {b} <= 5 * {a}
        and ({a} < {b} or a.doc < b.doc or a.doc = b.doc and a.line < b.line)
        and {apart} <= {a} + {b} - 2 * ({need}) and least({a} - (a.size & 255), {b} - (b.size & 255)) >= {need}"""))
    a_first = "a.doc < b.doc or a.doc = b.doc and a.line < b.line"
    pairs = pairs.selectExpr(*[f"if({a_first}, {x}.{c}, {y}.{c}) {name}{c}" for x, y, name in (("b", "a", ""), ("a", "b", "by_"))
                               for c in ("doc", "line")], f"{apart} apart")
    later = _later_matches(written(pairs.distinct(), "line-pairs"), docs, key, text)
    gone = _keyed(later, weights).select(*_set_hashes(), F.lit(True).alias("gone")).distinct()
    sets = lines.groupBy("set_1", "set_2").agg(F.min(F.struct("doc", "line")).alias("first")).join(gone, ["set_1", "set_2"], "left")
    return (lines.select("doc", "line", "set_1", "set_2").join(sets, ["set_1", "set_2"])
            .where("gone or doc <> first.doc or line <> first.line").select("doc", "line"))


def removed_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its lines, and how many and which of them nearly repeat an earlier line."""
    found = similar_lines(docs, key, text).groupBy(F.col("doc").alias(key)).agg(F.sort_array(F.collect_list("line")).alias("removed"))
    sizes = docs.select(key, F.coalesce(F.size(F.split(F.col(text), "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(found, key, "left").select(
        key, F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def without_similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those lines, all columns kept; null text stays null."""
    gone = removed_lines(docs, key, text).select(F.col(key).alias("_key"), F.col("removed_lines").alias("_gone"))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return docs.join(gone, F.col(key) == F.col("_key")).withColumn(text, kept).select(docs.columns)
