"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. It comes from the cheapest edits, one letter each in order:

==========  ====  =========================================================
``K``eep       0  5 more if the turn is cut off
``R``erole     1  to user or assistant; 5 more if the turn is cut off
``D``elete     2  blank and repeated turns must go
``I``nsert     5  an empty user or assistant turn, anywhere
==========  ====  =========================================================

Of equally cheap edits the least string of letters wins. The search keeps, per turn,
the best edits for each place in the pattern. They share their beginnings as linked
nodes, so a conversation needs room for its length only, and ties are decided at the
first letter where two strings differ: found in few steps by hashes of beginnings,
then confirmed letter by letter.

Turns are ordered by number, null first, then by role and text. A long conversation is
searched in stretches, each by itself for every place in the pattern that it may start
from, and joined afterwards; so a task never holds more than a stretch, the letters and the text at hand.

A null role or text counts as one space. A turn without a character other than
whitespace is blank; one whose role and text came before is repeated; one that does not
end with ``.``, ``!`` or ``?`` is cut off. The first of these that fits counts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
SOUND, BLANK, REPEATED, CUT_OFF = range(4)
#: Turns searched at once.
STRETCH = 4096

# Places in the pattern: nothing yet, or after a turn of the system, the user or the assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = _PLACES = range(4)
_AFTER = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_ANSWER = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
_WHITESPACE = " \t\n\x0b\x0c\r"
_PRIME = (1 << 61) - 1

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_STRETCH = ("struct<first_turn:long,last_turn:long,turns:long,first_role:string,last_role:string,faults:array<long>,illegal:long,"
            "ways:array<struct<start:int,end:int,cost:long,edits:string>>>")


class Trails:
    """Strings that only grow at their end and share their beginnings. Node 0 is the empty string."""

    def __init__(self):
        self.piece, self.depth, self.code, self.back = [""], [0], [0], [()]

    def grown(self, node: int, piece: str) -> int:
        """The string of ``node`` with one more piece; it remembers its ancestors 1, 2, 4 and more pieces back."""
        back = [node]
        while len(back) <= len(self.back[back[-1]]):
            back.append(self.back[back[-1]][len(back) - 1])
        self.piece.append(piece)
        self.depth.append(self.depth[node] + 1)
        self.code.append((self.code[node] * 1_000_003 + zlib.crc32(piece.encode()) + 1) % _PRIME)
        self.back.append(tuple(back))
        return len(self.piece) - 1

    def beginning(self, node: int, depth: int) -> int:
        """The node of the first ``depth`` pieces."""
        while self.depth[node] > depth:
            node = self.back[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def common(self, a: int, b: int) -> int:
        """How many pieces two strings share from their start."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.beginning(a, depth), self.beginning(b, depth)
        if self.code[a] != self.code[b]:
            for jump in reversed(range(len(self.back[a]))):
                if jump < len(self.back[a]) and self.code[self.back[a][jump]] != self.code[self.back[b][jump]]:
                    a, b = self.back[a][jump], self.back[b][jump]
            a, b = self.back[a][0], self.back[b][0]
        shared = self.depth[a]
        while a != b:  # equal hashes: make sure that the pieces are equal, up to the node where both meet
            if self.piece[a] != self.piece[b]:
                shared = self.depth[a] - 1
            a, b = self.back[a][0], self.back[b][0]
        return shared

    def less(self, a: int, end_a: str, b: int, end_b: str) -> bool:
        """Whether string ``a`` and ``end_a`` come before string ``b`` and ``end_b``."""
        shared = self.common(a, b)
        next_a = end_a if shared == self.depth[a] else self.piece[self.beginning(a, shared + 1)]
        next_b = end_b if shared == self.depth[b] else self.piece[self.beginning(b, shared + 1)]
        return next_a < next_b

    def text(self, node: int) -> str:
        pieces = []
        while node:
            pieces.append(self.piece[node])
            node = self.back[node][0]
        return "".join(reversed(pieces))


class Search:
    """The cheapest edits so far for each place in the pattern."""

    def __init__(self, start: int = _EMPTY):
        self.trails = Trails()
        self.best = {start: (0, 0)}  # place: cost and string

    def _chosen(self, offers: Iterable[tuple[int, int, int, str]], best: dict) -> dict:
        """Of all offers (place, cost, string, next piece) the cheapest and then least for each place."""
        found = {}
        for place, cost, node, piece in offers:
            known = found.get(place) or best.get(place) and (*best[place], "")
            if not known or cost < known[0] or cost == known[0] and self.trails.less(node, piece, *known[1:]):
                found[place] = cost, node, piece
        return best | {place: (cost, self.trails.grown(node, piece)) for place, (cost, node, piece) in found.items()}

    def insert(self) -> None:
        """Allow up to two inserted turns here; more never help, as a pair of them can be left out."""
        for _ in range(2):
            offers = [(_ANSWER[place], cost + COSTS[INSERT], node, INSERT) for place, (cost, node) in self.best.items()]
            self.best = self._chosen(offers, self.best)

    def turn(self, initial: str, fault: int) -> None:
        """Go on by one turn of the conversation."""
        self.insert()
        offers = []
        for place, (cost, node) in self.best.items():
            offers.append((place, cost + COSTS[DELETE], node, DELETE))
            if fault not in (BLANK, REPEATED):
                cost += CUT_OFF_COST * (fault == CUT_OFF)
                if (place, initial) in _AFTER:
                    offers.append((_AFTER[place, initial], cost + COSTS[KEEP], node, KEEP))
                offers.append((_ANSWER[place], cost + COSTS[REROLE], node, REROLE))
        self.best = self._chosen(offers, {})

    def stretch(self, ways: list[dict]) -> None:
        """Go on by a stretch of turns whose cheapest edits between any two places are known."""
        self.best = self._chosen([(way["end"], self.best[way["start"]][0] + way["cost"], self.best[way["start"]][1], way["edits"])
                                  for way in ways if way["start"] in self.best], {})

    def result(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits that complete the pattern."""
        self.insert()
        ends = [(0, *self.best[place], "") for place in (_EMPTY, _ASSISTANT) if place in self.best]
        cost, node = self._chosen(ends, {})[0]
        return cost, self.trails.text(node)


def _searched(turns: list[tuple], starts: Iterable[int]) -> dict:
    """What a stretch of turns (number, role initial, fault) adds to its conversation."""
    numbers = [turn for turn, _, _ in turns if turn is not None]
    initials = [initial for _, initial, _ in turns]
    faults = [fault for _, _, fault in turns]
    ways = []
    for start in starts:
        search = Search(start)
        for _, initial, fault in turns:
            search.turn(initial, fault)
        ways += [{"start": start, "end": end, "cost": cost, "edits": search.trails.text(node)} for end, (cost, node) in search.best.items()]
    return {
        "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)),
        "first_role": initials[0], "last_role": initials[-1], "faults": [faults.count(fault) for fault in (BLANK, REPEATED, CUT_OFF)],
        "illegal": sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:])), "ways": ways,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: StructType, size: int = 1024) -> Iterator[pa.RecordBatch]:
    rows, schema = iter(rows), to_arrow_schema(schema)
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*block), schema)], schema=schema)


def _stretches(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in numbered stretches, each searched by itself."""
    again = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    ending = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    slim = turns.withColumn("ending", ending).drop("text").withColumn("nth", F.row_number().over(again))
    fault = (F.when(F.col("ending") == "", BLANK).when(F.col("nth") > 1, REPEATED)
             .when(~F.col("ending").isin(*".!?"), CUT_OFF).otherwise(SOUND))
    order = ["conv", "turn", "role", "digest", "nth"]
    ordered = slim.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order)

    schema = StructType([*turns.select("conv").schema, *StructType.fromDDL(f"number long, part {_STRETCH}")])

    def run(batches):
        # Partitions hold successive ranges, so the numbers of a conversation's stretches are in order.
        number, first = TaskContext.get().partitionId() << 40, True

        def found():
            nonlocal number, first
            for conv, own in groupby(_rows(batches), lambda row: row[0]):
                starts = _PLACES if first else [_EMPTY]  # the partition before may hold the conversation's beginning
                while block := [row[1:] for row in islice(own, STRETCH)]:
                    yield conv, number, _searched(block, starts)
                    number, first, starts = number + 1, False, _PLACES

        yield from _batches(found(), schema)

    return ordered.select("conv", "turn", F.left("role", F.lit(1)), "fault").mapInArrow(run, schema)


def _report(parts: list[dict]) -> tuple:
    """Counts of faults, and the cheapest edits, of a conversation from its stretches."""
    search, last, pairs = Search(), None, 0
    turns = [part for part in parts if part["turns"]]
    for part in parts:
        search.stretch(part["ways"])
        pairs += part["illegal"] + (last is not None and last + part["first_role"] not in _LEGAL_PAIRS)
        last = part["last_role"]
    distinct = sum(part["turns"] for part in turns) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
    gaps = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - distinct if turns else 0
    faults = [sum(part["faults"][i] for part in parts) for i in range(3)]
    return gaps, *faults, pairs, *search.result()


def _repaired(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    turns, place = iter(turns), _EMPTY
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        place = _AFTER[place, role[:1]] if edit == KEEP else _ANSWER[place]
        yield (role if edit == KEEP else _ROLE_NAMES[place]), text


def _conversations(turns: DataFrame, conv: str, turn: str, role: str, text: str, also: DataFrame | None, emit, fields: str) -> DataFrame:
    """``emit`` makes the rows of each conversation from its report and its repaired turns, which it reads as they come."""
    blank = F.lit(" ")
    taken = turns.select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"),
                         F.coalesce(F.col(f"`{role}`"), blank).alias("role"), F.coalesce(F.col(f"`{text}`"), blank).alias("text"))
    taken = taken.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = _stretches(taken).unionByName(taken, allowMissingColumns=True)
    if also is not None:
        rows = rows.unionByName(also.toDF("conv").distinct(), allowMissingColumns=True)
    order = [F.col("conv"), F.col("number").asc_nulls_last(), "turn", "role", "digest"]
    ordered = rows.repartition("conv").sortWithinPartitions(*order).select("conv", "part", "role", "text")
    schema = StructType([*taken.select("conv").schema, *StructType.fromDDL(fields)])

    def run(batches):
        def found():
            for key, own in groupby(_rows(batches), lambda row: row[0]):
                # A conversation's stretches come first, then its turns.
                parts, said = [], iter(())
                for _, part, name, text in own:
                    if part is None:
                        said = chain([(name, text)], (row[2:] for row in own))
                        break
                    parts.append(part)
                report = _report(parts)
                for made in emit(report, _repaired(report[-1], (row for row in said if row[0] is not None))):
                    yield key, *made

        yield from _batches(found(), schema)

    return ordered.mapInArrow(run, schema).withColumnRenamed("conv", conv)


def repaired_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: one row per turn that stays or was inserted, numbered from 0, with its role and text."""

    def emit(_, repaired):
        return ((i, *made) for i, made in enumerate(repaired))

    return _conversations(turns, conv, turn, role, text, None, emit, "turn long, role string, text string")


def repair_report(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  also: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its gaps and faults, the cost and letters of the edits, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the greatest, and
    ``illegal`` the neighbouring turns whose roles may not follow each other. The digest is
    the SHA-256 of all repaired turns as ``role:text``, one per line. ``also`` is a column of conversations
    that get a row even if no turn of theirs is left: zeros, no letters and the digest of nothing.
    """

    def emit(report, repaired):
        digest = hashlib.sha256()
        for i, (name, said) in enumerate(repaired):
            digest.update(f"{chr(10) if i else ''}{name}:{said}".encode("utf-8", "replace"))
        yield *report, digest.hexdigest()

    return _conversations(turns, conv, turn, role, text, also, emit, f"{_REPORT}, repaired_sha256 string")
