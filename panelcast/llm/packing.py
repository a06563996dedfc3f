"""Packing tokenised documents into training sequences of fixed length by best-two-fit.

Every document becomes its token ids and one end id. Only documents longer than
a sequence are cut. A sequence is filled greedily with the longest piece that
fits; then its smallest piece is replaced by two unpacked pieces if they fill
the larger gap more tightly.

Only lengths are packed, not texts. Pieces are dealt at random into blocks that
one task packs in memory; each block wastes at most part of one sequence more
than a single run would. An empty or null text is one end id. Repeated rows are
packed each by itself. An empty table gives no rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.bpe import encoded_words
from panelcast.llm.frames import written
from panelcast.llm.textarrays import sliced

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that one task packs together, on average.
BLOCK_PIECES = 50_000

_PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: number, first token, length and CRC-32 of the ids as little-endian 32-bit words.

    With ``with_ids`` the ids themselves come too.
    """
    taken = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))

    def cut(batches):
        for batch in batches:
            for part, texts in sliced(batch.column(1)):
                ids, bounds = encoded_words(vocabulary).of(texts)
                out = {n: [] for n in ("row", "piece", "start", "length", "ids_crc32", "ids")}
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    whole = np.append(ids[a:b], END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), size)):
                        chunk = whole[start : start + size]
                        for name, value in (("row", part.start + row), ("piece", piece), ("start", start),
                                            ("length", len(chunk)), ("ids_crc32", zlib.crc32(chunk.tobytes()))):
                            out[name].append(value)
                        if with_ids:
                            out["ids"].append(chunk.astype(np.int32))
                columns = [batch.column(0).take(pa.array(out["row"], pa.int64())), pa.array(out["piece"], pa.int32()),
                           *(pa.array(out[n], pa.int64()) for n in ("start", "length", "ids_crc32"))]
                names = [key, "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(out["ids"], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    added = StructType.fromDDL(_PIECE + ", ids array<int>" * with_ids)
    return taken.mapInArrow(cut, StructType([*taken.schema.fields[:1], *added.fields]))


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece, packed by best-two-fit."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(size + 1), side="right")
    left = np.diff(ends, prepend=0).tolist()  # unpacked pieces of each length
    ends = ends.tolist()
    there = 0  # bit i is set while a piece of length i is unpacked
    for length, count in enumerate(left):
        there |= bool(count) << length
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(length: int) -> None:
        nonlocal there
        left[length] -= 1
        if not left[length]:
            there &= ~(1 << length)

    def give_back(length: int) -> None:
        nonlocal there
        left[length] += 1
        there |= 1 << length

    def two_for(gap: int, least: int) -> tuple[int, int] | None:
        """Two unpacked pieces that fill more than ``least`` of ``gap``, as much as can be."""
        best, pair = least, None
        first = longest(gap - 1)
        while first > 0 and 2 * first > best:
            second = longest(min(first, gap - first))
            if second == first and left[first] < 2:
                second = longest(first - 1)
            if second > 0 and first + second > best:
                best, pair = first + second, (first, second)
                if best == gap:
                    break
            first = longest(first - 1)
        return pair

    number = 0
    while there:
        own, gap = [], size
        while (length := longest(gap)) > 0:
            take(length)
            own.append(length)
            gap -= length
        if gap and len(own) > 1:
            smallest = own[-1]
            pair = two_for(gap + smallest, smallest)
            if pair:
                own.pop()
                for length in pair:
                    take(length)
                give_back(smallest)
                own += pair
        at = 0
        for length in own:
            ends[length] -= 1
            piece = order[ends[length]]
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``. ``pieces`` is read twice, so pass a written table."""
    blocks = max(1, round(pieces.count() / block_pieces))
    names = pieces.columns
    # Spread by content, so that every block gets the same mix of lengths and a rerun the same pieces.
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*names[:2]), F.lit(blocks)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(n, "ascending") for n in names[:5]])
        sequence, offset = best_two_fit(table.column("length").to_numpy(), size)
        block = table.column("_block")[0].as_py()
        return (table.drop_columns(["_block"]).append_column("sequence_id", pa.array(sequence * blocks + block))
                .append_column("offset", pa.array(offset)))

    placed = StructType().add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_block").applyInArrow(pack, StructType([*pieces.schema.fields, *placed.fields]))


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: one row per piece with its sequence and offset."""
    return packed(written(token_pieces(docs, vocabulary, key, text, size), "token-pieces"), size)


def sequences(docs: DataFrame, vocabulary: str, placed: DataFrame, key: str = "doc_id", text: str = "text",
              size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every packed sequence, in order."""
    ids = token_pieces(docs, vocabulary, key, text, size, with_ids=True).select(key, "piece", "ids")
    return (placed.select(key, "piece", "sequence_id", "offset").join(ids, [key, "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.flatten("pieces.ids").alias("ids")))
