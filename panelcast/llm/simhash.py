"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few places.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's runs of words. Fingerprints at most three bits apart are linked by meeting
in the middle: each emits every variant within half that distance, and those that
emit the same variant are at most the whole distance apart.

Half of three is one and a half. The odd bit is covered by leaving a third of the
fingerprint out of a variant, each third in turn; each variant then has at most one
of the other bits changed. Fingerprints that meet in such a variant are matched on the
part left out, by looking up the few values that keep them within three bits. So the
work on a group grows with its size, not with its pairs, and no link is lost.

A text of fewer words than a run has is one run. A text without words, or null, has
the fingerprint zero, which is linked like any other. Keys must be unique and not null.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.frames import joined_by_group, written

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints are linked if they differ in at most this many bits.
DISTANCE = 3

#: The parts left out, as first bit and width. No bit may lie in two of them, or a link of one bit in each could be missed.
_PARTS = ((0, 22), (22, 21), (43, 21))
#: Hashes, links and lookups handled at once.
_BLOCK = 1 << 16


def _turned(prints: np.ndarray, places: int) -> np.ndarray:
    return prints if not places else (prints >> np.uint64(places)) | (prints << np.uint64(64 - places))


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    runs = max(1, len(words) - size + 1)
    spans = zip([0, *(ends[: runs - 1] + 1).tolist()], ends[-runs:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", runs)
    counts = np.zeros(64, np.int64)
    for at in range(0, runs, _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's key with its ``fingerprint``, a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(value.as_py(), size) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [key, "fingerprint"])

    taken = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
    return taken.mapInArrow(run, taken.select(key).schema.add("fingerprint", "long"))


def _variants(batches):
    """Each fingerprint with its variants. The part left out is turned to the lowest bits, where its number stands instead."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        found = []
        for part, (turn, width) in enumerate(_PARTS):
            changes = np.append(np.uint64(0), _flips(range(width, 64), 1))
            found.append((_turned(prints, turn) >> np.uint64(width) << np.uint64(width))[:, None] ^ changes | np.uint64(part))
        variants = np.concatenate(found, axis=1)
        owners = np.repeat(prints, variants.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(variants.ravel().view(np.int64)), pa.array(owners.view(np.int64))], ["variant", "print"])


@cache
def _flips(bits: range, number: int) -> np.ndarray:
    """All values with ``number`` of the given bits set."""
    return np.array([sum(1 << bit for bit in chosen) for chosen in combinations(bits, number)], np.uint64)


def _in_company(groups: np.ndarray) -> np.ndarray:
    """Mark the values that equal the one before or after them."""
    company = np.zeros(len(groups), bool)
    same = groups[1:] == groups[:-1]
    company[1:] |= same
    company[:-1] |= same
    return company


def _looked_up(points: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``points`` of all pairs that differ by one of ``changes``."""
    left, right = [], []
    step = max(1, (_BLOCK << 4) // len(changes))
    for at in range(0, len(points), step):
        wanted = points[at : at + step, None] ^ changes
        place = np.minimum(np.searchsorted(points, wanted), len(points) - 1)
        row, column = np.nonzero((points[place] == wanted) & (wanted > points[at : at + step, None]))
        left.append(row + at)
        right.append(place[row, column])
    return np.concatenate(left), np.concatenate(right)


def _meetings(variants: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Linked fingerprints, as rows of two, among those that share a variant; equal variants lie together."""
    links = [np.zeros((0, 2), np.uint64)]
    shared = _in_company(variants)
    variants, prints = variants[shared], prints[shared]
    for part, (turn, width) in enumerate(_PARTS):
        low = np.uint64((1 << width) - 1)
        own = variants & low == part
        if not own.any():
            continue
        whole, owners = _turned(prints[own], turn), prints[own]
        changed = variants[own] & ~low | whole & low
        points, first, member = np.unique(changed, return_index=True, return_inverse=True)
        links.append(np.stack([owners, owners[first][member]], axis=1))
        a, b = _looked_up(points, _flips(range(width), 1))
        links.append(np.stack([owners[first][a], owners[first][b]], axis=1))
        # Three bits that all lie in the part left out: both fingerprints are their own variant.
        plain = np.unique(whole[whole == changed])
        plain = plain[_in_company(plain & ~low)]
        if len(plain):
            a, b = _looked_up(plain, _flips(range(width), 3))
            links.append(np.stack([_turned(plain[a], (64 - turn) % 64), _turned(plain[b], (64 - turn) % 64)], axis=1))
    found = np.concatenate(links)
    distance = np.bitwise_count(found[:, 0] ^ found[:, 1])
    return found[(distance > 0) & (distance <= DISTANCE)]


def _forest(links: np.ndarray) -> np.ndarray:
    """Fewer links that connect the same fingerprints: each to the least one that it reaches."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, least)
        root = root[root]
        if (root == before).all():
            break
    far = root != np.arange(len(nodes))
    return np.stack([nodes[far], nodes[root[far]]], axis=1)


def _whole_groups(batches):
    """Sorted variants and their fingerprints, cut between groups of equal variants; a group may go on over several batches."""
    waiting = []
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)])
        if not rows.size:
            continue
        last = int(np.argmax(rows[0] == rows[0, -1]))
        if last or waiting and waiting[-1][0, -1] != rows[0, 0]:
            yield np.concatenate([*waiting, rows[:, :last]], axis=1)
            waiting = []
        waiting.append(rows[:, last:])
    if waiting:
        yield np.concatenate(waiting, axis=1)


def _links(batches):
    found, size = [], 0

    def connected():
        links = _forest(np.concatenate(found)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    for variants, prints in _whole_groups(batches):
        found.append(_meetings(variants, prints))
        size += len(found[-1])
        if size > _BLOCK << 4:
            yield connected()
            found, size = [], 0
    if found:
        yield connected()


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that connect all fingerprints of a one-column table that are close, directly or through others."""
    variants = prints.mapInArrow(_variants, "variant long, print long")
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(_links, "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal digits and the smallest key that its links reach."""
    printed = written(fingerprints(docs, key, text, size), "fingerprints")
    classes = written(printed.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("rows")), "print-classes")
    roots = components(linked_fingerprints(classes.select("fingerprint"))).toDF("fingerprint", "root")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = written(rooted.join(least, "root").select("fingerprint", "component_id", "rows"), "print-groups")
    return joined_by_group(printed, groups, "fingerprint", "rows").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
