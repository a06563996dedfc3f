"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its
encoding. It is found among the vocabulary tokens that end there, which a
suffix automaton lists, as the one that may follow the last token of the prefix
before it. Whether two tokens may stand side by side depends on those two only,
so the ids are read off by following the tokens back from the end. The time
grows with a word's length, however long it is.

Encoding splits at white space first, so each distinct word of a batch is
encoded once. Null text counts as empty and gives no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelcast.llm.frames import map_texts
from panelcast.llm.textarrays import Texts

#: The vocabulary file that jobs use, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Encoded words that a Python process remembers before it forgets those not met lately.
MAX_REMEMBERED = 200_000
#: Parts of words, without punctuation, that it remembers while it encodes new ones.
MAX_PARTS = 20_000
#: Ids of packed words that a process holds before it starts anew.
MAX_PACKED_IDS = 1 << 22

_END = 0x10000  # added to the last character of a word, so that word ends are letters of their own


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordBpe:
    """The encoding of a BPE vocabulary file whose words carry an end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._rules = Tokenizer.from_file(path)
        self._mark = spec["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self._special = re.compile("|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) or r"(?!)")
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self._rank[a, b] = rank
            self._parts.setdefault(whole, (a, b, rank))
        self._endings = ahocorasick.Automaton()
        for token, number in self.ids.items():
            spelt = self._spelt(token.removesuffix(self._mark), token.endswith(self._mark))
            self._endings.add_word(spelt, (len(spelt), number))
        self._endings.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, list[int]] = {}
        self._older: dict[str, list[int]] = {}
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @staticmethod
    def _spelt(letters: str, ends: bool) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + _END) if ends else letters

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether no merge would ever join letters across the boundary of two tokens.

        Undo the merges that made the two tokens, latest first. At each moment
        two pieces touch at the boundary; they would have merged if their pair
        comes before the merge that took either of them away.
        """
        a, b = left, right
        a_gone = b_gone = len(self._rank)
        while True:
            rank = self._rank.get((a, b))
            if rank is not None and rank < a_gone and rank <= b_gone:
                return False
            a_made, b_made = self._parts.get(a), self._parts.get(b)
            if a_made and (not b_made or a_made[2] > b_made[2]):
                a, a_gone = a_made[1], a_made[2]
            elif b_made:
                b, b_gone = b_made[0], b_made[2]
            else:
                return True

    def encode_word(self, letters: str) -> list[int]:
        """Ids of one word, given in the byte letters of the vocabulary."""
        n = len(letters)
        last, since = [-1] * (n + 1), [0] * (n + 1)  # of each prefix, its last token and where that starts
        fits = self._fits
        for end, (size, token) in self._endings.iter(self._spelt(letters, True)):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = (before, token)
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self._side_by_side(before, token)
                if not good:
                    continue
            last[end], since[end] = token, start
        found = []
        while n:
            found.append(last[n])
            n = since[n]
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text: special tokens as such, the rest normalised, split into words and encoded."""
        if not self._special.search(text):
            return self._plain(text)
        found, at = [], 0
        for match in self._special.finditer(text):
            found += self._plain(text[at : match.start()])
            found.append(self.special[match.group()])
            at = match.end()
        return found + self._plain(text[at:])

    def _plain(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self._known) > MAX_PARTS // 2:
            self._known, self._older = {}, self._known
        known, found = self._known, []
        for word in self._words(text):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._older.get(word) or self.encode_word(word)
            found.append(ids)
        return found[0] if len(found) == 1 else [i for ids in found for i in ids]

    def _words(self, text: str) -> list[str]:
        """The normalised words of a text in byte letters."""
        plain = text.isprintable()
        if plain and text.isascii():
            return [text.lower()] if text.isalpha() else self._split.findall(text.lower())
        if plain and max(text) < "\u0250":  # Latin letters, which no normal form changes
            return [w.encode().decode("latin-1").translate(_LETTERS) for w in self._split.findall(text.lower())]
        rules = self._rules
        return [w for w, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(text))]

    def decode(self, ids) -> str:
        """The tokens of the ids, special ones too, joined by spaces."""
        return " ".join(self.tokens[i] for i in ids)


@cache
def bpe_of(path: str) -> WordBpe:
    """The encoder of a file, made once per Python process."""
    return WordBpe(path)


class WordMemory:
    """Remembers what ``make`` gives for a word, over the batches and tasks of a Python process."""

    def __init__(self, make):
        self.make, self.known, self.older = make, {}, {}

    def of(self, texts: Texts) -> tuple[list, np.ndarray]:
        """What ``make`` gives for each distinct word of the texts, and which of these each word is."""
        _, first, place = np.unique(texts.word_hashes(), return_index=True, return_inverse=True)
        if len(self.known) > MAX_REMEMBERED // 2:
            self.known, self.older = {}, self.known
        known, older, make = self.known, self.older, self.make
        found = []
        for word in texts.word_bytes(first):
            value = known.get(word)
            if value is None:
                value = older.get(word)
                known[word] = value = make(word.decode()) if value is None else value
            found.append(value)
        return found, place


class PackedWords:
    """The ids of all words met in a Python process, packed in arrays in the order of their hashes.

    A word takes some thirty bytes, so a process can remember millions and encodes few twice.
    """

    def __init__(self, encode):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of the texts, one after another, and where those of each text begin and end."""
        words, first, place = np.unique(texts.word_hashes(), return_index=True, return_inverse=True)
        if len(self.ids) > MAX_PACKED_IDS:
            self._forget()
        at = np.searchsorted(self.hashes, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != words[inside]
        if new.any():
            found = [self.encode(word.decode()) for word in texts.word_bytes(first[new])]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], words[new])
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
            at = np.searchsorted(self.hashes, words)
        own = at[place]
        sizes = self.sizes[own]
        ends = np.zeros(len(own) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        ids = self.ids[np.repeat(self.begins[own] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[texts.bounds]


@cache
def encoded_words(vocabulary: str) -> PackedWords:
    """The ids of words."""
    return PackedWords(bpe_of(vocabulary).encode)


@cache
def spelt_words(vocabulary: str) -> WordMemory:
    """The number of a word's ids, the ids as decimal text and the tokens as text."""
    bpe = bpe_of(vocabulary)

    def spelt(word: str) -> tuple[int, str, str]:
        ids = bpe.encode(word)
        return len(ids), " ".join(map(str, ids)), bpe.decode(ids)

    return WordMemory(spelt)


def encoded_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the text decoded from them.

    Ids count as decimal numbers joined by one space.
    """

    def digest(texts: Texts, _: pa.RecordBatch) -> dict:
        found, place = spelt_words(vocabulary).of(texts)
        place, bounds = place.tolist(), texts.bounds.tolist()
        out = {"n_tokens": np.zeros(len(texts), np.int64), "ids_sha256": [], "decoded_sha256": []}
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = [x for x in map(found.__getitem__, place[a:b]) if x[0]]
            sizes, ids, words = zip(*own) if own else ((), (), ())
            out["n_tokens"][i] = sum(sizes)
            out["ids_sha256"].append(hashlib.sha256(" ".join(ids).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(" ".join(words).encode()).hexdigest())
        return out

    return map_texts(docs, text, [key], digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the list of its ids."""

    def encode(texts: Texts, _: pa.RecordBatch) -> dict:
        ids, bounds = encoded_words(vocabulary).of(texts)
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))}

    return map_texts(docs, text, [key], encode, "ids array<int>")


def decoded(rows: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row the text that its ids stand for: words in lower case, joined by spaces as the vocabulary marks them."""
    taken = rows.select(key, ids)

    def decode(batches):
        for batch in batches:
            texts = [bpe_of(vocabulary).decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    return taken.mapInArrow(decode, rows.select(key).schema.add("text", "string"))
