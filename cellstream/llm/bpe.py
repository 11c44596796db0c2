"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

The leaves of a piece's tree hold the merge rank of each pair of neighbouring symbols, every inner
node the minimum of its two children, and a value also carries its position; so the root is always
the leftmost pair of lowest rank.  A merge changes three leaves, each in logarithmic time, and the
piece is done when the root says that no pair can be merged.  Thousands of pieces advance together
as rows of numpy arrays.

Encoding is done once per distinct word and Python worker; the words of a text are then
looked up.  White space separates words and yields no token, so this is exact.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cellstream.llm.blocks import text_blocks
from cellstream.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
NONE = np.iinfo(np.int64).max
CACHED_WORDS = 300_000
# Control characters that Python's split() takes for white space and the tokenizer does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
UNICODE_SPACE = regex.compile(r"[\x09-\x0d\x20\x85\xa0  -     　]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if it
    is printable Latin-1 other than the space, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


class Vocabulary:
    """Symbols, merges and splitting rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters])
        self.last = np.array([ids[c + end] for c in characters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges])
        merged = np.array([ids[a + b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.merged = pairs[order], order, merged
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.lines = regex.compile(split + r"|\n")
        self.bytes = {ord(c): b for b, c in enumerate(characters)}
        self.library = Tokenizer.from_file(path)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of symbol pairs, NONE where they don't merge."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def split_word(self, word: str) -> list[str]:
        """Pieces of a word without white space; special tokens stay whole.

        Beyond the Latin letters, what counts as a letter or number depends on the Unicode version,
        so there the tokenizer's own rules split the word."""
        out: list[str] = []
        for part in self.specials.split(word):
            if part in self.special:
                out.append(part)
            elif part:
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out += [bytes(self.bytes[ord(c)] for c in p).decode("utf-8", "replace") for p, _ in split]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        plain = [w for w in words if "<|" not in w and (w.isascii() or max(w) <= "\u024f")]
        rest = list(set(words).difference(plain))
        lines = unicodedata.normalize("NFC", "\n".join(plain)).lower()
        pieces = self.lines.findall(lines + "\n" if plain else "")
        for word in rest:
            pieces += [*self.split_word(word), "\n"]
        index = {"\n": 0}
        at = np.array([index.setdefault(p, len(index)) for p in pieces], np.int64)
        ids, ends = self.encode_pieces(list(index)[1:])
        counts, begins = np.diff(ends, prepend=[0, 0]), np.concatenate(([0, 0], ends[:-1]))
        sizes = counts[at]
        stops = np.cumsum(sizes)
        data = ids[np.arange(stops[-1] if len(at) else 0) + np.repeat(begins[at] - stops + sizes, sizes)].astype("<u4").tobytes()
        cuts = [0, *(4 * stops[at == 0]).tolist()]
        found = {w: data[i:j] for w, i, j in zip([*plain, *rest], cuts, cuts[1:])}
        return [found[w] for w in words]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where those of each piece end."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(r) for r in raw], np.int64)
        flat = np.frombuffer(b"".join(raw), np.uint8)
        begins = np.cumsum(sizes) - sizes
        whole = np.array([self.special.get(p, -1) if p[:2] == "<|" else -1 for p in pieces], np.int64)
        depths = np.where(whole >= 0, 0, np.ceil(np.log2(np.maximum(sizes, 2))).astype(int))
        counts = np.ones(len(pieces), np.int64)
        parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        for depth in np.unique(depths[depths > 0]):
            rows = np.flatnonzero(depths == depth)
            for part in np.array_split(rows, 1 + (len(rows) << int(depth)) // (1 << 18)):
                ids, counts[part] = self._merge(flat, begins[part], sizes[part], int(depth))
                parts.append((part, ids))
        ends = np.cumsum(counts)
        out = np.empty(ends[-1] if len(ends) else 0, np.int64)
        for part, ids in parts:
            stops = np.cumsum(counts[part])
            out[np.arange(len(ids)) + np.repeat(ends[part] - stops, counts[part])] = ids
        return out, ends

    def _merge(self, flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``2 ** depth`` bytes; their remaining symbols and the number of each."""
        n, width = len(begins), 1 << depth
        column = np.arange(width + 1)
        there = column < sizes[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[there] = self.inner[flat[(begins[:, None] + column)[there]]]
        symbols[np.arange(n), sizes - 1] = self.last[flat[begins + sizes - 1]]
        after = np.minimum(column + 1, width) + np.zeros((n, 1), np.int64)
        after = np.where(column + 1 < sizes[:, None], after, width)  # column `width` is no symbol
        before = column - 1 + np.zeros((n, 1), np.int64)
        tree = np.full((n, 2 * width), NONE, np.int64)
        both = there[:, :-1] & there[:, 1:]
        ranks = self.rank(symbols[:, :-1][both], symbols[:, 1:][both])
        tree[:, width:][both] = np.where(ranks < NONE, (ranks << depth) | np.nonzero(both)[1], NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        alive = there.copy()
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best & (width - 1)
            gone = after[rows, at]
            follow = after[rows, gone]
            prior = before[rows, at]
            merged = self.merged[best >> depth]
            symbols[rows, at] = merged
            alive[rows, gone] = False
            after[rows, at] = follow
            before[rows, follow] = at
            self._set(tree, rows, gone, np.full(len(rows), NONE), depth)
            self._set(tree, rows, at, self.rank(merged, symbols[rows, follow]), depth)
            has = prior >= 0
            some = rows[has]
            self._set(tree, some, prior[has], self.rank(symbols[some, prior[has]], merged[has]), depth)
            rows = rows[tree[rows, 1] < NONE]
        return symbols[alive], alive.sum(1)

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, ranks: np.ndarray, depth: int) -> None:
        """Point update of one leaf per row, and of the nodes above it."""
        width = 1 << depth
        node = np.minimum(at, width - 1) + width
        keep = at < width  # no leaf stands for the missing right neighbour
        value = np.where(ranks < NONE, (ranks << depth) | (at & (width - 1)), NONE)
        tree[rows[keep], node[keep]] = value[keep]
        for _ in range(depth):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class Encoder:
    """Encodes texts word by word, remembering the words it has met."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.ids: dict[str, bytes] = {}

    @staticmethod
    def words(text: str) -> list[str]:
        if any(c in text for c in SEPARATORS):
            return [w for w in UNICODE_SPACE.split(text) if w]
        return text.split()

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the words that are new; forget all others first when too many are held."""
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        new = list(set().union(*texts).difference(self.ids))
        if new:
            self.ids.update(zip(new, self.vocabulary.encode_words(new)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [self.words(t) if t else [] for t in texts]
        self.learn(split)
        look = self.ids.__getitem__
        return [b"".join(map(look, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as a vocabulary without a decoder yields them."""
        tokens = self.vocabulary.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that its words are shared by the tasks that run there."""
    return Encoder(path)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids array<int>`` of every row of ``docs``.

    A null or empty text has no ids.  Repeated rows stay repeated; other columns are left out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found = encoder(path).encode(block.column(text).to_pylist())
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([block.column(key), pa.ListArray.from_arrays(pa.array(ends), values)], [key, "ids"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids array<int>")


def encoded_digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every text, and digests of its ids and of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by single spaces, ``decoded_sha256`` over the
    decoded text in UTF-8.  Null counts as an empty text, which has no tokens."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        numbers = [str(i) for i in range(len(own.vocabulary.tokens))]
        for block in text_blocks(batches, text):
            counts, ids_digests, text_digests = [], [], []
            for data in own.encode(block.column(text).to_pylist()):
                ids = np.frombuffer(data, "<u4")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join([numbers[i] for i in ids.tolist()]).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [block.column(key), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return encoded_digests(read_table(spark, folder, "documents"), vocabulary_path())
