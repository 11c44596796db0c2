"""Packing of texts into training sequences together with the texts most like them.

Texts are spread over shards by the smallest hash of their token pairs, so that two texts land side
by side with the probability of their resemblance; a large group of copies simply runs on into the
next shard.  Each shard holds an inverted index with BM25 weights, whose document frequencies and mean
length come from the whole corpus.  A seed text asks the index for unused neighbours, and the best ones
that fit fill its window.  When none fits, the best one is cut, and its rest is the next seed.

All windows are full but the last of a shard, which is cut into sequences whose lengths are powers of
two, so that no sequence needs padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import mix, text_blocks
from cellstream.session import materialize
from cellstream.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"
CAPACITY = 2048
SHARD_TOKENS = 4 << 20
QUERY_TERMS = 16
K1, B = 1.2, 0.75


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and their ranks; the special token follows them."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if len(ranks) >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit in 16 bits")
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def distinct_terms(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and count of every distinct id of each row, by row and id."""
    keys = (np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) << np.uint64(16)) | ids
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    found = keys[first]
    return (found >> np.uint64(16)).astype(np.int64), (found & np.uint64(0xFFFF)).astype(np.int64), np.diff(first, append=len(keys))


def neighbourhoods(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row the smallest hash of two neighbouring ids; alike rows are likely to share it."""
    pairs = (ids.astype(np.uint64) << np.uint64(16)) | np.append(ids[1:], np.uint16(0))
    pairs[bounds[1:] - 1] = 0xFFFFFFFF  # the last id of a row has no neighbour
    return (np.minimum.reduceat(mix(pairs), bounds[:-1]) >> np.uint64(1)).astype(np.int64)


def encode_corpus(docs: DataFrame, path: str, end_id: int, key: str, text: str) -> DataFrame:
    """Per text its ``ids`` (little-endian, 16 bits each, closed by ``end_id``) and ``place`` in the
    order of the shards; per task one more row, in which ``term_docs`` counts the texts with each id."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(path)
        term_docs = np.zeros(own.n_vocab, np.int64)
        kind = None
        for block in text_blocks(batches, text):
            kind = block.schema.field(key).type
            rows = [np.append(own.encode_to_numpy(t or "", allowed_special="all"), end_id).astype("<u2") for t in block.column(text).to_pylist()]
            bounds = np.cumsum([0, *map(len, rows)])
            ids = np.concatenate(rows)
            term_docs += np.bincount(distinct_terms(ids, bounds)[1], minlength=len(term_docs))
            yield pa.RecordBatch.from_arrays(
                [block.column(key), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(neighbourhoods(ids, bounds)),
                 pa.nulls(len(rows), pa.list_(pa.int64()))], [key, "ids", "place", "term_docs"])
        if kind is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.array([term_docs.tolist()])],
                                             [key, "ids", "place", "term_docs"])

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, ids binary, place long, term_docs array<long>")


class Shard:
    """Inverted index over some texts, and the texts not placed yet."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray, mean_length: float):
        self.lengths = np.diff(bounds)
        row, term, count = distinct_terms(ids, bounds)
        weight = (idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * self.lengths[row] / mean_length))).astype(np.float32)
        self.terms, self.weights, self.bounds = term, weight, np.searchsorted(row, np.arange(len(self.lengths) + 1))
        order = np.argsort(term.astype(np.uint16), kind="stable")
        self.posted, self.posted_weights = row[order], weight[order]
        self.lists = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(self.lengths), bool)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 scores of all texts for the weightiest terms of ``seed``; placed texts have 0."""
        terms, weights = (x[self.bounds[seed]:self.bounds[seed + 1]] for x in (self.terms, self.weights))
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        ranges = [slice(self.lists[t], self.lists[t + 1]) for t in terms.tolist()]
        found = np.bincount(np.concatenate([self.posted[r] for r in ranges]), np.concatenate([self.posted_weights[r] for r in ranges]), len(self.lengths))
        return found * self.unused

    def pack(self, capacity: int) -> np.ndarray:
        """One row (text, start, length, sequence, offset) per piece."""
        pieces: list[tuple[int, int, int, int, int]] = []
        sequence, room, scores, following = 0, capacity, None, 0
        seed, start = -1, 0  # the text to go on with, and its ids placed before
        while True:
            if seed < 0:
                if scores is not None:
                    fitting = scores * (self.lengths <= room)
                    seed = int(fitting.argmax())
                    if fitting[seed] <= 0:
                        seed = int(scores.argmax())
                if scores is None or scores[seed] <= 0:
                    while following < len(self.unused) and not self.unused[following]:
                        following += 1
                    if following == len(self.unused):
                        break
                    seed = following
                self.unused[seed], start = False, 0
                if scores is not None:
                    scores[seed] = 0
            size = min(room, int(self.lengths[seed]) - start)
            pieces.append((seed, start, size, sequence, capacity - room))
            start, room = start + size, room - size
            whole = start == self.lengths[seed]
            if not room:
                sequence, room, scores = sequence + 1, capacity, None
            elif scores is None:
                scores = self.scores(seed)
            if whole:
                seed = -1
        return self.without_padding(np.array(pieces, np.int64).reshape(-1, 5), capacity - room)

    @staticmethod
    def without_padding(pieces: np.ndarray, used: int) -> np.ndarray:
        """Cut a last sequence of ``used`` ids into sequences whose lengths are powers of two."""
        if not used:
            return pieces
        last = int(pieces[-1, 3])
        sizes = [1 << b for b in range(used.bit_length() - 1, -1, -1) if used >> b & 1]
        edges = np.cumsum([0, *sizes])
        out = [pieces[pieces[:, 3] < last]]
        for text, start, size, _, offset in pieces[pieces[:, 3] == last].tolist():
            for k, (low, high) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                a, b = max(low, offset), min(high, offset + size)
                if a < b:
                    out.append(np.array([[text, start + a - offset, b - a, last + k, a - low]]))
        return np.concatenate(out)


def pack_with_neighbours(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 1, keep_ids: bool = False,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts into sequences of ``capacity`` tokens, next to texts that share rare terms.

    One row per piece: the key, ``start`` (ids of its text before it), ``length``, ``ids_crc32`` over
    the ids as little-endian unsigned 32-bit integers, ``doc_tokens`` (ids of the whole text with the
    closing ``end_id``), ``sequence_id``, ``offset`` there, and with ``keep_ids`` the ids.  A null or
    empty text is its end alone.  Repeated rows are packed as often as they occur; an empty table gives
    no rows; other columns are left out.  ``capacity`` is a power of two."""
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    corpus = materialize(encode_corpus(docs, path, end_id, key, text).withColumn("slot", F.monotonically_increasing_id()), "encoded-texts")
    texts = corpus.where("term_docs IS NULL").select(key, "ids", "place", "slot")
    tokens, count = texts.agg(F.coalesce(F.sum(F.octet_length("ids") / 2), F.lit(0.0)), F.count("*")).first()
    # At most one row for each id of the vocabulary.
    counted = corpus.where("term_docs IS NOT NULL").select(F.posexplode("term_docs").alias("id", "n")).where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    idf = np.zeros(1 << 16, np.float32)
    for row in counted.collect():
        idf[row.id] = np.log1p((count - row.n + 0.5) / (row.n + 0.5))
    mean_length = tokens / max(count, 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        keys, rows, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            ids = np.frombuffer(b"".join(rows), "<u2")
            shard = Shard(ids, np.cumsum([0, *(len(r) // 2 for r in rows)]), idf, mean_length)
            begins = np.cumsum(shard.lengths) - shard.lengths
            row, start, length, sequence, offset = shard.pack(capacity).T
            wide = memoryview(ids.astype("<u4")).cast("B")
            cuts = list(zip((4 * (begins[row] + start)).tolist(), (4 * (begins[row] + start + length)).tolist()))
            columns = [pa.concat_arrays(keys).take(pa.array(row)), pa.array(start), pa.array(length), pa.array([zlib.crc32(wide[a:b]) for a, b in cuts], pa.int64()),
                       pa.array(shard.lengths[row]), pa.array(first + sequence), pa.array(offset)]
            first += int(sequence.max()) + 1
            if keep_ids:
                columns.append(pa.array([np.frombuffer(wide[a:b], "<i4") for a, b in cuts], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            sizes = np.cumsum([len(i) // 2 for i in batch.column("ids").to_pylist()])
            at = 0
            while at < batch.num_rows:
                before = int(sizes[at - 1]) if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, before + SHARD_TOKENS - held, "right")))
                part = batch.slice(at, stop - at)
                keys.append(part.column(key))
                rows += part.column("ids").to_pylist()
                held, at = held + int(sizes[stop - 1]) - before, stop
                if held >= SHARD_TOKENS or at < batch.num_rows:
                    yield packed()
                    keys, rows, held = [], [], 0
        if rows:
            yield packed()

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids]
    schema = f"`{key}` {texts.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", ids array<int>" * keep_ids
    shards = 1 + int(tokens) // SHARD_TOKENS
    ordered = texts.repartitionByRange(shards, "place", "slot").sortWithinPartitions("place", "slot")
    return ordered.select(key, "ids").mapInArrow(run, schema)


def neighbour_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens beside related documents."""
    return pack_with_neighbours(read_table(spark, folder, "documents"), ranks_path())
