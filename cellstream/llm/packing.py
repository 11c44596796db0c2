"""Sum-of-squares packing of token sequences into training sequences of fixed capacity.

Pieces are placed from the longest to the shortest.  Each goes into the open sequence whose choice
makes the sum, over all residual gaps, of the squared number of open sequences with that gap
smallest; a new sequence is opened only if the piece fits nowhere.  Keeping the counts of all gaps
low keeps a fitting gap at hand for every later length.

Pieces are dealt at random into groups of about ``GROUP_PIECES`` that are packed independently, so
the work spreads over all tasks; a group of that size wastes less than a thousandth of its room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import text_blocks
from cellstream.llm.bpe import vocabulary_path
from cellstream.llm.fast_bpe import fast_encoder
from cellstream.session import materialize
from cellstream.sources.tables import read_table

CAPACITY = 2048
GROUP_PIECES = 100_000


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; lengths are from 1 to ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_counts = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        there = open_counts[size:]
        # Taking gap g changes the sum by 2 * (count[g - size] - count[g] + 1); full ones don't count.
        change = np.where(there > 0, open_counts[:capacity + 1 - size] - there, capacity + len(lengths))
        gap = int(change.argmin()) + size
        if open_counts[gap]:
            chosen = by_gap[gap].pop()
            open_counts[gap] -= 1
        else:
            chosen, gap = opened, capacity
            opened += 1
        sequence[k], offset[k] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_counts[gap - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut it into pieces of at most ``capacity``.

    Returns the key, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` over the ids as
    little-endian unsigned 32-bit integers, and with ``keep_ids`` the ids themselves.  A null or
    empty text is one piece that holds only the end."""
    close = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            row, piece, length, crc, ids = [], [], [], [], []
            for k, data in enumerate(fast_encoder(path).encode(block.column(text).to_pylist())):
                data += close
                for n, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    row.append(k)
                    piece.append(n)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            n = np.array(piece, np.int64)
            columns = [block.column(key).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(n * capacity),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = [key, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(key, text)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible.

    One row per piece (see ``token_pieces``) with its ``sequence_id`` and ``offset`` there; the
    pieces of a sequence follow each other without gaps from offset 0.  Repeated rows are packed as
    often as they occur.  An empty table gives no rows."""
    pieces = token_pieces(docs, path, capacity, end_id, keep_ids, key, text).withColumn("slot", F.monotonically_increasing_id())
    pieces = materialize(pieces, "token-pieces")
    groups = 1 + pieces.count() // GROUP_PIECES

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"slot": rows["slot"], "sequence_id": (int(group[0]) << 32) + sequence, "offset": offset})

    schema = "slot long, sequence_id long, offset long"
    if keep_ids:
        placed = pieces.select("slot", "length").groupBy(F.pmod(F.xxhash64("slot"), F.lit(groups)).alias("group"))
        return pieces.join(placed.applyInPandas(place, schema), "slot").drop("slot")
    names = [c for c in pieces.columns if c != "slot"]

    def place_all(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = place(group, rows)
        return rows[names].assign(sequence_id=found["sequence_id"], offset=found["offset"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "slot")
    grouped = pieces.groupBy(F.pmod(F.xxhash64("slot"), F.lit(groups)).alias("group"))
    return grouped.applyInPandas(place_all, kept + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
