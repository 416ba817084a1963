"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.bpe import spaced_coder
from voltlake.llm.storage import small_batches, stored

SEQUENCE = 1024
END_OF_TEXT = 2
PIECES_PER_PARTITION = 100_000
ROUNDS = 4


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A number of bins that no packing can go below.

    For every k up to half the bin, the dual-feasible function that counts an
    item over ``size`` - k as a whole bin, one under k as nothing and any
    other by its length gives a bound; the largest counts.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    items, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    k = np.arange(size // 2 + 1)
    whole = items[size] - items[size - k]
    below = np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    return int((whole - (-(total[size - k] - below) // size)).max())


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin
    that still has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has room for r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = size, used, used + 1
        bins[item], offsets[item] = chosen, size - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def _cut(path: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = spaced_coder(path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, ids in enumerate(coder.code(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                start, length = 0, n % size or size
                for piece in range(-(-n // size)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((row, piece, start, length, zlib.crc32(part)))
                    start, length = start + length, size
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else (
                [pa.array([], pa.int64())] * 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(columns[0]), *columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def _pack(size: int, turn: int, last: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, size)
        filled = np.bincount(bins, weights=lengths)
        certified = last or len(filled) <= least_bins(lengths, size)
        settled = np.ones(len(lengths), bool) if certified else filled[bins] == size
        number = (turn << 56) + (TaskContext.get().partitionId() << 32) + bins
        table = (table.append_column("sequence_id", pa.array(number, pa.int64()))
                 .append_column("offset", pa.array(offsets, pa.int64()))
                 .append_column("settled", pa.array(settled, pa.bool_())))
        yield from table.to_batches()
    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE,
                per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``size``, in as few sequences as possible.

    Each partition packs its pieces by best-fit decreasing. Where the number
    of sequences equals a lower bound, it cannot be improved and stands. Other
    partitions keep their full sequences and exchange the pieces of the rest,
    which are then packed anew in fewer, newly mixed partitions.
    """
    columns, left, done = pieces.columns, pieces, []
    for turn in range(ROUNDS):
        count = left.count()
        partitions = -(-count // per_partition)
        last = partitions <= 1 or turn == ROUNDS - 1
        kinds = ", ".join(f"`{name}` {kind}" for name, kind in left.select(columns).dtypes)
        packed = stored(left.select(columns).repartition(max(1, partitions))
                        .mapInArrow(_pack(size, turn, last),
                                    f"{kinds}, sequence_id long, offset long, settled boolean"))
        done.append(packed.where("settled").drop("settled"))
        left = packed.where("not settled")
        if last:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    A document is its token ids and an end token. Only one of more than
    ``size`` tokens is cut; its first piece may be shorter than the others. A
    null or empty text is the end token alone. Repeated rows are packed once
    each. An empty table gives an empty result; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)["doc_id"]
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_path, size),
        f"doc_id {id_type}, piece long, start long, length long, ids_crc32 long"))
    full = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() - F.lit(2**62)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return pack_pieces(pieces.where(F.col("length") < size), size).unionByName(full)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
