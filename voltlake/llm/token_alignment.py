"""Alignment of two tokenizers' tokens over the same text.

Tokens of both are links if their bytes overlap, and a cut is where tokens of
both end together. All texts of a batch are merged in lockstep: one vector holds
a position in the tokens of either side for every stretch of text, and each step
emits one link a stretch and moves all of them on.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from voltlake.llm.byte_tokens import byte_encoding
from voltlake.llm.storage import small_batches, stored

STRETCH = 256  # tokens of the first side that one position passes, at least
BATCH_BYTES = 4_000_000  # text that is aligned at once, unless one text is longer
BLOCK_PAIRS = 500_000  # distinct id pairs of the texts whose counts are looked up together

COLUMNS = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "block long, pairs array<long>, times array<int>")


@lru_cache(maxsize=2)
def piece_encoding(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The ``sentencepiece`` model in a file and the bytes of every id."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return model, [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
                   for k, piece in enumerate(pieces)]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, stretch: int = STRETCH):
    """Links and cuts of two token sequences over the same bytes, given where
    their tokens end: positions ``a`` and ``b`` of every linked pair, and for each
    side whether a cut follows the token."""
    starts = np.arange(0, len(a_ends), stretch)
    while True:  # move each start on to the next cut
        before = np.searchsorted(b_ends, a_ends[starts - 1])
        late = (b_ends[before] != a_ends[starts - 1]) & (starts > 0)
        if not late.any():
            break
        starts = np.unique(starts + late)
        starts = starts[starts < len(a_ends)]
    a, b = starts.copy(), np.where(starts > 0, before + 1, 0)
    stop = np.append(starts[1:], len(a_ends))
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    links_a, links_b = [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_cut[a[both]] = True
        b_cut[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), a_cut, b_cut
    return np.concatenate(links_a), np.concatenate(links_b), a_cut, b_cut


class Aligned:
    """Tokens of some texts by both tokenizers, one text after the other, with
    their links and cuts. A text that is empty, or that the second tokenizer
    changes, has no tokens."""

    def __init__(self, texts: list[str], a_path: str, b_path: str):
        encoding, self.a_bytes = byte_encoding(a_path)
        model, self.b_bytes = piece_encoding(b_path)
        a_ids, b_ids = [], []
        for text, ids in zip(texts, model.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            same = text and b"".join(map(self.b_bytes.__getitem__, ids)) == spaced.encode()
            a_ids.append(encoding.encode_ordinary(spaced) if same else [])
            b_ids.append(ids if same else [])
        self.a_counts = np.array([len(ids) for ids in a_ids], np.int64)
        self.b_counts = np.array([len(ids) for ids in b_ids], np.int64)
        self.a = np.fromiter(chain.from_iterable(a_ids), np.int64, self.a_counts.sum())
        self.b = np.fromiter(chain.from_iterable(b_ids), np.int64, self.b_counts.sum())
        a_sizes, b_sizes = (np.array([len(token) for token in table], np.int64)
                            for table in (self.a_bytes, self.b_bytes))
        self.links_a, self.links_b, self.a_cut, self.b_cut = merge_in_lockstep(
            np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))
        self.text_of_a = np.repeat(np.arange(len(texts)), self.a_counts)

    def per_text(self, a: np.ndarray) -> np.ndarray:
        """How many of the given positions or marks in ``a`` each text has."""
        return np.bincount(self.text_of_a[a], minlength=len(self.a_counts))

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions after the last token of each group, on both sides."""
        return np.flatnonzero(self.a_cut) + 1, np.flatnonzero(self.b_cut) + 1

    def group_texts(self) -> Iterator[bytes]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``, ids in decimal."""
        a_cuts, b_cuts = self.cuts()
        a_group = np.cumsum(self.a_cut) - self.a_cut
        b_group = np.cumsum(self.b_cut) - self.b_cut
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + np.append(0, b_cuts)[a_group]] = _decimals(
            len(self.a_bytes), b"|")[2 * self.a + self.a_cut]
        words[np.arange(len(self.b)) + a_cuts[b_group]] = _decimals(
            len(self.b_bytes), b";")[2 * self.b + self.b_cut]
        ends = np.cumsum(self.a_counts + self.b_counts).tolist()
        for start, end in zip([0, *ends], ends, strict=False):
            yield b"".join(words[start:end].tolist())[:-1]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct id pairs of every text: how many, which (A id * number of
        B ids + B id), and how many links each stands for."""
        size = len(self.a_bytes) * len(self.b_bytes)
        keys = self.a[self.links_a] * len(self.b_bytes) + self.b[self.links_b]
        keys, times = np.unique(self.text_of_a[self.links_a] * size + keys, return_counts=True)
        return np.bincount(keys // size, minlength=len(self.a_counts)), keys % size, times


@lru_cache(maxsize=4)
def _decimals(size: int, last: bytes) -> np.ndarray:
    """Every id in decimal, followed by a comma or, at a cut, by ``last``."""
    return np.array([b"%d%b" % (k, end) for k in range(size) for end in (b",", last)], object)


def _parts(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of at most ``BATCH_BYTES`` characters, or a longer one."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BATCH_BYTES:
            yield slice(start, k)
            start = k
            size = 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                    pa.array(values, kind))


def _aligned_parts(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str):
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for part in _parts(texts):
            yield (batch.column("doc_id").slice(part.start, part.stop - part.start),
                   Aligned(texts[part], a_path, b_path))


def _align(a_path: str, b_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _aligned_parts(batches, a_path, b_path):
            groups = found.per_text(found.a_cut)
            a_starts, b_starts = (np.repeat(np.cumsum(counts) - counts, groups)
                                  for counts in (found.a_counts, found.b_counts))
            a_cuts, b_cuts = found.cuts()
            yield pa.RecordBatch.from_arrays(
                [ids, _lists(found.a, found.a_counts, pa.int32()),
                 _lists(found.b, found.b_counts, pa.int32()),
                 _lists(a_cuts - a_starts, groups, pa.int32()),
                 _lists(b_cuts - b_starts, groups, pa.int32())],
                ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])
    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokens of every row of ``docs`` (``doc_id``, ``text``) by a byte-level
    ``tokenizers`` file and by a ``sentencepiece`` model, and where they end
    together: group k ends after ``a_cuts[k]`` and ``b_cuts[k]`` tokens.

    Both read the text after one space, and take special tokens in it for plain
    text. Null and empty texts, and texts whose bytes the second tokenizer changes,
    have no tokens. Repeated rows and null ids are rows like any others, an empty
    table gives an empty result, and other columns are ignored.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _align(a_path, b_path), f"doc_id {dict(docs.dtypes)['doc_id']}, a_ids array<int>, "
        "b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def _link(a_path: str, b_path: str):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for ids, found in _aligned_parts(batches, a_path, b_path):
            distinct, pairs, times = found.pairs()
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in found.group_texts()]
            blocks = block + np.cumsum(distinct) // BLOCK_PAIRS
            block = int(blocks[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.a_counts), pa.array(found.b_counts),
                 pa.array(found.per_text(found.a_cut)), pa.array(found.per_text(found.links_a)),
                 pa.array(digests, pa.string()), pa.array(blocks),
                 _lists(pairs, distinct, pa.int64()), _lists(times, distinct, pa.int32())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "times"])
    return link


def _rate(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the pairs of one block of texts in the counts of its pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    known, documents, best = (counts[name].to_numpy()[order] for name in ("pair", "documents", "best"))
    lists = texts["pairs"].combine_chunks()
    at = np.searchsorted(known, lists.flatten().to_numpy())
    times = texts["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    n_best, count_sum = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    np.add.at(n_best, row, times * best[at])
    np.add.at(count_sum, row, times * documents[at])
    texts = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column(
        "n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)).append_column(
        "groups_sha256", texts["groups_sha256"])
    return texts


def rate_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the tokens of every row of ``docs`` agree with the rest of the corpus.

    A pair of linked ids counts in how many rows it is linked. ``n_best`` links of
    a text have the highest count of their A id, ties included, and ``count_sum``
    adds up the counts of all its links. ``groups_sha256`` is a digest of the
    aligned groups. Odd rows are treated as in ``align_tokens``; without tokens all
    numbers are 0 and the digest is empty.

    The pairs of some hundred texts are looked up together, as one block: each
    block gets the counts of its own pairs only, however many the corpus has.
    """
    small_batches(docs.sparkSession)
    b_size = len(piece_encoding(b_path)[1])
    id_type = dict(docs.dtypes)["doc_id"]
    linked = stored(docs.select("doc_id", "text").mapInArrow(
        _link(a_path, b_path), f"doc_id {id_type}, {COLUMNS}"))
    in_block = stored(linked.select("block", F.explode("pairs").alias("pair"))
                      .groupBy("block", "pair").agg(F.count(F.lit(1)).alias("documents")))
    same_a = Window.partitionBy(F.expr(f"pair div {b_size}"))
    counts = (in_block.groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("best", (F.col("documents") == F.max("documents").over(same_a)).cast("long")))
    wanted = in_block.select("block", "pair").join(counts, "pair")
    return linked.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        _rate, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
        "n_best long, count_sum long, groups_sha256 string")


def corpus_token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return rate_links(spark.read.parquet(f"{base_dir}/documents.parquet"),
                      os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
