"""Fill-in-the-middle transformation: documents cut at line ends into prefix,
middle and suffix, and reordered so that a model learns to write the middle.

The line ends of a whole batch of texts lie in one learned rank index: straight
segments predict where the k-th line ends, and small stored residuals make the
prediction exact. It takes two bytes a line instead of eight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LARGEST_ERROR = 32_000  # bytes between a segment and the line ends it stands for


class RankIndex:
    """Exact offsets by rank, from straight segments and residuals.

    ``offsets`` rise. A segment grows for as long as one slope keeps all of its
    points within ``error``; the cone of possible slopes only narrows.
    """

    def __init__(self, offsets: np.ndarray, error: int = LARGEST_ERROR):
        ranks, slopes, at = [], [], 0
        while at < len(offsets):
            size, width = 0, 256
            while True:
                rise = offsets[at + 1:at + 1 + width] - offsets[at]
                steps = np.arange(1, len(rise) + 1)
                low = np.maximum.accumulate((rise - error) / steps)
                high = np.minimum.accumulate((rise + error) / steps)
                beyond = np.flatnonzero(low > high)
                size = int(beyond[0]) if len(beyond) else len(rise)
                if len(beyond) or len(rise) < width:
                    break
                width *= 2
            ranks.append(at)
            slopes.append((low[size - 1] + high[size - 1]) / 2 if size else 0.0)
            at += size + 1
        self.ranks = np.array(ranks, np.int64)
        self.slopes = np.array(slopes)
        self.bases = offsets[self.ranks]
        self.residuals = np.zeros(len(offsets), np.int16 if error < 2**15 - 1 else np.int64)
        self.residuals[:] = offsets - self.predict(np.arange(len(offsets)))

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.ranks, ranks, "right") - 1
        steps = ranks - self.ranks[segment]
        return self.bases[segment] + np.floor(self.slopes[segment] * steps).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def _line_ranks(whole: bytes, ends: np.ndarray) -> tuple[RankIndex, np.ndarray, np.ndarray]:
    """An index of all line ends of the texts that stand one after the other in
    ``whole``, and for each text the rank of its start and its number of lines."""
    breaks = np.flatnonzero(np.frombuffer(whole, np.uint8) == ord("\n")) + 1
    offsets = np.union1d(np.append(breaks, 0), ends)
    starts = np.searchsorted(offsets, np.concatenate([[0], ends[:-1]]))
    return RankIndex(offsets), starts, np.searchsorted(offsets, ends) - starts


def _characters(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def _reorder(rate: int, spm_rate: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            draws = np.array([[int(draw[k:k + 8], 16) for k in (0, 8, 16, 24)]
                              for draw in batch.column("draw").to_pylist()])
            ends = np.cumsum([len(text) for text in texts])
            index, starts, lines = _line_ranks(b"".join(texts), ends)
            cuts = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
            cuts = index[starts[:, None] + cuts] - index[starts][:, None]
            rows = []
            for text, (first, last), draw in zip(texts, cuts.tolist(), draws[:, 2:].tolist(), strict=True):
                if not text or any(mark in text for mark in marks) or draw[0] % 100 >= rate:
                    rows.append((text, "plain", None, None))
                    continue
                prefix, middle, suffix = text[:first], text[first:last], text[last:]
                spm = draw[1] % 100 < spm_rate
                parts = ((marks[1], suffix, marks[0], prefix) if spm
                         else (marks[0], prefix, marks[1], suffix))
                rows.append((b"".join((*parts, marks[2], middle)), "spm" if spm else "psm",
                             _characters(prefix), _characters(middle)))
            output, form, prefix_chars, middle_chars = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return reorder


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """The training text ``output`` of every row of ``docs`` (``doc_id``, ``text``).

    A text is cut before two of its ``n`` lines, drawn from ``seed`` and
    ``doc_id``, so a rerun gives the same text. ``rate`` percent of the texts are
    reordered, of these ``spm_rate`` percent with the suffix first (``form``
    "spm", else "psm"). All others stay as they are ("plain", null lengths), and
    so do texts that are null, empty or hold one of the marks. Repeated rows give
    equal rows, a null id draws like an empty one, an empty table gives an empty
    result, and other columns are ignored.
    """
    small_batches(docs.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    drawn = docs.select("doc_id", "text", F.sha2(F.concat(F.lit(f"{seed}:"), key), 256).alias("draw"))
    return drawn.mapInArrow(
        _reorder(rate, spm_rate),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n long, form string, prefix_chars long, "
        "middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The document that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut, with digests of its training text and of the
    document that is rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
