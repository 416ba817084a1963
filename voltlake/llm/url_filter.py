"""URL rules without a join: exact membership by a cascade of Bloom filters.

The first filter holds the listed keys. Keys of the corpus that it takes for
listed go into a second filter, listed keys that this takes for those into a
third, and so on until a filter makes no mistake. For every key of the corpus
and the list, the cascade then gives the exact answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import stored

PROBES = 4
MOST_BITS = 2**31  # of one filter; beyond it, filters err more and the cascade has more levels
#: Host and path of a rule, and what happens to URLs below it.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}


def _places(high: np.ndarray, low: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits of each key, from the two halves of its 128-bit hash."""
    step = low.astype(np.uint64) | np.uint64(1)
    at = high.astype(np.uint64) ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for _ in range(PROBES):
        at = (at ^ (at >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + step
        yield (at >> np.uint64(16)) % np.uint64(bits)


@dataclass
class Cascade:
    """Filters as arrays of bytes, and whether the last level made no mistake."""

    levels: list[np.ndarray]

    def holds(self, level: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        bits = self.levels[level]
        found = np.ones(len(high), bool)
        for at in _places(high, low, level, len(bits) * 8):
            found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def listed(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Which keys are listed: the first filter without a key decides."""
        answer, open_ = np.zeros(len(high), bool), np.ones(len(high), bool)
        for level in range(len(self.levels)):
            open_ &= self.holds(level, high, low)
            answer[open_] = level % 2 == 0
        return answer


def _set_bits(level: int, bits: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch.column(c).to_numpy() for c in ("high", "low"))
            at = np.unique(np.concatenate(list(_places(high, low, level, bits))))
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(3)).astype(np.int64)),
                 pa.array((1 << (at & np.uint64(7)).astype(np.int64)))], ["byte", "bit"])
    return fill


def _kept(cascade: Cascade, level: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cascade.holds(level, *(batch.column(c).to_numpy() for c in ("high", "low")))
            yield batch.filter(pa.array(found))
    return keep


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for all keys of both tables (``high``, ``low``).

    Only the filters' bytes reach the driver. Their size follows the number of
    keys they hold and has a fixed limit."""
    form = "high long, low long"
    keys = ["high", "low"]
    inside = stored(listed.select(*keys).distinct())
    outside = universe.select(*keys).distinct()
    cascade, level, count = Cascade([]), 0, inside.count()
    while count:
        # The first filter may err for a hundredth of the corpus, the others for a quarter.
        rate = 0.01 if level == 0 else 0.25
        bits = min(MOST_BITS, 8 * math.ceil((64 + count * -math.log(rate) / math.log(2) ** 2) / 8))
        found = (inside.mapInArrow(_set_bits(level, bits), "byte long, bit long")
                 .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
        filled = np.zeros(bits // 8, np.uint8)
        filled[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
        cascade.levels.append(filled)
        mistaken = outside.mapInArrow(_kept(cascade, level), form)
        if level == 0:  # only what passes the first filter is compared with the list
            mistaken = mistaken.join(inside, keys, "left_anti")
        mistaken = stored(mistaken)
        inside, outside, level, count = mistaken, inside, level + 1, mistaken.count()
    return cascade


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return _lower(host), path


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit("low"), key).alias("low")]


def _mark(cascades: dict[str, Cascade]):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("hashes")
            high, low = (keys.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("high", "low"))
            verdicts = np.full(len(high), None, object)
            for verdict, cascade in cascades.items():
                verdicts[cascade.listed(high, low)] = verdict
            sizes = keys.value_lengths().to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            marks = pa.ListArray.from_arrays(offsets, pa.array(verdicts, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("page_id", "host", "path", "keys")] + [marks],
                ["page_id", "host", "path", "keys", "marks"])
    return mark


def judge_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of
    ``pages`` (``page_id``, ``url``).

    A rule is a host and the start of a path; it also fits all subdomains. The
    longest rule that fits decides, and without one the verdict is
    ``otherwise``, as for a null url or one without a host. An empty table gives
    an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Every domain above the host, with as much of the path as some rule has.
    lengths = F.array(*[F.lit(n) for n in sorted({len(r) - r.index("/") for r in rules})])
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    keyed = stored(parts.withColumn("keys", keys))
    universe = keyed.select(F.explode("keys").alias("key")).distinct().select(*_hashed(F.col("key")))
    listed = spark.createDataFrame(list(rules.items()), "key string, verdict string")
    cascades = {verdict: build_cascade(listed.where(F.col("verdict") == verdict)
                                       .select(*_hashed(F.col("key"))),
                                       universe.unionByName(listed.select(*_hashed(F.col("key")))))
                for verdict in sorted(set(rules.values()))}
    hashes = F.transform("keys", lambda k: F.struct(*_hashed(k)))
    id_type = dict(pages.dtypes)["page_id"]
    marked = keyed.withColumn("hashes", hashes).mapInArrow(
        _mark(cascades), f"page_id {id_type}, host string, path string, keys array<string>, "
                         "marks array<string>")
    fits = F.filter(F.zip_with("keys", "marks", lambda key, mark: F.struct(
        F.length(key).alias("size"), key.alias("rule"), mark.alias("verdict"))),
        lambda rule: rule["verdict"].isNotNull())
    return (marked.withColumn("longest", F.array_max(fits))
            .select("page_id", "host", "path", "longest.rule",
                    F.coalesce("longest.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), RULES)
