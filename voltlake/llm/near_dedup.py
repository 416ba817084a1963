"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each document gets 125
minimum hashes. Bands of five minima group candidate documents; after that
only the low two bits of every minimum are kept, packed into four integers,
and the share of equal bits, corrected for chance collisions, estimates how
similar two candidates are. Candidates that could reach the threshold are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import small_batches, stored
from voltlake.operators.graph import connected_components
from voltlake.session import cut_lineage

BANDS, ROWS, BITS = 25, 5, 2
COARSE = BANDS * ROWS  # minima of every document
FINE = 1024  # minima of those whose buckets one comparison per member leaves unsettled
LANES = 32  # two-bit minima in a 64-bit integer
PAIRS_PER_DOCUMENT = 300  # so many left to compare are compared at once
FREQUENT = 100  # shingles of so many unsettled documents are counted, not compared

_random = np.random.default_rng(20240229)
_MULTIPLY = _random.integers(1, 2**63, FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _random.integers(0, 2**63, FINE, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_OF_LANE = 0x5555555555555555


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    A-Z is lower-cased and ASCII white space separates words. With fewer
    words, the whole sequence is the one shingle; without words the set is
    empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        shingles = _mix(shingles * _STEP + hashes[k:len(words) - width + 1 + k])
    return np.unique(shingles)


def minima(shingles: np.ndarray, hashes: int = COARSE, block: int = 2048) -> np.ndarray:
    """The smallest value of each hash function over a set, block by block."""
    low = np.full(hashes, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), block):
        values = np.multiply.outer(_MULTIPLY[:hashes], shingles[at:at + block])
        values += _ADD[:hashes, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _STEP + column)
    return keys.view(np.int64)


def pack_bits(low: np.ndarray) -> np.ndarray:
    """The low two bits of the 32-bit minima, 32 of them in each integer."""
    bits = np.zeros(-(-len(low) // LANES) * LANES, np.uint64)
    bits[:len(low)] = (low >> np.uint64(32)) & np.uint64(3)
    shifts = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(bits.reshape(-1, LANES) << shifts, axis=1).view(np.int64)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands, bits = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width)
                low = minima(found) if len(found) else None
                sizes.append(len(found))
                ids.append(None if low is None else xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(None if low is None else band_keys(low))
                bits.append(None if low is None else pack_bits(low))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, longs), pa.array(bits, longs)],
                ["doc_id", "n_shingles", "set_id", "bands", "bits"])
    return sign


def _refine(width: int):
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            lows = [minima(found, FINE, 512) for found in sets]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("root"), pa.array([pack_bits(low) for low in lows], longs),
                 pa.array([band_keys(low[:COARSE]) for low in lows], longs),
                 pa.array([found.view(np.int64) for found in sets], longs)],
                ["doc_id", "root", "fine", "bands", "shingles"])
    return refine


def _unequal(x, y):
    """How many of the 32 packed minima of two integers differ."""
    bits = x.bitwiseXOR(y)
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    return F.bit_count(either.bitwiseAND(F.lit(_LOW_OF_LANE)))


def _similarity(unequal, hashes: int):
    """Similarity estimated from packed bits: the share of equal minima less
    the share that two-bit values have by chance."""
    chance = 2.0 ** -BITS
    return ((1 - unequal / hashes) - chance) / (1 - chance)


def least_estimate(threshold: float, hashes: int = COARSE) -> float:
    """An estimate that a pair at the threshold falls below about once in
    three million times (five standard deviations)."""
    chance = 2.0 ** -BITS
    equal = chance + (1 - chance) * threshold
    return threshold - 5 * math.sqrt(equal * (1 - equal) / hashes) / (1 - chance)


def _confirm(width: int, threshold: float):
    percent = round(100 * threshold)  # whole numbers, so a pair exactly at the threshold counts

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                if of_last is None or a.as_py() != last:
                    last = a.as_py()
                    of_last = shingle_set(last, width)
                other = shingle_set(b.as_py(), width)
                both = len(np.intersect1d(of_last, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(of_last) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _likely(threshold: float, fine: bool):
    """Whether the rows ``l`` and ``r`` can reach the threshold, judged by the
    sizes of their sets, by the few minima that every document has, and then, if
    there are any, by the many and by how many shingles each shares with others."""
    small = F.least("l.n_shingles", "r.n_shingles")
    large = F.greatest("l.n_shingles", "r.n_shingles")
    unequal = sum((_unequal(F.col("l.bits")[k], F.col("r.bits")[k])
                   for k in range(-(-COARSE // LANES))), F.lit(0))
    likely = ((small * 100 >= large * round(100 * threshold))
              & (_similarity(unequal, COARSE) >= least_estimate(threshold, COARSE)))
    if fine:
        unequal = F.aggregate(F.zip_with("l.fine", "r.fine", _unequal), F.lit(0), lambda n, x: n + x)
        likely &= _similarity(unequal, FINE) >= least_estimate(threshold, FINE)
        common = F.least("l.frequent", "r.frequent") + F.least("l.n_rare", "r.n_rare")
        likely &= _enough(common, F.col("l.n_shingles") + F.col("r.n_shingles"), threshold)
    return likely


def _enough(common, total, threshold: float):
    """Whether sets of ``total`` shingles together reach the threshold with
    ``common`` ones in both."""
    percent = round(100 * threshold)
    return common * (100 + percent) >= total * percent


def _sharing(pairs: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``, ``total``) that can have enough shingles in common.
    Only here do the shingles themselves travel: once a pair, not once a bucket."""
    pairs = stored(pairs.groupBy("a", "b").agg(F.min("total").alias("total")))
    common = F.least("l.frequent", "r.frequent") + F.size(F.array_intersect("l.rare", "r.rare"))
    return (pairs.join(shared.alias("l"), F.col("a") == F.col("l.doc_id"))
            .join(shared.alias("r"), F.col("b") == F.col("r.doc_id"))
            .where(_enough(common, F.col("total"), threshold)).select("a", "b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the threshold."""
    pairs = stored(pairs.distinct())
    with_texts = (pairs
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return stored(with_texts.select("a", "b", "text_a", "text_b")
                  .mapInArrow(_confirm(width, threshold), pairs.schema).distinct())


def _pair():
    return [F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"),
            (F.col("l.n_shingles") + F.col("r.n_shingles")).alias("total")]


def _star_pairs(buckets: DataFrame, turn: int, threshold: float, fine: DataFrame | None = None) -> DataFrame:
    """Every member of a bucket with the bucket's centre, another one each turn.
    ``fine`` holds the many minima of the members, if they have any."""
    members = buckets.select("band", F.struct(*[c for c in buckets.columns if c != "band"]).alias("member"))
    if turn == 1:  # the member that has most in common with others links most of them
        order = F.struct(-F.col("member.frequent"), F.col("member.doc_id"))
    else:
        order = F.col("member.doc_id") if turn == 0 else F.xxhash64("member.doc_id", F.lit(turn))
    centres = cut_lineage(members.groupBy("band").agg(F.min_by("member", order).alias("member"))
                          .select("band", "member.*"))
    if fine is not None:
        buckets, centres = buckets.join(fine, "doc_id"), centres.join(fine, "doc_id")
    return (buckets.alias("l").join(centres.alias("r"), (F.col("l.band") == F.col("r.band"))
                                    & (F.col("l.root") != F.col("r.root")) & _likely(threshold, fine is not None))
            .select(*_pair()))


def _all_pairs(buckets: DataFrame, threshold: float, fine: DataFrame) -> DataFrame:
    """All likely pairs of a bucket between members of different groups, each
    only from the first of the buckets that its members share."""
    buckets = buckets.join(fine, "doc_id")
    first = F.array_min(F.array_intersect("l.bands", "r.bands")) == F.col("l.band")
    return (buckets.alias("l").join(buckets.alias("r"), (F.col("l.band") == F.col("r.band"))
                                    & (F.col("l.root") < F.col("r.root"))
                                    & _likely(threshold, True) & first)
            .select(*_pair()))


def _shared_shingles(refined: DataFrame) -> DataFrame:
    """Of the shingles that a document shares with other groups: the number of
    ``frequent`` ones, and the ``rare`` ones themselves. Two documents of different
    groups have no others in common."""
    shingles = refined.select("doc_id", "root", F.explode("shingles").alias("shingle"))
    across = (shingles.groupBy("shingle")
              .agg(F.min("root").alias("first"), F.max("root").alias("last"),
                   (F.count(F.lit(1)) >= FREQUENT).alias("often"))
              .where("first < last").select("shingle", "often"))
    return shingles.join(across, "shingle").groupBy("doc_id").agg(
        F.count_if("often").alias("frequent"),
        F.collect_list(F.when(~F.col("often"), F.col("shingle"))).alias("rare"))


def _unsettled(buckets: DataFrame, groups: DataFrame) -> tuple[DataFrame, int]:
    """The buckets whose members still lie in different groups, and how many
    pairs of members that leaves."""
    named = stored(buckets.drop("root").join(groups, "doc_id", "left")
                   .withColumn("root", F.coalesce("root", "doc_id")))
    sizes = (named.groupBy("band", "root").agg(F.count(F.lit(1)).cast("double").alias("n"))
             .groupBy("band").agg(F.count(F.lit(1)).alias("groups"),
                                  ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
             .where("groups > 1"))
    sizes = cut_lineage(sizes)
    left = sizes.agg(F.sum("pairs")).first()[0] or 0
    return named.join(sizes.select("band"), "band"), left


def find_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``threshold`` or more; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Documents without words are
    linked with nothing. A row with a null ``doc_id`` is only matched with
    documents that have the same set. Rows that repeat a ``doc_id`` with another
    text are compared by each of their texts. An empty table gives an empty result;
    other columns are ignored.

    Equal sets are collapsed first, so copies cost nothing further on, and only
    texts that share a bucket with another are read again. In
    each bucket, members are then compared with one member (a star), not with
    each other, around another centre each turn. When few pairs of members
    are left in different groups, or a turn finds no link, all of those are
    compared, so no link is lost.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select("doc_id", "text")
    id_type = dict(texts.dtypes)["doc_id"]
    signed = stored(texts.mapInArrow(
        _sign(width), f"doc_id {id_type}, n_shingles long, set_id binary, "
                      "bands array<long>, bits array<long>"))
    sets = stored(signed.where("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_id")))
    member = stored(signed.select("doc_id", "n_shingles", "set_id").join(sets, "set_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")))
    firsts = stored(signed.join(sets, (signed["set_id"] == sets["set_id"])
                                & (signed["doc_id"] == sets["first_id"]))
                    .select("doc_id", signed["set_id"], "n_shingles", "bands", "bits").dropDuplicates(["doc_id", "set_id"]))
    buckets = firsts.select("doc_id", "n_shingles", "bits", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    buckets = stored(buckets.join(shared, "band").withColumn("root", F.col("doc_id")))
    texts = stored(texts.join(stored(buckets.select("doc_id").distinct()), "doc_id", "left_semi"))
    links = _confirmed(_star_pairs(buckets, 0, threshold).select("a", "b"), texts, width, threshold)
    groups = connected_components(links, name="doc_id")
    documents = firsts.count()
    few, turn, found = PAIRS_PER_DOCUMENT * documents, 1, True
    while True:
        buckets, pairs = _unsettled(buckets, groups)
        if not pairs:
            break
        if turn == 1:
            left = (texts.join(buckets.select("doc_id", "root").distinct(), "doc_id")
                    .select("doc_id", "root", "text"))
            refined = stored(left.mapInArrow(
                _refine(width), f"doc_id {id_type}, root {id_type}, fine array<long>, "
                                "bands array<long>, shingles array<long>"))
            fine = refined.select("doc_id", "fine", "bands")
            shared = stored(_shared_shingles(refined))
            able = (buckets.join(shared.select("doc_id", "frequent", F.size("rare").alias("n_rare")), "doc_id")
                    .where((F.col("frequent") + F.col("n_rare")) * 100
                           >= F.col("n_shingles") * round(100 * threshold)))
            buckets, pairs = _unsettled(able, groups)
            if not pairs:
                break
        last = pairs <= (few if turn > 1 else documents) or not found
        rest = (_all_pairs(buckets, threshold, fine) if last
                else _star_pairs(buckets, turn, threshold, fine))
        more = _confirmed(_sharing(rest, shared, threshold), texts, width, threshold)
        found = not more.isEmpty()
        if found:
            links = links.unionByName(more)
            groups = connected_components(links, name="doc_id")
        if last:
            break
        turn += 1
    named = member.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    root = F.coalesce("root", "first_id")
    return named.select("doc_id", "n_shingles", root.alias("component_id"),
                        F.col("doc_id").eqNullSafe(root).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each group
    stays, with all its columns."""
    dropped = stored(find_near_duplicates(docs, width, threshold).where("not kept")
                     .select("doc_id").distinct())
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(dropped, F.col("row.doc_id") == F.col("doc_id"), "left_anti")
            .select("row.*"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of corpus documents that share four fifths of their four-word
    shingles, and the document of each group that stays."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return find_near_duplicates(docs, width=4, threshold=0.8)
