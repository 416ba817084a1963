"""Exact de-duplication of whole texts by a tree of merged digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import stored

FAN_IN = 16


def merge_digest_runs(digests: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: the largest ``doc_id`` with its check values, and
    the number of rows.

    ``digests`` has ``run`` (0 to ``runs`` - 1), ``digest``, ``doc_id``,
    ``n_bytes`` and ``check``. Each run is first reduced to its distinct
    digests. Every further round merges ``fan_in`` neighbouring runs, sorted
    by digest, until a single run is left. A text that fills a third of the
    corpus is therefore reduced within each run, and no task ever gets more
    of its rows than there are runs in a round.
    """
    merged = digests.groupBy("run", "digest").agg(
        F.max(F.struct("doc_id", "n_bytes", "check")).alias("keeper"),
        F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", "digest")
                  .agg(F.max("keeper").alias("keeper"),
                       F.sum("group_size").alias("group_size")))
    return merged.select("digest", "keeper", "group_size")


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after no change; a null text counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays; rows with
    a null ``doc_id`` lose against any other. If the row that stays is itself
    repeated, every copy of it is marked ``kept``. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(docs.select(
        "doc_id", F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(text).alias("check")))
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    groups = stored(merge_digest_runs(digests, runs, fan_in))
    rows = digests.join(groups, "digest")
    # Equal digests count as equal texts only if length and second hash agree.
    verified = F.assert_true((F.col("n_bytes") == F.col("keeper.n_bytes"))
                             & (F.col("check") == F.col("keeper.check")),
                             "different texts share a digest")
    return rows.where(verified.isNull()).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all columns."""
    kept = (find_exact_duplicates(docs).where("kept")
            .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("copies")))
    rows = docs.select(F.struct("*").alias("row"))
    digest = F.sha2(F.coalesce(F.col("row.text"), F.lit("")), 256)
    found = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                      & (digest == F.col("text_sha256")))
    repeated = found.where("copies > 1").dropDuplicates(["doc_id", "text_sha256"])
    return found.where("copies = 1").unionByName(repeated).select("row.*")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents of the corpus are exact copies, and which one stays."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return find_exact_duplicates(docs)
