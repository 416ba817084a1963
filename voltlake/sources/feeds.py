"""Reading raw feeds with their explicit schemas.

Feeds arrive as Parquet landings (one file or folder per feed), as JSON
exports of extended-JSON records, or as CSV exports of report workbooks.
All readers prune to the declared schema, so the scan only materialises the
columns a job asks for.
"""

from __future__ import annotations

import csv
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from voltlake.session import cut_lineage, stage_path
from voltlake.sources.schemas import FEED_SCHEMAS


def feed_path(base_dir: str, feed: str) -> str:
    return os.path.join(base_dir, f"{feed}.parquet")


_VERIFIED: set[tuple[int, str]] = set()


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Read one landed feed with its declared schema.

    The first read of a path in a session checks the files' own schema and
    raises a clear error for a missing column instead of producing silent
    nulls; later reads go straight to the declared schema, so no footer is
    read twice.
    """
    schema = FEED_SCHEMAS[feed]
    path = feed_path(base_dir, feed)
    key = (id(spark), path)
    if key not in _VERIFIED:
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"feed {feed!r} lacks required columns {missing}")
        _VERIFIED.add(key)
    return spark.read.schema(schema).parquet(path)


def read_json_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a telemetry or charge feed exported with one JSON record a line.

    Keys outside the schema are dropped at the scan; ``$oid``/``$date``
    objects land as structs and are flattened by the cleaning operators.
    """
    return spark.read.schema(FEED_SCHEMAS[feed]).option("mode", "PERMISSIVE").json(path)


def _earlier(pieces: DataFrame, value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over all earlier pieces of the file: over
    those of the same block, and over the blocks before it."""
    block = Window.partitionBy("file", "block").orderBy("piece")
    blocks = Window.partitionBy("file").orderBy("block")
    before = (Window.unboundedPreceding, -1)
    starts = pieces.groupBy("file", "block").agg(F.sum(value).alias("__own")).select(
        "file", "block", F.coalesce(F.sum("__own").over(blocks.rowsBetween(*before)), F.lit(0)).alias("__start"))
    return (pieces.withColumn("__inside", F.coalesce(F.sum(value).over(block.rowsBetween(*before)), F.lit(0)))
            .join(starts, ["file", "block"])
            .withColumn(total, F.col("__inside") + F.col("__start")).drop("__inside", "__start"))


def split_json_array(spark: SparkSession, path: str) -> DataFrame:
    """The objects of files that are one JSON array each, as ``file`` and ``record``
    (JSON text), in no order. Other values in the array are left out.

    Tasks read the blocks of a file side by side, cut at every closing brace. How
    many quotes stand before a piece tells whether it begins inside a string, and
    how many braces are open there tells which record it belongs to. Both are sums
    over earlier pieces, so no task reads more than some blocks.
    """
    plain = F.regexp_replace("value", r"(?s)\\.", "")  # without escaped characters

    def braces(text: Column) -> Column:
        outside = F.regexp_replace(F.regexp_replace(text, r'"[^"]*"', ""), r'"[^"]*$', "")
        return F.length(F.regexp_replace(outside, r"[^{]+", "")).cast("long")

    stage = stage_path(spark, f"json-{uuid.uuid4().hex}")
    (spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value",
        F.length(F.regexp_replace(plain, r'[^"]+', "")).cast("long").alias("quotes"),
        braces(plain).alias("open_outside"),
        braces(F.regexp_replace(plain, r'^[^"]*("|$)', "")).alias("open_inside"))
     .write.parquet(stage))
    pieces = spark.read.parquet(stage)
    quoted = _earlier(pieces.drop("value"), "quotes", "quotes_before")
    begun = F.col("quotes_before") % 2 == 1
    closes = (F.col("quotes_before") + F.col("quotes")) % 2 == 0
    opened = F.when(begun, F.col("open_inside")).otherwise(F.col("open_outside")) - closes.cast("long")
    nested = _earlier(quoted.select("file", "block", "piece", closes.alias("closes"), opened.alias("opened")),
                      "opened", "open_before")
    ends = F.col("closes") & (F.col("open_before") + F.col("opened") == 0)
    numbered = _earlier(cut_lineage(nested.select("file", "block", "piece", ends.cast("long").alias("ends"))),
                        "ends", "record")
    parts = F.array_sort(F.collect_list(F.struct("piece", "value")))
    text = F.concat(F.array_join(F.transform(parts, lambda part: part["value"]), "}"), F.lit("}"))
    return (pieces.select("piece", "value").join(numbered.select("file", "piece", "record", "ends"), "piece")
            .groupBy("file", "record").agg(text.alias("text"), F.max("ends").alias("ends")).where("ends = 1")
            .select("file", F.regexp_replace("text", r"^[^{]*", "").alias("record")))


def read_json_array(spark: SparkSession, path: str, feed: str, flat: bool = False) -> DataFrame:
    """Read a telemetry or charge feed exported as one JSON array, however large.

    One row per record; keys may come in any order, those that a record lacks or
    that are null are null, and keys outside the schema are left out. ``flat``
    gives record id and time as the text inside their objects.
    """
    records = split_json_array(spark, path)
    rows = records.select(F.from_json("record", FEED_SCHEMAS[feed]).alias("r")).select("r.*")
    if not flat:
        return rows
    return rows.withColumns({"_id": F.col("_id.`$oid`"), "dts": F.col("dts.`$date`")})


def read_report_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the CSV exports of report workbooks in a folder, every cell as text.

    Files are read together with those that have the same header, and the
    groups are unioned by column name, so columns may come in any order and
    may be missing. Cells keep their text, line breaks included; empty ones
    are null. ``source_file`` is the name in a ``source_file=<name>`` folder,
    or else the path of the file.
    """
    names = [f.name for f in FEED_SCHEMAS[feed].fields]
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                         F.monotonically_increasing_id().alias("line"))
    headers = (lines.where("file_block_start = 0").groupBy("file_path")
               .agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list("file_path").alias("files")))
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in names))
    for layout in headers.toLocalIterator():
        present = next(csv.reader([layout["header"]]))
        schema = StructType([StructField(c, StringType()) for c in [*present, "source_file"]])
        cells = (spark.read.schema(schema)
                 .options(header=True, multiLine=True, escape='"', basePath=path)
                 .csv([unquote(f) for f in layout["files"]]))
        out = out.unionByName(cells.select(
            *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in present
              else F.lit(None).cast("string").alias(c) for c in names if c != "source_file"],
            F.coalesce("source_file", "_metadata.file_path").alias("source_file")))
    return out
