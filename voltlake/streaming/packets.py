"""Streaming packet diagnosis, per-vehicle latest sequences and registry
maintenance."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltlake.functions import normalize_id
from voltlake.operators import fleet, packets, scoring
from voltlake.sources.schemas import PACKETS


def read_packet_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Packets landed as Parquet files in arrival order, read as a stream."""
    return (spark.readStream.schema(PACKETS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite the batch's own folder, so a replayed batch replaces its
    earlier output instead of duplicating it."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def diagnose_stream(stream: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str,
                    dedupe_delay: str = "2 days",
                    assess: Callable[[DataFrame], DataFrame] = packets.thermal_assessment):
    """Validate, assess and score packets as they arrive. ``assess`` is the thermal
    rule, or a trained model such as ``FaultModel.assess``.

    Packets delivered twice (same ``packet_id``) are dropped by a
    watermark-bounded de-duplication on arrival time; valid packets go to
    ``out_dir/diagnosis``, invalid ones with reasons to ``out_dir/quarantine``.
    Returns the started query.
    """
    deduped = (stream.withWatermark("received_at", dedupe_delay)
               .dropDuplicatesWithinWatermark(["packet_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = packets.validate_packets(batch)
        valid = checked.filter("is_valid").drop("is_valid", "reasons")
        diag = scoring.diagnose(assess(valid), registry)
        _write_batch(diag, os.path.join(out_dir, "diagnosis"), batch_id)
        _write_batch(checked.filter(~F.col("is_valid")), os.path.join(out_dir, "quarantine"),
                     batch_id)

    return (deduped.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


SEQUENCE_STATE = ("max_ts long, late long, ts array<long>, pid array<long>, "
                  "steps array<array<double>>")
SEQUENCE_OUT = ("vehicle_id string, sequence array<array<double>>, steps int, "
                "last_timestamp timestamp, late_dropped long")


def _sequence_updater(length: int, late_us: int, idle_us: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        vehicle = key[0]
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            max_ts, late, ts, pid, steps = state.get
            kept = list(zip(ts, pid, steps))
        else:
            max_ts, late, kept = None, 0, []
        batch = pd.concat(list(pdfs), ignore_index=True)
        batch = batch.sort_values(["received_us", "packet_id"])
        for row in batch.itertuples(index=False):
            t = int(row.ts_us)
            if max_ts is not None and t < max_ts - late_us:
                late += 1
                continue
            max_ts = t if max_ts is None else max(max_ts, t)
            kept.append((t, int(row.packet_id), [float(row.voltage), float(row.current),
                                                 float(row.battery_temp), float(row.soc)]))
            kept = sorted(kept, key=lambda x: (x[0], x[1]))[-length:]
        state.update((max_ts, late, [k[0] for k in kept], [k[1] for k in kept],
                      [k[2] for k in kept]))
        # A vehicle whose newest reading arrives very late is already idle; its
        # timeout still has to lie after the watermark.
        idle_at = int(max_ts // 1000) + idle_us // 1000
        state.setTimeoutTimestamp(max(idle_at, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({
            "vehicle_id": [vehicle], "sequence": [[k[2] for k in kept]],
            "steps": [len(kept)],
            "last_timestamp": [pd.Timestamp(kept[-1][0], unit="us")],
            "late_dropped": [late]})
    return update


def sequence_stream(stream: DataFrame, out_dir: str, checkpoint: str, length: int = 10,
                    late_hours: int = 24, idle_days: int = 7):
    """Each vehicle's latest ``length`` valid readings in event-time order.

    State per vehicle holds its newest event time, the kept steps and the
    count of packets ignored as late (more than ``late_hours`` before the
    vehicle's newest earlier-received reading). State of a vehicle idle for
    ``idle_days`` of event time is removed. The watermark is on arrival
    time, which never runs backwards, so no packet is dropped before the
    per-vehicle rule sees it.
    """
    base = stream.withWatermark("received_at", "1 minute")
    flagged = base.select(
        "*", F.size(F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(n))
                                       for n, ok in packets.packet_checks()]),
                             lambda x: x.isNotNull())).alias("__bad"))
    valid = flagged.filter(F.col("__bad") == 0).select(
        normalize_id("vehicle_id").alias("vehicle_id"), "packet_id", "received_at",
        F.unix_micros("received_at").alias("received_us"),
        F.unix_micros("timestamp").alias("ts_us"), "voltage",
        F.coalesce("current", F.lit(0.0)).alias("current"), "battery_temp", "soc")
    out = valid.groupBy("vehicle_id").applyInPandasWithState(
        _sequence_updater(length, late_hours * 3600 * 10**6, idle_days * 86400 * 10**6),
        outputStructType=SEQUENCE_OUT, stateStructType=SEQUENCE_STATE,
        outputMode="update", timeoutConf=GroupStateTimeout.EventTimeTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch_id", F.lit(batch_id)), out_dir, batch_id)

    return (out.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(availableNow=True).start())


def latest_sequences(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-vehicle sequences: each vehicle's most recent update."""
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("sequence", "steps", "last_timestamp", "late_dropped"),
                          "batch_id").alias("s"))
            .select("vehicle_id", "s.sequence", "s.steps", "s.last_timestamp",
                    "s.late_dropped"))


def registry_stream(stream: DataFrame, base_registry_path: str, store: str, checkpoint: str):
    """Keep the fleet registry current from the packet stream.

    Each micro-batch folds its valid packets into the newest-packet-per-
    vehicle table, rebuilds the registry from the base snapshot and that
    table (so the result equals one merge of all packets), and appends the
    batch's telemetry log and maintenance alerts. Every write is keyed by
    batch id, so replaying a batch after a failure rewrites the same
    output.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = spark.read.parquet(base_registry_path)
        valid = packets.valid_packets(batch)
        latest_root = os.path.join(store, "latest_packets")
        prior = _newest_version(spark, latest_root, below=batch_id)
        incoming = fleet.latest_packet_state(valid)
        merged = incoming if prior is None else _newest_of(prior, incoming)
        _write_batch(merged, latest_root, batch_id)
        merged = spark.read.parquet(os.path.join(latest_root, f"batch={batch_id}"))
        registry = fleet.merge_registry(base, merged)
        _write_batch(registry, os.path.join(store, "registry"), batch_id)
        soh = base.select(normalize_id("id").alias("__id"), F.col("soh"))
        log = (valid.withColumn("__id", normalize_id("vehicle_id"))
               .join(soh, "__id", "left")
               .select(F.col("__id").alias("id"), "timestamp", "soc", "soh", "battery_temp",
                       "motor_temp", "voltage", "current", "speed"))
        _write_batch(log, os.path.join(store, "telemetry_log"), batch_id)
        alerts = packets.thermal_assessment(valid).filter("is_critical").select(
            normalize_id("vehicle_id").alias("id"), "timestamp", "hotspot")
        _write_batch(alerts, os.path.join(store, "maintenance_alerts"), batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newest_of(prior: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per vehicle, the newer of two newest-packet rows (time, then id)."""
    both = prior.unionByName(incoming)
    fields = [c for c in both.columns if c != "id"]
    return (both.groupBy("id")
            .agg(F.max_by(F.struct(*fields), F.struct("__ts", "__pid")).alias("r"))
            .select("id", "r.*"))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed (``_SUCCESS``) output folder under ``root``,
    listed through the cluster file system."""
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _newest_version(spark: SparkSession, root: str, below: int) -> DataFrame | None:
    """The output of the newest committed batch before ``below``."""
    ids = [i for i in committed_batches(spark, root) if i < below]
    if not ids:
        return None
    return spark.read.parquet(os.path.join(root, f"batch={ids[-1]}"))


def current_registry(spark: SparkSession, store: str) -> DataFrame:
    reg = _newest_version(spark, os.path.join(store, "registry"), below=1 << 62)
    if reg is None:
        raise FileNotFoundError(f"no registry version under {store}")
    return reg
