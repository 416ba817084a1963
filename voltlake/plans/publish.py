"""Writing the results of jobs as tables that other teams read."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import packets
from voltlake.plans import features, fleet, inputs, knee, models, scoring
from voltlake.sources import snapshots


def quarantined_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets that fail a check, with the fields that failed."""
    return packets.validate_packets(inputs.packets(spark, base_dir)).where(~F.col("is_valid"))


def accepted_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets that pass all checks, with defaults filled."""
    return packets.valid_packets(inputs.packets(spark, base_dir))


TABLES = {
    "valid_packets": accepted_packets,
    "packet_quarantine": quarantined_packets,
    "packet_diagnosis": fleet.diagnose_packets,
    "enriched_cycles": features.enrich_cycles_asof,
    "capacity_curves": knee.capacity_fade_curves,
    "capacity_knees": knee.detect_capacity_knee,
    "knee_labels": knee.label_knee_curves,
    "proxy_training": features.proxy_training_tables,
    "soc_training": features.soc_training_table,
    "soh_training": features.soh_training_table,
    "rul_training": features.rul_training_table,
    "range_training": features.range_training_table,
    "fleet_scores": scoring.score_fleet,
    "sequence_scores": models.score_latest_sequences,
    "sequence_quarantine": models.quarantined_sequences,
}


def publish_tables(spark: SparkSession, base_dir: str, out_dir: str,
                   names: Sequence[str] = tuple(TABLES)) -> DataFrame:
    """Write the named tables below ``out_dir`` and report their rows. A run on the
    ``out_dir`` of a stopped one only writes what is not there yet."""
    counts = [(name, snapshots.once(spark, os.path.join(out_dir, name),
                                    lambda name=name: TABLES[name](spark, base_dir)).count())
              for name in names]
    return spark.createDataFrame(counts, "name string, rows long")
