"""Registry, packet and behaviour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import behaviour, fleet, packets, scoring
from voltlake.plans import inputs
from voltlake.session import cut_lineage
from voltlake.sources import snapshots


def validate_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every packet with its validity and failed fields."""
    return packets.validate_packets(inputs.packets(spark, base_dir))


def _valid(spark, base_dir):
    return packets.valid_packets(inputs.packets(spark, base_dir))


def thermal_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based thermal class, hotspot and scores of valid packets."""
    return packets.thermal_assessment(_valid(spark, base_dir))


def diagnose_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite health score and mode per valid packet."""
    thermal = packets.thermal_assessment(_valid(spark, base_dir))
    return scoring.diagnose(thermal, inputs.registry(spark, base_dir)).drop(
        "p_critical", "hotspot")


def diagnosis_totals(diagnosis: DataFrame) -> DataFrame:
    """Batch totals of a diagnosis: packets and critical packets."""
    return diagnosis.agg(F.count(F.lit(1)).alias("packets"),
                         F.count_if("is_critical").alias("critical_packets"))


def soh_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOH tier, band and slope per registry vehicle."""
    return scoring.soh_assessment(inputs.registry(spark, base_dir))


def knee_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Formula knee onset and cycles to knee per registry vehicle."""
    return scoring.knee_outlook(inputs.registry(spark, base_dir))


def triage_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triage status, remaining life and range per registry vehicle."""
    return fleet.triage(inputs.registry(spark, base_dir), inputs.alerts_table(spark, base_dir))


def fleet_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet counts by status and mean readings."""
    return fleet.fleet_summary(inputs.registry(spark, base_dir))


def search_vehicles(spark: SparkSession, base_dir: str, q: str = "a1", status: str = "all",
                    fleet_name: str = "all", limit: int = 50, offset: int = 10) -> DataFrame:
    """One page of registry search results with the match total."""
    return fleet.search_registry(inputs.registry(spark, base_dir), q, status, fleet_name,
                                 limit, offset)


def lookup_vehicles(spark: SparkSession, base_dir: str, requested: DataFrame) -> DataFrame:
    """Known / has-history flags for a table of requested ids."""
    return fleet.lookup(inputs.registry(spark, base_dir), inputs.oem_table(spark, base_dir),
                        requested)


def cold_start_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback model inputs for every registry vehicle."""
    return fleet.cold_start(inputs.registry(spark, base_dir))


def upsert_fleet_registry(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The registry after merging the newest valid packet per vehicle.

    With ``table``, a folder of registry versions, the merge is done in place:
    it starts from the newest version there (at first from the feed folder's
    registry) and adds one only if packets change anything.
    """
    latest = fleet.latest_packet_state(_valid(spark, base_dir))
    if table is None:
        return fleet.merge_registry(inputs.registry(spark, base_dir), latest)
    before = snapshots.once(spark, table, lambda: inputs.registry(spark, base_dir))
    merged = cut_lineage(fleet.merge_registry(before, latest))
    changed = merged.exceptAll(before.select(*merged.columns))
    return before if changed.isEmpty() else snapshots.replace(merged, table)


def resolve_soh_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOH baseline per vehicle: first reading, registry value or default."""
    reg = inputs.registry(spark, base_dir)
    tel = inputs.oem_table(spark, base_dir)
    order = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("record_id"))
    first = (tel.filter(F.col("vehicle_no").isNotNull() & (F.col("soh") > 0))
             .groupBy(F.col("vehicle_no").alias("id"))
             .agg(F.min_by("soh", order).alias("__first")))
    ids = (reg.select("id").unionByName(
        tel.filter(F.col("vehicle_no").isNotNull()).select(F.col("vehicle_no").alias("id")))
        .distinct())
    reg_soh = reg.select("id", F.col("soh").alias("__reg"))
    joined = ids.join(first, "id", "left").join(reg_soh, "id", "left")
    use_reg = F.col("__reg") > 0
    return joined.select(
        "id",
        F.coalesce(F.col("__first"), F.when(use_reg, F.col("__reg")), F.lit(95.0))
        .alias("baseline_soh"),
        F.when(F.col("__first").isNotNull(), "first_reading")
        .when(use_reg, "registry").otherwise("default").alias("baseline_source"))


def vehicle_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vehicle identity and the feeds that carry it."""
    return fleet.vehicle_universe(inputs.oem_table(spark, base_dir),
                                  inputs.charge_table(spark, base_dir),
                                  inputs.trips_table(spark, base_dir),
                                  inputs.alerts_table(spark, base_dir))


def latest_vehicle_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known non-null value of every reading per vehicle."""
    return fleet.latest_state(inputs.oem_table(spark, base_dir))


def build_vehicle_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state registry built from the four clean feeds."""
    return fleet.build_registry(inputs.oem_table(spark, base_dir),
                                inputs.charge_table(spark, base_dir),
                                inputs.trips_table(spark, base_dir),
                                inputs.alerts_table(spark, base_dir))


def build_vehicle_registry_job(spark: SparkSession, base_dir: str, out_dir: str,
                               jdbc_url: str | None = None, table: str = "vehicles",
                               jdbc_properties: dict | None = None) -> DataFrame:
    """Build the registry, export it to a new folder as JSON and a Parquet snapshot, and
    replace all rows of the registry table in a SQL store when given."""
    reg = build_vehicle_registry(spark, base_dir)
    reg.write.json(f"{out_dir}/registry_json")
    reg.write.parquet(f"{out_dir}/registry_snapshot")
    if jdbc_url:
        (reg.write.mode("overwrite").option("truncate", True)
         .jdbc(jdbc_url, table, properties=jdbc_properties or {}))
    return spark.read.parquet(f"{out_dir}/registry_snapshot")


def _fingerprint(spark, base_dir):
    return behaviour.vehicle_fingerprint(inputs.alerts_table(spark, base_dir),
                                         inputs.trips_table(spark, base_dir),
                                         inputs.oem_table(spark, base_dir))


def vehicle_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """One behaviour row per vehicle."""
    return _fingerprint(spark, base_dir)


def driver_behaviour_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggressiveness and stress scores per vehicle."""
    return behaviour.behaviour_scores(_fingerprint(spark, base_dir))


def health_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """A-D grade from cycle-based SOH less driving penalty and knee outlook."""
    reg = inputs.registry(spark, base_dir).filter(F.col("charge_cycle_count").isNotNull())
    scores = behaviour.behaviour_scores(_fingerprint(spark, base_dir)).select(
        F.col("vehicle_no").alias("id"), "soh_penalty", "aggressiveness")
    outlook = scoring.knee_outlook(reg).select("id", "rul_to_knee")
    joined = reg.join(scores, "id", "left").join(outlook, "id", "left")
    cycles = F.col("charge_cycle_count").cast("double")
    base = F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100.0 - 20.0 * cycles / 1500.0))
    soh = F.greatest(F.lit(0.0), base - F.coalesce(F.col("soh_penalty"), F.lit(0.0)))
    return joined.select("id", soh.alias("soh"), "rul_to_knee", "aggressiveness",
                         scoring.health_grade(soh, F.col("rul_to_knee")).alias("grade"))


def compare_driver_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean SOH of vehicles above and below the median behaviour score."""
    return behaviour.driver_cohorts(_fingerprint(spark, base_dir),
                                    inputs.oem_table(spark, base_dir))


def knee_snapshot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knee-model inputs of every registered vehicle, from vehicles of the fleet
    with a similar number of charge cycles."""
    from voltlake.plans import features, knee
    keys = ["chassis_no", "charge_cycle_count"]
    curves = (knee.capacity_fade_features(spark, base_dir)
              .join(features.enrich_cycles_asof(spark, base_dir), keys, "left"))
    return behaviour.knee_inputs_from_fleet(inputs.registry(spark, base_dir), curves)
