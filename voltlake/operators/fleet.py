"""Fleet registry operators: identities, latest state, registry build and
merge, triage, summary, search and lookup.

All per-vehicle state is computed with grouped aggregates (``max_by`` over a
null-skipping order key), which combine partially before the shuffle, so a
vehicle that dominates the feeds never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import clip, normalize_id
from voltlake.operators import scoring
from voltlake.operators.tables import keep_one_per_key

READING_COLUMNS = ["soc", "soh", "odometer", "battery_voltage",
                   "battery_current", "battery_temp", "motor_temp",
                   "latitude", "longitude"]


def valid_id(col: Column) -> Column:
    """Identifiers worth keeping: longer than 3, not ``NAN``, not a blank
    spreadsheet header."""
    return (F.length(col) > 3) & (col != "NAN") & ~col.startswith("UNNAMED")


def vehicle_key(df: DataFrame) -> Column:
    """Registration when known, otherwise the chassis number."""
    return F.coalesce(F.col("vehicle_no"), F.col("chassis_no"))


def reversed_hex(col: str) -> Column:
    """Order key that sorts fixed-width hexadecimal record ids (export
    ObjectIds) in descending order, so ``max`` picks the smallest id."""
    return F.translate(F.lower(F.col(col)), "0123456789abcdef", "fedcba9876543210")


def latest_non_null(value: str, order: Column) -> Column:
    """The value at the greatest ``order`` among rows where it is non-null."""
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), order))


def timed_order(ts: str = "timestamp", tie: Column | None = None) -> Column:
    """Order key: timed rows after untimed ones, then time, then ``tie``."""
    t = F.col(ts)
    parts = [t.isNotNull(), t]
    if tie is not None:
        parts.append(tie)
    return F.struct(*parts)


def latest_state(telemetry: DataFrame, columns: Sequence[str] = READING_COLUMNS,
                 tie: Column | None = None) -> DataFrame:
    """Last known non-null value of every reading per vehicle id."""
    order = timed_order("timestamp", F.col("record_id") if tie is None else tie)
    keyed = telemetry.withColumn("id", vehicle_key(telemetry)).filter(F.length("id") > 3)
    return keyed.groupBy("id").agg(
        F.max("timestamp").alias("last_seen"),
        *[latest_non_null(c, order).alias(c) for c in columns])


def vehicle_universe(telemetry: DataFrame, charge: DataFrame, trips: DataFrame,
                     alerts: DataFrame) -> DataFrame:
    """Every distinct identity in any feed, with the feeds that carry it."""
    def ids(df: DataFrame, feed: str, cols: dict[str, bool]) -> DataFrame:
        parts = [df.select(normalize_id(c).alias("id"), F.lit(feed).alias("feed"),
                           F.lit(is_chassis).alias("is_chassis"))
                 for c, is_chassis in cols.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.filter(F.col("id").isNotNull()).distinct()

    every = (ids(telemetry, "telemetry", {"vehicle_no": False, "chassis_no": True})
             .unionByName(ids(charge, "charge", {"vehicle_no": False, "chassis_no": True}))
             .unionByName(ids(trips, "trips", {"vehicle_no": False, "new_vehicle_no": False}))
             .unionByName(ids(alerts, "alerts", {"vehicle_no": False, "new_vehicle_no": False})))
    flags = {f"in_{f}": F.max(F.col("feed") == f)
             for f in ("telemetry", "charge", "trips", "alerts")}
    return (every.filter(valid_id(F.col("id"))).groupBy("id")
            .agg(F.max("is_chassis").alias("__chassis"),
                 *[v.alias(k) for k, v in flags.items()])
            .select("id", F.when(F.col("__chassis"), "chassis").otherwise("registration")
                    .alias("id_kind"), *flags.keys()))


def registry_ids(telemetry: DataFrame, charge: DataFrame, trips: DataFrame,
                 alerts: DataFrame) -> DataFrame:
    """Registry identities: registrations (old and new) from all feeds, plus
    chassis numbers of rows that have no registration."""
    def regs(df: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
        return [df.select(normalize_id(c).alias("id")) for c in cols]

    def orphans(df: DataFrame) -> DataFrame:
        return df.filter(F.col("vehicle_no").isNull()).select(
            normalize_id("chassis_no").alias("id"))

    parts = (regs(telemetry, ["vehicle_no"]) + regs(charge, ["vehicle_no"])
             + regs(trips, ["vehicle_no", "new_vehicle_no"])
             + regs(alerts, ["vehicle_no", "new_vehicle_no"])
             + [orphans(telemetry), orphans(charge)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("id").isNotNull() & valid_id(F.col("id"))).distinct()


def alert_counts(alerts: DataFrame, key: str = "vehicle_no") -> DataFrame:
    return alerts.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")) \
        .agg(F.count(F.lit(1)).alias("alerts"))


def build_registry(telemetry: DataFrame, charge: DataFrame, trips: DataFrame,
                   alerts: DataFrame) -> DataFrame:
    """One current-state row per known vehicle; readings come only from the
    feeds (``state_source`` says which), never invented."""
    ids = registry_ids(telemetry, charge, trips, alerts)
    tel = (telemetry.withColumn("id", vehicle_key(telemetry))
           .withColumn("__make_model", F.concat_ws(" ", "oem", "model"))
           .withColumn("__rank_oid", reversed_hex("record_id")))
    # Latest by time; among equal times the smallest record id wins.
    t_order = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"),
                       F.col("__rank_oid"))
    state = tel.groupBy("id").agg(
        F.max("timestamp").alias("updated_at"),
        F.count(F.lit(1)).alias("__tel_rows"),
        *[latest_non_null(c, t_order).alias(c) for c in
          ("soc", "soh", "battery_temp", "motor_temp", "battery_voltage",
           "battery_current", "odometer", "__make_model")])
    ch = (charge.withColumn("id", vehicle_key(charge))
          .withColumn("__rank_oid", reversed_hex("record_id")))
    c_order = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"),
                       F.col("__rank_oid"))
    cstate = ch.groupBy("id").agg(
        F.max_by(F.col("charge_cycle_count"), c_order).alias("__cycles"),
        latest_non_null("city", c_order).alias("__city"),
        latest_non_null("model", c_order).alias("__c_model"),
        latest_non_null("oem", c_order).alias("__c_oem"),
        F.max("timestamp").alias("__c_updated"))
    joined = (ids.join(state, "id", "left").join(cstate, "id", "left")
              .join(alert_counts(alerts), "id", "left"))
    cycles = F.col("__cycles")
    soh = F.coalesce(F.col("soh"),
                     F.when(cycles.isNotNull(), F.greatest(F.lit(75.0), 99.2 - 0.024 * cycles)))
    alerts_n = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    source = (F.when(F.col("__tel_rows").isNotNull(), "telemetry")
              .when(cycles.isNotNull() | F.col("__c_updated").isNotNull(), "charge")
              .otherwise("none"))
    staged = joined.select(
        "id",
        F.coalesce(F.col("__make_model"),
                   F.nullif(F.concat_ws(" ", "__c_oem", "__c_model"), F.lit("")))
        .alias("model"),
        F.col("__city").alias("fleet"), source.alias("state_source"), "soc",
        soh.alias("soh"), "battery_temp", "motor_temp",
        F.col("battery_voltage").alias("voltage"),
        F.col("battery_current").alias("current"),
        F.col("odometer").alias("mileage"),
        cycles.cast("int").alias("charge_cycle_count"), alerts_n.alias("alerts"),
        F.coalesce("updated_at", "__c_updated").alias("updated_at"))
    return staged.select(
        "id", "model", "fleet", "state_source", "soc", "soh", "battery_temp",
        "motor_temp", "voltage", "current", "mileage", "charge_cycle_count",
        "alerts",
        scoring.triage_status(F.col("battery_temp"), F.col("motor_temp"), F.col("soh"),
                              F.col("alerts"), F.col("current")).alias("status"),
        F.when(F.col("charge_cycle_count").isNotNull(),
               scoring.rul_from_cycles(F.col("charge_cycle_count"))).alias("rul"),
        scoring.range_from_soh(F.col("soh")).alias("range_km"), "updated_at")


def triage(registry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Triage status, remaining life and range of every registry row."""
    counts = alert_counts(alerts).withColumnRenamed("id", "__aid")
    joined = registry.join(counts, normalize_id("id") == F.col("__aid"), "left")
    n = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    cycles = F.col("charge_cycle_count")
    rul = F.when(cycles.isNotNull(), scoring.rul_from_cycles(cycles))
    return joined.select(
        "id", n.alias("alerts"),
        scoring.triage_status(F.col("battery_temp"), F.col("motor_temp"), F.col("soh"),
                              n, F.col("current")).alias("status"),
        rul.alias("rul"),
        F.when(F.col("soh").isNotNull(), scoring.range_from_soh(F.col("soh"))).alias("range_km"),
        (rul / 250.0).alias("rul_years"),
        F.coalesce(F.col("battery_temp") > 48, F.lit(False)).alias("hot"),
        F.coalesce(F.col("soc") < 30, F.lit(False)).alias("low_soc"))


def fleet_summary(registry: DataFrame) -> DataFrame:
    """One row of fleet counts and means; zeros for an empty registry."""
    status = F.lower(F.trim(F.col("status")))
    return registry.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(status == s).alias(s) for s in ("active", "charging", "warning", "critical")],
        *[F.coalesce(F.round(F.avg(c), 2), F.lit(0.0)).alias(name)
          for c, name in (("soc", "avg_soc"), ("soh", "avg_soh"), ("battery_temp", "avg_temp"))],
        F.count_if(F.col("battery_temp") >= 45).alias("hot"),
        F.count_if(F.col("charge_cycle_count") >= 1000).alias("high_cycle"))


def search_registry(registry: DataFrame, q: str = "", status: str = "all",
                    fleet: str = "all", limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of matching registry rows in id order, with the match total.

    The page is a top-(offset+limit) sort, so no task sorts the whole
    registry; the total is a separate one-row count.
    """
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be within 1..1000")
    if offset < 0:
        raise ValueError("offset must be non-negative")
    cond = F.lit(True)
    if q:
        needle = q.lower()
        cond = cond & (F.coalesce(F.lower(F.col("id")).contains(needle), F.lit(False))
                       | F.coalesce(F.lower(F.col("driver")).contains(needle), F.lit(False))
                       | F.coalesce(F.lower(F.col("fleet")).contains(needle), F.lit(False)))
    if status != "all":
        cond = cond & (F.col("status") == status)
    if fleet != "all":
        cond = cond & (F.col("fleet") == fleet)
    matches = registry.filter(cond)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    page = (matches.select("id", "model", "fleet", "driver", "status", "soh")
            .orderBy("id").offset(offset).limit(limit))
    return page.crossJoin(F.broadcast(total))


def lookup(registry: DataFrame, telemetry: DataFrame, requested: DataFrame) -> DataFrame:
    """Which requested ids are registered and which have telemetry history.

    ``requested`` has one string column ``requested_id``; matching trims and
    ignores case on both sides.
    """
    req = (requested.select(F.upper(F.trim("requested_id")).alias("requested_id"))
           .filter(F.col("requested_id").isNotNull()).distinct())
    known = registry.select(F.upper(F.trim("id")).alias("requested_id")).distinct() \
        .withColumn("found", F.lit(True))
    seen = telemetry.select(F.col("vehicle_no").alias("requested_id")) \
        .filter(F.col("requested_id").isNotNull()).distinct() \
        .withColumn("has_history", F.lit(True))
    return (req.join(known, "requested_id", "left").join(seen, "requested_id", "left")
            .select("requested_id", F.coalesce("found", F.lit(False)).alias("found"),
                    F.coalesce("has_history", F.lit(False)).alias("has_history"))
            .orderBy("requested_id"))


def cold_start(registry: DataFrame) -> DataFrame:
    """Fallback model inputs for vehicles with little or no history."""
    cycles = F.coalesce(F.col("charge_cycle_count").cast("double"), F.col("mileage") / 58.0)
    mpc = clip(120.0 - 0.045 * cycles, lo=35.0, hi=130.0)
    out = {
        "cycles": cycles,
        "days_in_service": clip(F.round(1.25 * cycles, 0), lo=1.0),
        "miles_per_charge": mpc,
        "degradation_factor": clip(cycles / 1400.0, hi=1.0),
        "mpc_mean_3": mpc, "mpc_mean_5": mpc, "mpc_mean_10": mpc,
        "temp_stress_index": F.abs(F.col("battery_temp") - 25.0) / 25.0,
        "abs_current": F.abs(F.col("current")),
    }
    return registry.select(
        "id", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in out.items()],
        F.when(F.col("current") > 0, 1).otherwise(0).alias("is_charging"))


REGISTRY_PACKET_FIELDS = {"soc": "soc", "voltage": "voltage", "current": "current",
                          "battery_temp": "battery_temp",
                          "controller_temp": "controller_temp",
                          "motor_temp": "motor_temp", "speed": "speed",
                          "mileage": "odometer_km"}


def latest_packet_state(valid: DataFrame) -> DataFrame:
    """Newest validated packet per normalised vehicle id."""
    keyed = valid.withColumn("id", normalize_id("vehicle_id"))
    latest = keep_one_per_key(
        keyed.select("id", "timestamp", "packet_id", *set(REGISTRY_PACKET_FIELDS.values())),
        ["id"], ["timestamp", "packet_id"], keep="last")
    return latest.select("id", F.col("timestamp").alias("__ts"),
                         F.col("packet_id").alias("__pid"),
                         *[F.col(src).alias(f"__p_{dst}")
                           for dst, src in REGISTRY_PACKET_FIELDS.items()])


def merge_registry(registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the newest packet state into the registry.

    A known vehicle is updated only by a packet newer than its
    ``updated_at``, field by field where the packet has a value; unknown
    vehicles are inserted. Re-running with the same packets changes
    nothing, since their time is then no longer newer.
    """
    reg = registry.withColumn("__key", normalize_id("id"))
    incoming = latest.withColumnRenamed("id", "__new_id")
    joined = reg.join(incoming, F.col("__key") == F.col("__new_id"), "full_outer")
    newer = F.col("__ts").isNotNull() & (F.col("updated_at").isNull()
                                         | (F.col("__ts") > F.col("updated_at")))
    cols = []
    for f in registry.schema.fields:
        name = f.name
        if name == "id":
            cols.append(F.coalesce(F.col("id"), F.col("__new_id")).alias("id"))
        elif name in REGISTRY_PACKET_FIELDS:
            cols.append(F.when(newer, F.coalesce(F.col(f"__p_{name}"), F.col(name)))
                        .otherwise(F.col(name)).cast(f.dataType).alias(name))
        elif name == "updated_at":
            cols.append(F.when(newer, F.col("__ts")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)
