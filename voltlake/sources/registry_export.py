"""The fleet registry as a JSON export, and its way back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import finite
from voltlake.sources.schemas import FLEET_REGISTRY

# Values of registry fields that an export lacks.
REGISTRY_DEFAULTS = {
    "model": "Unknown", "fleet": "NCR Hub", "driver": "Fleet Operator", "soc": 75.0, "soh": 95.0,
    "rul": 1200, "mileage": 110.0, "battery_temp": 32.0, "controller_temp": 40.0,
    "motor_temp": 50.0, "voltage": 75.0, "current": -15.0, "speed": 30.0,
    "charge_cycle_count": 150, "status": "active", "last_ping": "Just now",
}

# Times keep their microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_registry(registry: DataFrame, path: str) -> None:
    """Write the registry as JSON Lines to a new folder; null fields are left out."""
    columns = [f.name for f in FLEET_REGISTRY.fields]
    registry.select(columns).write.option("timestampFormat", TIME_FORMAT).json(path)


def load_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back. Missing, null and non-finite fields take their
    default, and ``defaulted`` names them; empty text and 0 are values."""
    rows = spark.read.schema(FLEET_REGISTRY).option("timestampFormat", TIME_FORMAT).json(path)
    present = {f.name: finite(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
               for f in FLEET_REGISTRY.fields}
    filled = F.array(*[F.when(present[c].isNull(), c) for c in REGISTRY_DEFAULTS])
    return rows.select(
        *[F.coalesce(value, F.lit(REGISTRY_DEFAULTS[c])).alias(c) if c in REGISTRY_DEFAULTS
          else value.alias(c) for c, value in present.items()],
        F.array_compact(filled).alias("defaulted"))
