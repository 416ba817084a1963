"""voltlake: electric-vehicle fleet and battery analytics on Apache Spark.

Raw telemetry, charge, trip, alert and packet feeds become clean tables,
per-vehicle time-series features, capacity-fade curves with knee points,
rule-based fleet scores and MLlib models, all as DataFrame operators that
partition work by vehicle and let Catalyst plan the joins and aggregates.
"""

__version__ = "0.1.0"
