-- Fallback model inputs of every registry vehicle.
WITH c AS (
  SELECT id, battery_temp, current,
         coalesce(CAST(charge_cycle_count AS DOUBLE), mileage / 58.0) AS cycles
  FROM fleet_registry
), m AS (
  SELECT *, CASE WHEN cycles IS NOT NULL
       THEN least(130.0, greatest(35.0, 120.0 - 0.045 * cycles)) END AS mpc FROM c
)
SELECT id, coalesce(cycles, 0.0) AS cycles,
       CASE WHEN cycles IS NULL THEN 0.0 ELSE greatest(1.0, round(1.25 * cycles, 0)) END AS days_in_service,
       coalesce(mpc, 0.0) AS miles_per_charge,
       CASE WHEN cycles IS NULL THEN 0.0 ELSE least(1.0, cycles / 1400.0) END AS degradation_factor,
       coalesce(mpc, 0.0) AS mpc_mean_3, coalesce(mpc, 0.0) AS mpc_mean_5,
       coalesce(mpc, 0.0) AS mpc_mean_10,
       coalesce(abs(battery_temp - 25.0) / 25.0, 0.0) AS temp_stress_index,
       coalesce(abs(current), 0.0) AS abs_current,
       CASE WHEN current > 0 THEN 1 ELSE 0 END AS is_charging
FROM m
