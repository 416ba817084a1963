-- Rule-based thermal class, hotspot and contribution scores of valid packets.
WITH valid AS (
  SELECT * FROM packets
  WHERE vehicle_id IS NOT NULL AND length(trim(vehicle_id)) > 0 AND "timestamp" IS NOT NULL
    AND soc BETWEEN 0 AND 100 AND voltage BETWEEN 0 AND 150
    AND battery_temp BETWEEN -20 AND 120
    AND (controller_temp IS NULL OR controller_temp BETWEEN -20 AND 140)
    AND (motor_temp IS NULL OR motor_temp BETWEEN -20 AND 160)
    AND (speed IS NULL OR speed BETWEEN 0 AND 150)
    AND (odometer_km IS NULL OR odometer_km >= 0)
), t AS (
  SELECT packet_id, vehicle_id, "timestamp", battery_temp AS vbt,
         coalesce(controller_temp, battery_temp + 8) AS vct,
         coalesce(motor_temp, battery_temp + 15) AS vmt, voltage AS vbv, soc
  FROM valid
), c AS (
  SELECT *, (vbt >= 48 OR vmt >= 90 OR vct >= 70 OR (soc < 10 AND vbv < 48)) AS is_critical
  FROM t
)
SELECT packet_id, vehicle_id, "timestamp", is_critical,
       CASE WHEN is_critical THEN 0.98 ELSE 0.02 END AS p_critical,
       CASE WHEN vbt >= 50 THEN 'pack' WHEN vmt >= 85 THEN 'motor'
            WHEN vct >= 68 THEN 'inverter' WHEN soc < 10 AND vbv < 48 THEN 'cells'
            WHEN is_critical THEN 'drivetrain' ELSE 'nominal' END AS hotspot,
       round(least(0.6, greatest(0.0, vbt / 60.0 * 0.35)), 3) AS c_vbt,
       round(least(0.5, greatest(0.0, vmt / 110.0 * 0.25)), 3) AS c_vmt,
       round(least(0.4, greatest(0.0, vct / 80.0 * 0.18)), 3) AS c_vct,
       round(least(0.3, greatest(0.0, (60.0 - vbv) / 20.0 * 0.12)), 3) AS c_vbv,
       round(least(0.25, greatest(0.0, (100.0 - soc) / 100.0 * 0.10)), 3) AS c_soc
FROM c
