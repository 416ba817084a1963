-- The registry after merging the newest valid packet of each vehicle.
WITH valid AS (
  SELECT *, upper(regexp_replace(vehicle_id, '\s+', '', 'g')) AS vid FROM packets
  WHERE vehicle_id IS NOT NULL AND length(trim(vehicle_id)) > 0 AND "timestamp" IS NOT NULL
    AND soc BETWEEN 0 AND 100 AND voltage BETWEEN 0 AND 150
    AND battery_temp BETWEEN -20 AND 120
    AND (controller_temp IS NULL OR controller_temp BETWEEN -20 AND 140)
    AND (motor_temp IS NULL OR motor_temp BETWEEN -20 AND 160)
    AND (speed IS NULL OR speed BETWEEN 0 AND 150)
    AND (odometer_km IS NULL OR odometer_km >= 0)
), latest AS (
  SELECT * FROM (
    SELECT vid, "timestamp" AS ts, soc AS p_soc, voltage AS p_voltage,
           coalesce(current, 0.0) AS p_current, battery_temp AS p_battery_temp,
           controller_temp AS p_controller_temp, motor_temp AS p_motor_temp,
           coalesce(speed, 0.0) AS p_speed, odometer_km AS p_mileage,
           row_number() OVER (PARTITION BY vid ORDER BY "timestamp" DESC, packet_id DESC) AS rn
    FROM valid) WHERE rn = 1
), reg AS (
  SELECT *, upper(regexp_replace(id, '\s+', '', 'g')) AS rkey FROM fleet_registry
), j AS (
  SELECT reg.*, latest.*,
         latest.ts IS NOT NULL AND (reg.updated_at IS NULL OR latest.ts > reg.updated_at) AS newer
  FROM reg FULL OUTER JOIN latest ON reg.rkey = latest.vid
)
SELECT coalesce(id, vid) AS id, model, fleet, driver, status, last_ping, rul, charge_cycle_count,
       CASE WHEN newer THEN coalesce(p_soc, soc) ELSE soc END AS soc,
       soh,
       CASE WHEN newer THEN coalesce(p_mileage, mileage) ELSE mileage END AS mileage,
       CASE WHEN newer THEN coalesce(p_battery_temp, battery_temp) ELSE battery_temp END AS battery_temp,
       CASE WHEN newer THEN coalesce(p_controller_temp, controller_temp) ELSE controller_temp END AS controller_temp,
       CASE WHEN newer THEN coalesce(p_motor_temp, motor_temp) ELSE motor_temp END AS motor_temp,
       CASE WHEN newer THEN coalesce(p_voltage, voltage) ELSE voltage END AS voltage,
       CASE WHEN newer THEN coalesce(p_current, current) ELSE current END AS current,
       CASE WHEN newer THEN coalesce(p_speed, speed) ELSE speed END AS speed,
       CASE WHEN newer THEN ts ELSE updated_at END AS updated_at
FROM j
