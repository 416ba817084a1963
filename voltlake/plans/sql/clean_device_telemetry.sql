-- Typed, de-duplicated, capped device telemetry with calendar columns and codes.
WITH t AS (
  SELECT
    CASE WHEN _id['$oid'] IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE _id['$oid'] END AS record_id,
    upper(regexp_replace(CASE WHEN rn IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE rn END, '\s+', '', 'g')) AS vehicle_no,
    CASE WHEN cn IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE cn END AS chassis_no,
    CASE WHEN imei IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE imei END AS imei,
    CASE WHEN oem IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE oem END AS oem,
    CASE WHEN mdl IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE mdl END AS model,
    CASE WHEN dm IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE dm END AS drive_mode,
    CASE WHEN vs IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE vs END AS vehicle_status,
    CAST(try_cast(CASE WHEN dts['$date'] IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE dts['$date'] END AS TIMESTAMPTZ) AS TIMESTAMP) AS ts,
    CASE WHEN isfinite(od) THEN od END AS odometer,
    CASE WHEN isfinite(soc) THEN soc END AS soc,
    CASE WHEN isfinite(soh) THEN soh END AS soh,
    CASE WHEN isfinite(dte) THEN dte END AS range_km,
    CASE WHEN isfinite(csp) THEN csp END AS charge_state_pct,
    CASE WHEN isfinite(vbv) THEN vbv END AS battery_voltage,
    CASE WHEN isfinite(vbc) THEN vbc END AS battery_current,
    CASE WHEN isfinite(vbt) THEN vbt END AS battery_temp,
    CASE WHEN isfinite(vct) THEN vct END AS cell_temp,
    CASE WHEN isfinite(vmt) THEN vmt END AS motor_temp,
    CASE WHEN isfinite(lt) THEN lt END AS latitude,
    CASE WHEN isfinite(lng) THEN lng END AS longitude,
    ig,
    CASE WHEN isfinite(gdir) THEN gdir END AS gdir,
    CASE WHEN isfinite(cc) THEN cc END AS cc,
    CASE WHEN isfinite(cp) THEN cp END AS cp
  FROM device_telemetry
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chassis_no, ts ORDER BY record_id) AS rn FROM t) WHERE rn = 1
), q AS (
  SELECT quantile_cont(odometer, 0.25) AS odometer__q1, quantile_cont(odometer, 0.75) AS odometer__q3,
         quantile_cont(soc, 0.25) AS soc__q1, quantile_cont(soc, 0.75) AS soc__q3,
         quantile_cont(soh, 0.25) AS soh__q1, quantile_cont(soh, 0.75) AS soh__q3,
         quantile_cont(battery_voltage, 0.25) AS battery_voltage__q1, quantile_cont(battery_voltage, 0.75) AS battery_voltage__q3,
         quantile_cont(battery_current, 0.25) AS battery_current__q1, quantile_cont(battery_current, 0.75) AS battery_current__q3,
         quantile_cont(battery_temp, 0.25) AS battery_temp__q1, quantile_cont(battery_temp, 0.75) AS battery_temp__q3,
         quantile_cont(cell_temp, 0.25) AS cell_temp__q1, quantile_cont(cell_temp, 0.75) AS cell_temp__q3,
         quantile_cont(motor_temp, 0.25) AS motor_temp__q1, quantile_cont(motor_temp, 0.75) AS motor_temp__q3,
         quantile_cont(charge_state_pct, 0.25) AS charge_state_pct__q1, quantile_cont(charge_state_pct, 0.75) AS charge_state_pct__q3,
         quantile_cont(latitude, 0.25) AS latitude__q1, quantile_cont(latitude, 0.75) AS latitude__q3,
         quantile_cont(longitude, 0.25) AS longitude__q1, quantile_cont(longitude, 0.75) AS longitude__q3
  FROM d
), c AS (
  SELECT d.*,
    CAST(dense_rank() OVER (ORDER BY coalesce(oem, 'Unknown')) - 1 AS INTEGER) AS oem_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(model, 'Unknown')) - 1 AS INTEGER) AS model_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(drive_mode, 'Unknown')) - 1 AS INTEGER) AS drive_mode_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(vehicle_status, 'Unknown')) - 1 AS INTEGER) AS vehicle_status_code
  FROM d
), capped AS (
  SELECT c.vehicle_no, c.chassis_no, c.imei, c.oem, c.model, c.drive_mode, c.vehicle_status, c.ts, c.range_km,
    CASE WHEN c.odometer IS NOT NULL THEN least(greatest(c.odometer, odometer__q1 - 1.5 * (odometer__q3 - odometer__q1)), odometer__q3 + 1.5 * (odometer__q3 - odometer__q1)) END AS odometer,
    CASE WHEN c.soc IS NOT NULL THEN least(100.0, greatest(0.0, least(greatest(c.soc, soc__q1 - 1.5 * (soc__q3 - soc__q1)), soc__q3 + 1.5 * (soc__q3 - soc__q1)))) END AS soc,
    CASE WHEN c.soh IS NOT NULL THEN least(120.0, greatest(0.0, least(greatest(c.soh, soh__q1 - 1.5 * (soh__q3 - soh__q1)), soh__q3 + 1.5 * (soh__q3 - soh__q1)))) END AS soh,
    CASE WHEN c.battery_voltage IS NOT NULL THEN least(greatest(c.battery_voltage, battery_voltage__q1 - 1.5 * (battery_voltage__q3 - battery_voltage__q1)), battery_voltage__q3 + 1.5 * (battery_voltage__q3 - battery_voltage__q1)) END AS battery_voltage,
    CASE WHEN c.battery_current IS NOT NULL THEN least(greatest(c.battery_current, battery_current__q1 - 1.5 * (battery_current__q3 - battery_current__q1)), battery_current__q3 + 1.5 * (battery_current__q3 - battery_current__q1)) END AS battery_current,
    CASE WHEN c.battery_temp IS NOT NULL THEN least(greatest(c.battery_temp, battery_temp__q1 - 1.5 * (battery_temp__q3 - battery_temp__q1)), battery_temp__q3 + 1.5 * (battery_temp__q3 - battery_temp__q1)) END AS battery_temp,
    CASE WHEN c.cell_temp IS NOT NULL THEN least(greatest(c.cell_temp, cell_temp__q1 - 1.5 * (cell_temp__q3 - cell_temp__q1)), cell_temp__q3 + 1.5 * (cell_temp__q3 - cell_temp__q1)) END AS cell_temp,
    CASE WHEN c.motor_temp IS NOT NULL THEN least(greatest(c.motor_temp, motor_temp__q1 - 1.5 * (motor_temp__q3 - motor_temp__q1)), motor_temp__q3 + 1.5 * (motor_temp__q3 - motor_temp__q1)) END AS motor_temp,
    CASE WHEN c.charge_state_pct IS NOT NULL THEN least(greatest(c.charge_state_pct, charge_state_pct__q1 - 1.5 * (charge_state_pct__q3 - charge_state_pct__q1)), charge_state_pct__q3 + 1.5 * (charge_state_pct__q3 - charge_state_pct__q1)) END AS charge_state_pct,
    CASE WHEN c.latitude IS NOT NULL THEN least(greatest(c.latitude, latitude__q1 - 1.5 * (latitude__q3 - latitude__q1)), latitude__q3 + 1.5 * (latitude__q3 - latitude__q1)) END AS latitude,
    CASE WHEN c.longitude IS NOT NULL THEN least(greatest(c.longitude, longitude__q1 - 1.5 * (longitude__q3 - longitude__q1)), longitude__q3 + 1.5 * (longitude__q3 - longitude__q1)) END AS longitude,
    c.ig, c.gdir, c.cc, c.cp, c.oem_code, c.model_code, c.drive_mode_code, c.vehicle_status_code
  FROM c, q
)
SELECT vehicle_no, chassis_no, imei, oem, model, drive_mode, vehicle_status, ts AS "timestamp",
       odometer, soc, soh, range_km, charge_state_pct, battery_voltage, battery_current, battery_temp,
       cell_temp, motor_temp, latitude, longitude, ig, gdir, cc, cp,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) BETWEEN 8 AND 10 OR hour(ts) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak,
       oem_code, model_code, drive_mode_code, vehicle_status_code
FROM capped
