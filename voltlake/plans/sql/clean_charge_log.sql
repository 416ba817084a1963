-- Typed, de-duplicated, capped charge-cycle log with make and model codes.
WITH t AS (
  SELECT
    CASE WHEN _id['$oid'] IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE _id['$oid'] END AS record_id,
    CASE WHEN cn IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE cn END AS chassis_no,
    upper(regexp_replace(CASE WHEN rn IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE rn END, '\s+', '', 'g')) AS vehicle_no,
    CASE WHEN oem IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE oem END AS oem,
    CASE WHEN mdl IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE mdl END AS model,
    CAST(try_cast(CASE WHEN dts['$date'] IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE dts['$date'] END AS TIMESTAMPTZ) AS TIMESTAMP) AS ts,
    CASE WHEN isfinite("ccc") THEN "ccc" END AS charge_cycle_count,
    CASE WHEN isfinite("cod") THEN "cod" END AS odometer,
    CASE WHEN isfinite("csoc") THEN "csoc" END AS soc_at_charge,
    CASE WHEN isfinite("fsdm") THEN "fsdm" END AS first_service_days,
    CASE WHEN isfinite("mileAvg") THEN "mileAvg" END AS mile_avg,
    CASE WHEN isfinite("mpc") THEN "mpc" END AS miles_per_charge,
    CASE WHEN isfinite("sds") THEN "sds" END AS days_in_service,
    CASE WHEN isfinite("sodcc") THEN "sodcc" END AS start_odometer_charge_cycle,
    CASE WHEN isfinite("sodcmc") THEN "sodcmc" END AS start_odometer_charge_cycle_max,
    CASE WHEN isfinite("sodnmc") THEN "sodnmc" END AS start_odometer_no_charge,
    CASE WHEN city IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE city END AS city
  FROM charge_log
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chassis_no, ts ORDER BY record_id) AS rn FROM t) WHERE rn = 1
), q AS (
  SELECT quantile_cont(charge_cycle_count, 0.25) AS charge_cycle_count__q1, quantile_cont(charge_cycle_count, 0.75) AS charge_cycle_count__q3,
         quantile_cont(odometer, 0.25) AS odometer__q1, quantile_cont(odometer, 0.75) AS odometer__q3,
         quantile_cont(soc_at_charge, 0.25) AS soc_at_charge__q1, quantile_cont(soc_at_charge, 0.75) AS soc_at_charge__q3,
         quantile_cont(first_service_days, 0.25) AS first_service_days__q1, quantile_cont(first_service_days, 0.75) AS first_service_days__q3,
         quantile_cont(mile_avg, 0.25) AS mile_avg__q1, quantile_cont(mile_avg, 0.75) AS mile_avg__q3,
         quantile_cont(miles_per_charge, 0.25) AS miles_per_charge__q1, quantile_cont(miles_per_charge, 0.75) AS miles_per_charge__q3,
         quantile_cont(days_in_service, 0.25) AS days_in_service__q1, quantile_cont(days_in_service, 0.75) AS days_in_service__q3,
         quantile_cont(start_odometer_charge_cycle, 0.25) AS start_odometer_charge_cycle__q1, quantile_cont(start_odometer_charge_cycle, 0.75) AS start_odometer_charge_cycle__q3,
         quantile_cont(start_odometer_charge_cycle_max, 0.25) AS start_odometer_charge_cycle_max__q1, quantile_cont(start_odometer_charge_cycle_max, 0.75) AS start_odometer_charge_cycle_max__q3,
         quantile_cont(start_odometer_no_charge, 0.25) AS start_odometer_no_charge__q1, quantile_cont(start_odometer_no_charge, 0.75) AS start_odometer_no_charge__q3
  FROM d
), c AS (
  SELECT d.*,
    CAST(dense_rank() OVER (ORDER BY coalesce(oem, 'Unknown')) - 1 AS INTEGER) AS oem_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(model, 'Unknown')) - 1 AS INTEGER) AS model_code
  FROM d
), capped AS (
  SELECT c.chassis_no, c.vehicle_no, c.oem, c.model, c.ts,
    CASE WHEN c.charge_cycle_count IS NOT NULL THEN least(greatest(c.charge_cycle_count, charge_cycle_count__q1 - 1.5 * (charge_cycle_count__q3 - charge_cycle_count__q1)), charge_cycle_count__q3 + 1.5 * (charge_cycle_count__q3 - charge_cycle_count__q1)) END AS charge_cycle_count,
    CASE WHEN c.odometer IS NOT NULL THEN least(greatest(c.odometer, odometer__q1 - 1.5 * (odometer__q3 - odometer__q1)), odometer__q3 + 1.5 * (odometer__q3 - odometer__q1)) END AS odometer,
    CASE WHEN c.soc_at_charge IS NOT NULL THEN least(greatest(c.soc_at_charge, soc_at_charge__q1 - 1.5 * (soc_at_charge__q3 - soc_at_charge__q1)), soc_at_charge__q3 + 1.5 * (soc_at_charge__q3 - soc_at_charge__q1)) END AS soc_at_charge,
    CASE WHEN c.first_service_days IS NOT NULL THEN least(greatest(c.first_service_days, first_service_days__q1 - 1.5 * (first_service_days__q3 - first_service_days__q1)), first_service_days__q3 + 1.5 * (first_service_days__q3 - first_service_days__q1)) END AS first_service_days,
    CASE WHEN c.mile_avg IS NOT NULL THEN least(greatest(c.mile_avg, mile_avg__q1 - 1.5 * (mile_avg__q3 - mile_avg__q1)), mile_avg__q3 + 1.5 * (mile_avg__q3 - mile_avg__q1)) END AS mile_avg,
    CASE WHEN c.miles_per_charge IS NOT NULL THEN least(greatest(c.miles_per_charge, miles_per_charge__q1 - 1.5 * (miles_per_charge__q3 - miles_per_charge__q1)), miles_per_charge__q3 + 1.5 * (miles_per_charge__q3 - miles_per_charge__q1)) END AS miles_per_charge,
    CASE WHEN c.days_in_service IS NOT NULL THEN least(greatest(c.days_in_service, days_in_service__q1 - 1.5 * (days_in_service__q3 - days_in_service__q1)), days_in_service__q3 + 1.5 * (days_in_service__q3 - days_in_service__q1)) END AS days_in_service,
    CASE WHEN c.start_odometer_charge_cycle IS NOT NULL THEN least(greatest(c.start_odometer_charge_cycle, start_odometer_charge_cycle__q1 - 1.5 * (start_odometer_charge_cycle__q3 - start_odometer_charge_cycle__q1)), start_odometer_charge_cycle__q3 + 1.5 * (start_odometer_charge_cycle__q3 - start_odometer_charge_cycle__q1)) END AS start_odometer_charge_cycle,
    CASE WHEN c.start_odometer_charge_cycle_max IS NOT NULL THEN least(greatest(c.start_odometer_charge_cycle_max, start_odometer_charge_cycle_max__q1 - 1.5 * (start_odometer_charge_cycle_max__q3 - start_odometer_charge_cycle_max__q1)), start_odometer_charge_cycle_max__q3 + 1.5 * (start_odometer_charge_cycle_max__q3 - start_odometer_charge_cycle_max__q1)) END AS start_odometer_charge_cycle_max,
    CASE WHEN c.start_odometer_no_charge IS NOT NULL THEN least(greatest(c.start_odometer_no_charge, start_odometer_no_charge__q1 - 1.5 * (start_odometer_no_charge__q3 - start_odometer_no_charge__q1)), start_odometer_no_charge__q3 + 1.5 * (start_odometer_no_charge__q3 - start_odometer_no_charge__q1)) END AS start_odometer_no_charge,
    c.city, c.oem_code, c.model_code
  FROM c, q
)
SELECT chassis_no, vehicle_no, oem, model, ts AS "timestamp", charge_cycle_count, odometer, soc_at_charge, first_service_days, mile_avg, miles_per_charge, days_in_service, start_odometer_charge_cycle, start_odometer_charge_cycle_max, start_odometer_no_charge,
       city, oem_code, model_code
FROM capped
WHERE charge_cycle_count >= 0
