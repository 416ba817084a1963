-- Typed alert events from all-text alert report rows.
WITH s AS (
  SELECT DISTINCT
    CASE WHEN vehicle_no IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE vehicle_no END AS vehicle_no,
    CASE WHEN new_vehicle_no IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE new_vehicle_no END AS new_vehicle_no,
    CASE WHEN oem_model IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE oem_model END AS oem_model,
    CASE WHEN date_time IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE date_time END AS date_time,
    CASE WHEN alert_type IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE alert_type END AS alert_type,
    CASE WHEN speed IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE speed END AS speed,
    CASE WHEN soc IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE soc END AS soc,
    CASE WHEN battery_voltage IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE battery_voltage END AS battery_voltage,
    CASE WHEN battery_temp IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE battery_temp END AS battery_temp,
    CASE WHEN gps IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE gps END AS gps,
    CASE WHEN aux_batt_voltage IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE aux_batt_voltage END AS aux_batt_voltage,
    CASE WHEN source_file IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE source_file END AS source_file
  FROM alert_reports
), n AS (
  SELECT *,
    CASE WHEN isfinite(try_cast(trim(speed) AS DOUBLE)) THEN try_cast(trim(speed) AS DOUBLE) END AS n_speed,
    CASE WHEN isfinite(try_cast(trim(soc) AS DOUBLE)) THEN try_cast(trim(soc) AS DOUBLE) END AS n_soc,
    CASE WHEN isfinite(try_cast(trim(battery_voltage) AS DOUBLE)) THEN try_cast(trim(battery_voltage) AS DOUBLE) END AS n_voltage,
    CASE WHEN isfinite(try_cast(trim(battery_temp) AS DOUBLE)) THEN try_cast(trim(battery_temp) AS DOUBLE) END AS n_temp,
    CASE WHEN isfinite(try_cast(trim(aux_batt_voltage) AS DOUBLE)) THEN try_cast(trim(aux_batt_voltage) AS DOUBLE) END AS n_aux,
    coalesce(try_strptime(date_time, '%d-%b-%Y, %H:%M:%S'), try_strptime(date_time, '%d-%b-%Y %H:%M:%S'),
             try_strptime(date_time, '%Y-%m-%d %H:%M:%S'), try_strptime(date_time, '%d/%m/%Y %H:%M'),
             try_strptime(date_time, '%Y-%m-%dT%H:%M:%S'), try_cast(date_time AS TIMESTAMP)) AS ts,
    string_split(trim(gps), ',') AS gps_parts
  FROM s
), g AS (
  SELECT *,
    CASE WHEN len(gps_parts) = 2 AND isfinite(try_cast(trim(gps_parts[1]) AS DOUBLE))
              AND isfinite(try_cast(trim(gps_parts[2]) AS DOUBLE))
         THEN try_cast(trim(gps_parts[1]) AS DOUBLE) END AS latitude,
    CASE WHEN len(gps_parts) = 2 AND isfinite(try_cast(trim(gps_parts[1]) AS DOUBLE))
              AND isfinite(try_cast(trim(gps_parts[2]) AS DOUBLE))
         THEN try_cast(trim(gps_parts[2]) AS DOUBLE) END AS longitude,
    trim(split_part(oem_model, ' ', 1)) AS make,
    CASE WHEN strpos(oem_model, ' ') > 0 THEN trim(substr(oem_model, strpos(oem_model, ' ') + 1)) END AS model
  FROM n
), q AS (
  SELECT
    quantile_cont(n_speed, 0.25) AS s1, quantile_cont(n_speed, 0.75) AS s3,
    quantile_cont(n_soc, 0.25) AS c1, quantile_cont(n_soc, 0.75) AS c3,
    quantile_cont(n_voltage, 0.25) AS v1, quantile_cont(n_voltage, 0.75) AS v3,
    quantile_cont(n_temp, 0.25) AS t1, quantile_cont(n_temp, 0.75) AS t3,
    quantile_cont(n_aux, 0.25) AS a1, quantile_cont(n_aux, 0.75) AS a3
  FROM g
), coded AS (
  SELECT g.*,
    dense_rank() OVER (ORDER BY coalesce(alert_type, 'Unknown')) - 1 AS alert_type_code,
    dense_rank() OVER (ORDER BY coalesce(make, 'Unknown')) - 1 AS make_code,
    dense_rank() OVER (ORDER BY coalesce(model, 'Unknown')) - 1 AS model_code
  FROM g
), capped AS (
  SELECT c.*,
    CASE WHEN n_speed IS NOT NULL
         THEN least(greatest(n_speed, s1 - 1.5 * (s3 - s1)), s3 + 1.5 * (s3 - s1)) END AS speed_c,
    CASE WHEN n_soc IS NOT NULL
         THEN least(100.0, greatest(0.0, least(greatest(n_soc, c1 - 1.5 * (c3 - c1)),
                                                c3 + 1.5 * (c3 - c1)))) END AS soc_c,
    CASE WHEN n_voltage IS NOT NULL
         THEN least(greatest(n_voltage, v1 - 1.5 * (v3 - v1)), v3 + 1.5 * (v3 - v1)) END AS voltage_c,
    CASE WHEN n_temp IS NOT NULL
         THEN least(greatest(n_temp, t1 - 1.5 * (t3 - t1)), t3 + 1.5 * (t3 - t1)) END AS temp_c,
    CASE WHEN n_aux IS NOT NULL
         THEN least(greatest(n_aux, a1 - 1.5 * (a3 - a1)), a3 + 1.5 * (a3 - a1)) END AS aux_c
  FROM coded c, q
)
SELECT upper(regexp_replace(vehicle_no, '\s+', '', 'g')) AS vehicle_no, new_vehicle_no, make, model,
       ts AS "timestamp", alert_type, speed_c AS speed, soc_c AS soc, voltage_c AS battery_voltage,
       temp_c AS battery_temp, aux_c AS aux_batt_voltage, latitude, longitude,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) BETWEEN 8 AND 10 OR hour(ts) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak,
       CAST(alert_type_code AS INTEGER) AS alert_type_code, CAST(make_code AS INTEGER) AS make_code,
       CAST(model_code AS INTEGER) AS model_code, source_file
FROM capped
WHERE voltage_c IS NULL OR voltage_c BETWEEN 20 AND 150
