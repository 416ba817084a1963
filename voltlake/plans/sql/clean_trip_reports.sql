-- Typed trips from all-text trip report rows.
WITH s AS (
  SELECT DISTINCT
    CASE WHEN vehicle_no IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE vehicle_no END AS vehicle_no,
    CASE WHEN new_vehicle_no IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE new_vehicle_no END AS new_vehicle_no,
    CASE WHEN oem_model IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE oem_model END AS oem_model,
    CASE WHEN city IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE city END AS city,
    CASE WHEN start_time IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE start_time END AS start_time,
    CASE WHEN end_time IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE end_time END AS end_time,
    CASE WHEN duration IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE duration END AS duration,
    CASE WHEN start_odometer IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE start_odometer END AS start_odometer,
    CASE WHEN end_odometer IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE end_odometer END AS end_odometer,
    CASE WHEN run_kms IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE run_kms END AS run_kms,
    CASE WHEN soc_at_start IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE soc_at_start END AS soc_at_start,
    CASE WHEN soc_at_end IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE soc_at_end END AS soc_at_end,
    CASE WHEN soc_drain IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE soc_drain END AS soc_drain,
    CASE WHEN stoppage_count IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE stoppage_count END AS stoppage_count,
    CASE WHEN energy_utilized IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE energy_utilized END AS energy_utilized,
    CASE WHEN avg_speed IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE avg_speed END AS avg_speed,
    CASE WHEN max_speed IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE max_speed END AS max_speed,
    CASE WHEN start_gps IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE start_gps END AS start_gps,
    CASE WHEN end_gps IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE end_gps END AS end_gps,
    CASE WHEN source_file IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN NULL ELSE source_file END AS source_file
  FROM trip_reports
), n AS (
  SELECT vehicle_no, new_vehicle_no, oem_model, city, start_time, end_time, duration, start_gps, end_gps, source_file,
    CASE WHEN isfinite(try_cast(trim(start_odometer) AS DOUBLE)) THEN try_cast(trim(start_odometer) AS DOUBLE) END AS start_odometer,
    CASE WHEN isfinite(try_cast(trim(end_odometer) AS DOUBLE)) THEN try_cast(trim(end_odometer) AS DOUBLE) END AS end_odometer,
    CASE WHEN isfinite(try_cast(trim(run_kms) AS DOUBLE)) THEN try_cast(trim(run_kms) AS DOUBLE) END AS run_kms,
    CASE WHEN isfinite(try_cast(trim(soc_at_start) AS DOUBLE)) THEN try_cast(trim(soc_at_start) AS DOUBLE) END AS soc_at_start,
    CASE WHEN isfinite(try_cast(trim(soc_at_end) AS DOUBLE)) THEN try_cast(trim(soc_at_end) AS DOUBLE) END AS soc_at_end,
    CASE WHEN isfinite(try_cast(trim(soc_drain) AS DOUBLE)) THEN try_cast(trim(soc_drain) AS DOUBLE) END AS soc_drain,
    CASE WHEN isfinite(try_cast(trim(stoppage_count) AS DOUBLE)) THEN try_cast(trim(stoppage_count) AS DOUBLE) END AS stoppage_count,
    CASE WHEN isfinite(try_cast(trim(energy_utilized) AS DOUBLE)) THEN try_cast(trim(energy_utilized) AS DOUBLE) END AS energy_utilized,
    CASE WHEN isfinite(try_cast(trim(avg_speed) AS DOUBLE)) THEN try_cast(trim(avg_speed) AS DOUBLE) END AS avg_speed,
    CASE WHEN isfinite(try_cast(trim(max_speed) AS DOUBLE)) THEN try_cast(trim(max_speed) AS DOUBLE) END AS max_speed,
    coalesce(try_strptime(start_time, '%d-%b-%Y, %H:%M:%S'), try_strptime(start_time, '%d-%b-%Y %H:%M:%S'),
             try_strptime(start_time, '%Y-%m-%d %H:%M:%S'), try_strptime(start_time, '%d/%m/%Y %H:%M'),
             try_strptime(start_time, '%Y-%m-%dT%H:%M:%S'), try_cast(start_time AS TIMESTAMP)) AS ts,
    coalesce(try_strptime(end_time, '%d-%b-%Y, %H:%M:%S'), try_strptime(end_time, '%d-%b-%Y %H:%M:%S'),
             try_strptime(end_time, '%Y-%m-%d %H:%M:%S'), try_strptime(end_time, '%d/%m/%Y %H:%M'),
             try_strptime(end_time, '%Y-%m-%dT%H:%M:%S'), try_cast(end_time AS TIMESTAMP)) AS end_ts,
    CASE WHEN duration IS NOT NULL THEN
      coalesce(try_cast(nullif(regexp_extract(duration, '(\d+)\s*h', 1), '') AS DOUBLE), 0.0)
      + coalesce(try_cast(nullif(regexp_extract(duration, '(\d+)\s*m', 1), '') AS DOUBLE), 0.0) / 60.0
      + coalesce(try_cast(nullif(regexp_extract(duration, '(\d+)\s*s', 1), '') AS DOUBLE), 0.0) / 3600.0 END AS duration_hrs,
    string_split(trim(start_gps), ',') AS sg, string_split(trim(end_gps), ',') AS eg
  FROM s
), g AS (
  SELECT *,
    CASE WHEN len(sg) = 2 AND isfinite(try_cast(trim(sg[1]) AS DOUBLE)) AND isfinite(try_cast(trim(sg[2]) AS DOUBLE)) THEN try_cast(trim(sg[1]) AS DOUBLE) END AS start_lat,
    CASE WHEN len(sg) = 2 AND isfinite(try_cast(trim(sg[1]) AS DOUBLE)) AND isfinite(try_cast(trim(sg[2]) AS DOUBLE)) THEN try_cast(trim(sg[2]) AS DOUBLE) END AS start_lon,
    CASE WHEN len(eg) = 2 AND isfinite(try_cast(trim(eg[1]) AS DOUBLE)) AND isfinite(try_cast(trim(eg[2]) AS DOUBLE)) THEN try_cast(trim(eg[1]) AS DOUBLE) END AS end_lat,
    CASE WHEN len(eg) = 2 AND isfinite(try_cast(trim(eg[1]) AS DOUBLE)) AND isfinite(try_cast(trim(eg[2]) AS DOUBLE)) THEN try_cast(trim(eg[2]) AS DOUBLE) END AS end_lon,
    trim(split_part(oem_model, ' ', 1)) AS make,
    CASE WHEN strpos(oem_model, ' ') > 0 THEN trim(substr(oem_model, strpos(oem_model, ' ') + 1)) END AS model,
    soc_at_start - soc_at_end AS soc_drain_calc
  FROM n
), q AS (
  SELECT quantile_cont(start_odometer, 0.25) AS start_odometer__q1, quantile_cont(start_odometer, 0.75) AS start_odometer__q3,
         quantile_cont(end_odometer, 0.25) AS end_odometer__q1, quantile_cont(end_odometer, 0.75) AS end_odometer__q3,
         quantile_cont(run_kms, 0.25) AS run_kms__q1, quantile_cont(run_kms, 0.75) AS run_kms__q3,
         quantile_cont(soc_at_start, 0.25) AS soc_at_start__q1, quantile_cont(soc_at_start, 0.75) AS soc_at_start__q3,
         quantile_cont(soc_at_end, 0.25) AS soc_at_end__q1, quantile_cont(soc_at_end, 0.75) AS soc_at_end__q3,
         quantile_cont(soc_drain, 0.25) AS soc_drain__q1, quantile_cont(soc_drain, 0.75) AS soc_drain__q3,
         quantile_cont(stoppage_count, 0.25) AS stoppage_count__q1, quantile_cont(stoppage_count, 0.75) AS stoppage_count__q3,
         quantile_cont(energy_utilized, 0.25) AS energy_utilized__q1, quantile_cont(energy_utilized, 0.75) AS energy_utilized__q3,
         quantile_cont(avg_speed, 0.25) AS avg_speed__q1, quantile_cont(avg_speed, 0.75) AS avg_speed__q3,
         quantile_cont(max_speed, 0.25) AS max_speed__q1, quantile_cont(max_speed, 0.75) AS max_speed__q3
  FROM g
), capped AS (
  SELECT g.vehicle_no, g.new_vehicle_no, g.make, g.model, g.city, g.ts, g.end_ts, g.duration_hrs,
    CASE WHEN g.start_odometer IS NOT NULL THEN least(greatest(start_odometer, start_odometer__q1 - 1.5 * (start_odometer__q3 - start_odometer__q1)), start_odometer__q3 + 1.5 * (start_odometer__q3 - start_odometer__q1)) END AS start_odometer,
    CASE WHEN g.end_odometer IS NOT NULL THEN least(greatest(end_odometer, end_odometer__q1 - 1.5 * (end_odometer__q3 - end_odometer__q1)), end_odometer__q3 + 1.5 * (end_odometer__q3 - end_odometer__q1)) END AS end_odometer,
    CASE WHEN g.run_kms IS NOT NULL THEN least(greatest(run_kms, run_kms__q1 - 1.5 * (run_kms__q3 - run_kms__q1)), run_kms__q3 + 1.5 * (run_kms__q3 - run_kms__q1)) END AS run_kms,
    CASE WHEN g.soc_at_start IS NOT NULL THEN least(100.0, greatest(0.0, least(greatest(soc_at_start, soc_at_start__q1 - 1.5 * (soc_at_start__q3 - soc_at_start__q1)), soc_at_start__q3 + 1.5 * (soc_at_start__q3 - soc_at_start__q1)))) END AS soc_at_start,
    CASE WHEN g.soc_at_end IS NOT NULL THEN least(100.0, greatest(0.0, least(greatest(soc_at_end, soc_at_end__q1 - 1.5 * (soc_at_end__q3 - soc_at_end__q1)), soc_at_end__q3 + 1.5 * (soc_at_end__q3 - soc_at_end__q1)))) END AS soc_at_end,
    CASE WHEN g.soc_drain IS NOT NULL THEN least(greatest(soc_drain, soc_drain__q1 - 1.5 * (soc_drain__q3 - soc_drain__q1)), soc_drain__q3 + 1.5 * (soc_drain__q3 - soc_drain__q1)) END AS soc_drain,
    CASE WHEN g.stoppage_count IS NOT NULL THEN least(greatest(stoppage_count, stoppage_count__q1 - 1.5 * (stoppage_count__q3 - stoppage_count__q1)), stoppage_count__q3 + 1.5 * (stoppage_count__q3 - stoppage_count__q1)) END AS stoppage_count,
    CASE WHEN g.energy_utilized IS NOT NULL THEN least(greatest(energy_utilized, energy_utilized__q1 - 1.5 * (energy_utilized__q3 - energy_utilized__q1)), energy_utilized__q3 + 1.5 * (energy_utilized__q3 - energy_utilized__q1)) END AS energy_utilized,
    CASE WHEN g.avg_speed IS NOT NULL THEN least(greatest(avg_speed, avg_speed__q1 - 1.5 * (avg_speed__q3 - avg_speed__q1)), avg_speed__q3 + 1.5 * (avg_speed__q3 - avg_speed__q1)) END AS avg_speed,
    CASE WHEN g.max_speed IS NOT NULL THEN least(greatest(max_speed, max_speed__q1 - 1.5 * (max_speed__q3 - max_speed__q1)), max_speed__q3 + 1.5 * (max_speed__q3 - max_speed__q1)) END AS max_speed,
    g.soc_drain_calc, g.start_lat, g.start_lon, g.end_lat, g.end_lon, g.source_file
  FROM g, q
), kept AS (
  SELECT * FROM capped WHERE run_kms IS NULL OR run_kms >= 0
)
SELECT upper(regexp_replace(vehicle_no, '\s+', '', 'g')) AS vehicle_no, new_vehicle_no, make, model, city,
       ts AS "timestamp", end_ts AS end_time, duration_hrs, start_odometer, end_odometer, run_kms,
       soc_at_start, soc_at_end, soc_drain, soc_drain_calc, stoppage_count, energy_utilized, avg_speed,
       max_speed, start_lat, start_lon, end_lat, end_lon,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) BETWEEN 8 AND 10 OR hour(ts) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak,
       CAST(dense_rank() OVER (ORDER BY coalesce(city, 'Unknown')) - 1 AS INTEGER) AS city_code,
       CAST(dense_rank() OVER (ORDER BY coalesce(make, 'Unknown')) - 1 AS INTEGER) AS make_code,
       CAST(dense_rank() OVER (ORDER BY coalesce(model, 'Unknown')) - 1 AS INTEGER) AS model_code,
       source_file
FROM kept
