-- How each cell of a pack compares with the other cells of the same records.
WITH typed AS (
  SELECT _id['$oid'] AS record_id,
    CASE WHEN cn NOT IN ('-', 'N/A', 'n/a', 'NA', 'nan', 'null', 'None', '', ' ') THEN cn END AS chassis_no,
    try_cast(dts['$date'] AS TIMESTAMPTZ) AS ts,
    list_transform(cv, lambda v: CASE WHEN isfinite(v) THEN v END) AS cells
  FROM device_telemetry
), records AS (
  SELECT * FROM typed WHERE chassis_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chassis_no, ts ORDER BY record_id) = 1
), cells AS (
  SELECT chassis_no, list_avg(cells) AS mean, list_min(cells) AS least,
         unnest(cells) AS value, generate_subscripts(cells, 1) AS cell
  FROM records WHERE list_count(cells) > 1
)
SELECT chassis_no, CAST(cell AS INTEGER) AS cell, count(*) AS readings, avg(value) AS mean_voltage,
       round(avg(value - mean), 9) AS mean_deviation, count(*) FILTER (WHERE value = least) AS times_lowest
FROM cells WHERE value IS NOT NULL GROUP BY ALL
