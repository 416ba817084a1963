-- Clean trips with what the battery measured from their start to their end.
WITH trips AS (
  SELECT row_number() OVER () AS trip, * FROM {clean_trip_reports} AS t
), oem AS (
  SELECT * FROM {clean_oem_telemetry} AS t
)
SELECT t.vehicle_no, t."timestamp", t.end_time, t.run_kms, t.source_file,
       count(o.vehicle_no) AS readings, max(o.battery_temp) AS battery_temp_max,
       min(o.battery_voltage) AS voltage_min,
       avg(-o.battery_current) FILTER (WHERE o.battery_current < 0) AS discharge_current_mean
FROM trips AS t
LEFT JOIN oem AS o ON o.vehicle_no = t.vehicle_no AND o."timestamp" BETWEEN t."timestamp" AND t.end_time
GROUP BY t.trip, t.vehicle_no, t."timestamp", t.end_time, t.run_kms, t.source_file
