-- Every packet with its validity and the failed fields in check order.
WITH checks AS (
  SELECT *, list_filter([
      CASE WHEN vehicle_id IS NULL OR length(trim(vehicle_id)) = 0 THEN 'vehicle_id' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
      CASE WHEN soc IS NULL OR soc < 0 OR soc > 100 THEN 'soc' END,
      CASE WHEN voltage IS NULL OR voltage < 0 OR voltage > 150 THEN 'voltage' END,
      CASE WHEN battery_temp IS NULL OR battery_temp < -20 OR battery_temp > 120
           THEN 'battery_temp' END,
      CASE WHEN controller_temp < -20 OR controller_temp > 140 THEN 'controller_temp' END,
      CASE WHEN motor_temp < -20 OR motor_temp > 160 THEN 'motor_temp' END,
      CASE WHEN speed < 0 OR speed > 150 THEN 'speed' END,
      CASE WHEN odometer_km < 0 THEN 'odometer_km' END], lambda x: x IS NOT NULL) AS reasons
  FROM packets
)
SELECT packet_id, vehicle_id, "timestamp", soc, voltage, coalesce(current, 0.0) AS current,
       battery_temp, controller_temp, motor_temp, coalesce(speed, 0.0) AS speed, odometer_km,
       len(reasons) = 0 AS is_valid, reasons
FROM checks
