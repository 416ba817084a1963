-- Formula knee onset and cycles to knee of registry vehicles with a cycle count.
WITH inputs AS (
  SELECT id, CAST(charge_cycle_count AS DOUBLE) AS cycles,
         CASE WHEN coalesce(soh, 95.0) > 1.5 THEN coalesce(soh, 95.0) / 100.0
              ELSE coalesce(soh, 95.0) END AS capacity,
         coalesce(battery_temp, 32.0) AS t, coalesce(current, -18.0) AS i
  FROM fleet_registry WHERE charge_cycle_count IS NOT NULL
), onset AS (
  SELECT *, greatest(400.0, 960.0 - 8.5 * greatest(0.0, t - 32.0)
                            - 3.2 * greatest(0.0, abs(i) - 20.0)) AS onset_cycle
  FROM inputs
), staged AS (
  SELECT *, (cycles >= onset_cycle OR capacity < 0.82) AS post_knee FROM onset
)
SELECT id, onset_cycle, post_knee,
       CASE WHEN post_knee THEN 0.0 ELSE round(onset_cycle - cycles, 1) END AS rul_to_knee,
       (NOT post_knee AND round(onset_cycle - cycles, 1) < 200) AS warning,
       cycles + CASE WHEN post_knee THEN 0.0 ELSE round(onset_cycle - cycles, 1) END AS knee_cycle
FROM staged
