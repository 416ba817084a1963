-- SOH tier, error band and degradation slope of registry vehicles with an SOH.
WITH s AS (SELECT id, least(100.0, greatest(0.0, soh)) AS s FROM fleet_registry
           WHERE soh IS NOT NULL)
SELECT id, round_even(s, 2) AS soh_pct,
       CASE WHEN s >= 90 THEN 1 WHEN s >= 80 THEN 2 WHEN s >= 70 THEN 3 ELSE 4 END AS tier,
       round_even(greatest(0.0, s - 5.29 * 1.96 * 0.1), 2) AS band_low,
       round_even(least(100.0, s + 5.29 * 1.96 * 0.1), 2) AS band_high,
       round_even(greatest(0.05, 0.035 * (100.0 - s)), 3) AS slope_per_100_cycles
FROM s
