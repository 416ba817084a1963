-- Fleet counts by status and mean readings over the registry.
SELECT count(*) AS total,
       count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active,
       count(*) FILTER (WHERE lower(trim(status)) = 'charging') AS charging,
       count(*) FILTER (WHERE lower(trim(status)) = 'warning') AS warning,
       count(*) FILTER (WHERE lower(trim(status)) = 'critical') AS critical,
       coalesce(round(avg(soc), 2), 0.0) AS avg_soc,
       coalesce(round(avg(soh), 2), 0.0) AS avg_soh,
       coalesce(round(avg(battery_temp), 2), 0.0) AS avg_temp,
       count(*) FILTER (WHERE battery_temp >= 45) AS hot,
       count(*) FILTER (WHERE charge_cycle_count >= 1000) AS high_cycle
FROM fleet_registry
