-- Registry search for 'a1' in id, driver or fleet: page 2 of 50 rows (offset 10) with the total.
WITH m AS (
  SELECT id, model, fleet, driver, status, soh FROM fleet_registry
  WHERE coalesce(contains(lower(id), 'a1'), false)
     OR coalesce(contains(lower(driver), 'a1'), false)
     OR coalesce(contains(lower(fleet), 'a1'), false)
)
SELECT *, (SELECT count(*) FROM m) AS total FROM m ORDER BY id LIMIT 50 OFFSET 10
