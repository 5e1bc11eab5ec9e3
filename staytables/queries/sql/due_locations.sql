-- Catalog locations not captured on the run date (the latest stored capture date).
WITH h AS (
    SELECT location_alias, CAST(TRY_CAST(ds AS TIMESTAMP) AS DATE) AS d FROM listing_history
),
run AS (SELECT max(d) AS run_date FROM h),
last AS (SELECT location_alias, max(d) AS last_date FROM h GROUP BY location_alias),
captured AS (SELECT DISTINCT h.location_alias FROM h, run WHERE h.d = run.run_date)
SELECT CAST(l.position AS INTEGER) AS position, l.location_alias, last.last_date
FROM locations AS l
LEFT JOIN last ON last.location_alias = l.location_alias
WHERE l.location_alias NOT IN (SELECT location_alias FROM captured)
