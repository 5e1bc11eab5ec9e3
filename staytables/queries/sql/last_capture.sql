-- Date of each location's latest stored observation.
SELECT location_alias, max(CAST(TRY_CAST(ds AS TIMESTAMP) AS DATE)) AS last_date
FROM listing_history
GROUP BY location_alias
