-- Stored history with the bed-count guests removed and half baths read as 1.
SELECT
    TRY_CAST(ds AS TIMESTAMP) AS ds,
    url,
    CAST(NULL AS DOUBLE) AS guests,
    CASE WHEN half_baths = 0 THEN 1.0 ELSE half_baths END AS half_baths,
    location_alias
FROM listing_history
