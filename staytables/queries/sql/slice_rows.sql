-- The first five stored rows by capture time, URL and filter.
SELECT ds, search_filter, url, title, price
FROM listing_history
ORDER BY TRY_CAST(ds AS TIMESTAMP), url, search_filter
LIMIT 5
