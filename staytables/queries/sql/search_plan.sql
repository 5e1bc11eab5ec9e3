-- Every catalog location expanded into one search per filter.
SELECT
    l.location_alias,
    f.search_filter,
    'https://www.example.com/s/' || l.slug || '/homes'
        || CASE WHEN f.query = '' THEN '' ELSE '?' || f.query END AS page_url,
    CASE WHEN f.search_filter = '' THEN l.location_alias
         ELSE l.location_alias || '_' || f.search_filter END AS search_alias
FROM locations AS l
CROSS JOIN search_filters AS f
