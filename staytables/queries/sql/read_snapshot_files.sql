-- Snapshot rows with the search alias, location, filter and date from their file name.
WITH files AS (
    SELECT
        file_name,
        CAST(line_no AS INTEGER) AS row_pos,
        regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS search_alias,
        CAST(regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS DATE) AS snapshot_date
    FROM snapshot_rows
),
plan AS (
    SELECT
        l.location_alias,
        f.search_filter,
        CASE WHEN f.search_filter = '' THEN l.location_alias
             ELSE l.location_alias || '_' || f.search_filter END AS search_alias
    FROM locations AS l CROSS JOIN search_filters AS f
),
best AS (
    SELECT * FROM plan
    QUALIFY row_number() OVER (PARTITION BY search_alias ORDER BY length(location_alias) DESC, location_alias) = 1
)
SELECT files.file_name, files.row_pos, files.search_alias, best.location_alias, best.search_filter, files.snapshot_date
FROM files LEFT JOIN best ON best.search_alias = files.search_alias
