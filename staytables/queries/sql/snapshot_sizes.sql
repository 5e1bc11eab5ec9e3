-- Rows per 20-row page of each snapshot file, running total and file total.
WITH pages AS (
    SELECT file_name, CAST((line_no - 1) // 20 + 1 AS INTEGER) AS page, count(*) AS page_rows
    FROM snapshot_rows
    GROUP BY file_name, page
)
SELECT
    file_name,
    regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS search_alias,
    CAST(regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS DATE) AS snapshot_date,
    page,
    CAST(page_rows AS BIGINT) AS page_rows,
    CAST(sum(page_rows) OVER (PARTITION BY file_name ORDER BY page) AS BIGINT) AS running_rows,
    CAST(sum(page_rows) OVER (PARTITION BY file_name) AS BIGINT) AS file_rows
FROM pages
