WITH lines AS (
    SELECT
        *,
        regexp_extract(file_name, '^(.*)_([0-9-]{10})\.csv$', 1) AS search_alias,
        CAST(regexp_extract(file_name, '^(.*)_([0-9-]{10})\.csv$', 2) AS DATE) AS snapshot_date
    FROM daily_snapshots
    QUALIFY row_number() OVER (PARTITION BY file_name, a ORDER BY line_no) = 1
),
files AS (
    SELECT search_alias, snapshot_date, lag(snapshot_date) OVER (PARTITION BY search_alias ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT search_alias, snapshot_date FROM lines)
),
later AS (SELECT f.previous_date, l.* FROM lines l JOIN files f USING (search_alias, snapshot_date) WHERE f.previous_date IS NOT NULL),
earlier AS (
    SELECT f.snapshot_date AS next_date, l.*
    FROM lines l JOIN files f ON l.search_alias = f.search_alias AND l.snapshot_date = f.previous_date
),
pairs AS (
    SELECT
        coalesce(n.search_alias, o.search_alias) AS search_alias,
        coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.previous_date, o.snapshot_date) AS previous_date,
        coalesce(n.a, o.a) AS url,
        CASE WHEN o.a IS NULL THEN 'added' WHEN n.a IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([
            CASE WHEN n.b IS DISTINCT FROM o.b THEN 'b' END,
            CASE WHEN n.c IS DISTINCT FROM o.c THEN 'c' END,
            CASE WHEN n.d IS DISTINCT FROM o.d THEN 'd' END,
            CASE WHEN n.e IS DISTINCT FROM o.e THEN 'e' END,
            CASE WHEN n.f IS DISTINCT FROM o.f THEN 'f' END,
            CASE WHEN n.g IS DISTINCT FROM o.g THEN 'g' END,
            CASE WHEN n.h IS DISTINCT FROM o.h THEN 'h' END
        ], lambda x: x IS NOT NULL) AS differing
    FROM later n
    FULL OUTER JOIN earlier o ON n.search_alias = o.search_alias AND n.snapshot_date = o.next_date AND n.a = o.a
)
SELECT
    search_alias, snapshot_date, previous_date, url, change,
    CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM pairs
WHERE change <> 'changed' OR len(differing) > 0
