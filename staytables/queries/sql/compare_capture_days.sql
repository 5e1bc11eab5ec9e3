-- Cell equality per aligned line of the two earliest files of the first search captured on two days.
WITH snapshots AS (
    SELECT file_name, line_no, a, b, c, d, e, f, g, h FROM snapshot_rows
    UNION ALL
    SELECT file_name, line_no, a, b, c, d, e, f, g, h FROM daily_snapshots
),
files AS (
    SELECT DISTINCT
        file_name,
        regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS search_alias,
        CAST(regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS DATE) AS d
    FROM snapshots
),
multi AS (
    SELECT search_alias FROM files GROUP BY search_alias HAVING count(*) >= 2 ORDER BY search_alias LIMIT 1
),
pair AS (
    SELECT file_name, row_number() OVER (ORDER BY d, file_name) AS k
    FROM files
    WHERE search_alias IN (SELECT search_alias FROM multi) OR NOT EXISTS (SELECT 1 FROM multi)
),
one AS (
    SELECT DISTINCT line_no, a, b, c, d, e, f, g, h FROM snapshots
    WHERE file_name = (SELECT file_name FROM pair WHERE k = 1)
),
two AS (
    SELECT DISTINCT line_no, a, b, c, d, e, f, g, h FROM snapshots
    WHERE file_name = (SELECT file_name FROM pair WHERE k = 2)
),
aligned AS (
    SELECT
        coalesce(one.line_no, two.line_no) AS line_no,
        one.line_no IS NOT NULL AS in_1,
        two.line_no IS NOT NULL AS in_2,
        coalesce(one.a = two.a, false) AS eq_a,
        coalesce(one.b = two.b, false) AS eq_b,
        coalesce(one.c = two.c, false) AS eq_c,
        coalesce(one.d = two.d, false) AS eq_d,
        coalesce(one.e = two.e, false) AS eq_e,
        coalesce(one.f = two.f, false) AS eq_f,
        coalesce(one.g = two.g, false) AS eq_g,
        coalesce(one.h = two.h, false) AS eq_h
    FROM one FULL OUTER JOIN two ON one.line_no = two.line_no
)
SELECT CAST(line_no AS INTEGER) AS line_no, 'a' AS "column", eq_a AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'b' AS "column", eq_b AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'c' AS "column", eq_c AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'd' AS "column", eq_d AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'e' AS "column", eq_e AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'f' AS "column", eq_f AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'g' AS "column", eq_g AS equal FROM aligned

UNION ALL
SELECT CAST(line_no AS INTEGER) AS line_no, 'h' AS "column", eq_h AS equal FROM aligned
