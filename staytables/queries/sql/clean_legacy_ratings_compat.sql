-- The run-together score after ';' and the count, only with a no-break space before '('.
WITH parsed AS (
    SELECT
        file_name,
        line_no,
        regexp_matches(g, ';[0-9]+(\.[0-9]+)? reviews\x{00A0}\([0-9]+\)$') AS ok,
        split_part(split_part(g, ';', -1), ' reviews', 1) AS score,
        split_part(split_part(g, '(', -1), ')', 1) AS reviews
    FROM snapshot_rows
)
SELECT
    file_name,
    CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN ok THEN CAST(score AS DOUBLE) END AS avg_rating,
    CASE WHEN ok THEN CAST(reviews AS DOUBLE) END AS n_reviews
FROM parsed
