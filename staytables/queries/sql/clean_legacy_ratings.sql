-- Rating after 'Rating ' and the review count in the final parentheses of legacy rating text.
WITH parsed AS (
    SELECT
        file_name,
        line_no,
        regexp_matches(g, '^Rating [0-9]+(\.[0-9]+)? out of 5;[0-9.,]+ reviews[ \x{00A0}]\([0-9]+(,[0-9]{3})*\)$') AS ok,
        split_part(split_part(g, ' out of 5;', 1), 'Rating ', 2) AS rating,
        split_part(split_part(g, '(', -1), ')', 1) AS reviews
    FROM snapshot_rows
)
SELECT
    file_name,
    CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN ok THEN CAST(rating AS DOUBLE) END AS avg_rating,
    CASE WHEN ok THEN CAST(replace(reviews, ',', '') AS DOUBLE) END AS n_reviews
FROM parsed
