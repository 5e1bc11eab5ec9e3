-- Each catalog location with its search base URL and display name.
SELECT
    CAST(position AS INTEGER) AS position,
    location_alias,
    'https://www.example.com/s/' || slug || '/homes' AS base_url,
    split_part(slug, '--', 1) AS display_name
FROM locations
