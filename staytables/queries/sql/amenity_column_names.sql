-- Flag column name of each vocabulary label.
SELECT
    CAST(position AS INTEGER) AS position,
    amenity,
    replace(replace(replace(replace(lower(amenity), ' ', '_'), '-', '_'), '/', '_'), '''', '') || '_bool' AS column_name
FROM amenity_vocabulary
