-- Category and duration per historical content from the exactly named attribute rows.
SELECT c.content_id, a.category, a.duration
FROM (SELECT DISTINCT content_id FROM contents_historical) c
LEFT JOIN (
    SELECT content_id,
        max(CASE WHEN attribute_name = 'Categoría' THEN string_value END) AS category,
        CAST(round_even(max(CASE WHEN attribute_name = 'Duración' THEN decimal_value END), 0) AS INTEGER) AS duration
    FROM content_attributes_historical
    GROUP BY content_id
) a USING (content_id)
