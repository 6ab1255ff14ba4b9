-- Initial hybrid content dimension: clean historical contents with flattened attributes, NULL parts keyed as 'NA'.
WITH rows_once AS (
    SELECT DISTINCT content_id, account_id, title, description, content_type, created_at, updated_at
    FROM contents_historical
), single AS (
    SELECT content_id FROM rows_once GROUP BY content_id HAVING count(*) = 1
), clean AS (
    SELECT r.* FROM rows_once r JOIN single USING (content_id)
    WHERE title IS NOT NULL AND content_type IS NOT NULL
), attrs AS (
    SELECT content_id,
        max(CASE WHEN attribute_name = 'Categoría' THEN string_value END) AS category,
        CAST(round_even(max(CASE WHEN attribute_name = 'Duración' THEN decimal_value END), 0) AS INTEGER) AS duration
    FROM content_attributes_historical
    GROUP BY content_id
), versions AS (
    SELECT c.content_id, title, description, content_type, category, duration, created_at, updated_at
    FROM clean c LEFT JOIN attrs USING (content_id)
)
SELECT
    md5(coalesce(CAST(content_id AS VARCHAR), 'NA') || coalesce(title, 'NA') || coalesce(description, 'NA')
        || coalesce(content_type, 'NA') || coalesce(category, 'NA') || coalesce(CAST(duration AS VARCHAR), 'NA')
        || coalesce(CAST(created_at AS VARCHAR), 'NA') || coalesce(CAST(updated_at AS VARCHAR), 'NA')) AS content_key,
    content_id, title, description, content_type, category, duration, created_at, updated_at,
    DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, TRUE AS is_current
FROM versions
UNION ALL
SELECT 'NA', NULL, 'No Aplica', NULL, 'NA', NULL, NULL, TIMESTAMP '1900-01-01 00:00:00',
    TIMESTAMP '1900-01-01 00:00:00', DATE '1900-01-01', DATE '9999-12-31', TRUE
