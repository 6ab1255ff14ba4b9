-- Natural ids held by more than one historical row, with the number of different rows among them.
WITH occ AS (
    SELECT 'subscriptions_historical' AS table_name, subscription_id AS entity_id, count(*) AS occurrences FROM subscriptions_historical GROUP BY 2
    UNION ALL SELECT 'accounts_historical', account_id, count(*) FROM accounts_historical GROUP BY 2
    UNION ALL SELECT 'contents_historical', content_id, count(*) FROM contents_historical GROUP BY 2
), distinct_rows AS (
    SELECT 'subscriptions_historical' AS table_name, subscription_id AS entity_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM subscriptions_historical) GROUP BY 2
    UNION ALL SELECT 'accounts_historical', account_id, count(*) FROM (SELECT DISTINCT * FROM accounts_historical) GROUP BY 2
    UNION ALL SELECT 'contents_historical', content_id, count(*) FROM (SELECT DISTINCT * FROM contents_historical) GROUP BY 2
)
SELECT o.table_name, o.entity_id, o.occurrences, d.distinct_rows
FROM occ o JOIN distinct_rows d ON o.table_name = d.table_name AND o.entity_id IS NOT DISTINCT FROM d.entity_id
WHERE o.occurrences > 1 OR o.entity_id IS NULL
