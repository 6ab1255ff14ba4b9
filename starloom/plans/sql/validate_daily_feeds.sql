-- Daily rows to quarantine, by feed, batch, entity and reason, counting distinct offending rows.
WITH s AS (SELECT DISTINCT * FROM subscriptions_daily),
a AS (SELECT DISTINCT * FROM accounts_daily),
c AS (SELECT DISTINCT * FROM contents_daily),
attrs AS (SELECT DISTINCT * FROM content_attributes_daily),
known AS (
    SELECT content_id, min(known_from) AS known_from FROM (
        SELECT content_id, DATE '0001-01-01' AS known_from FROM contents_historical
        UNION ALL SELECT content_id, extract_date FROM contents_daily
    ) GROUP BY content_id
)
SELECT 'subscriptions_daily' AS table_name, extract_date, subscription_id AS entity_id, 'null_required' AS reason,
    count(*) AS row_count
FROM s WHERE subscription_id IS NULL OR subscription_name IS NULL OR max_contents_per_month IS NULL
    OR created_at IS NULL OR updated_at IS NULL
GROUP BY ALL
UNION ALL
SELECT 'subscriptions_daily', extract_date, subscription_id, 'conflicting_key', count(*) FROM s
GROUP BY extract_date, subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts_daily', extract_date, account_id, 'null_required', count(*) FROM a
WHERE account_name IS NULL OR email IS NULL OR created_at IS NULL GROUP BY ALL
UNION ALL
SELECT 'accounts_daily', extract_date, account_id, 'conflicting_key', count(*) FROM a
GROUP BY extract_date, account_id HAVING count(*) > 1
UNION ALL
SELECT 'contents_daily', extract_date, content_id, 'conflicting_key', count(*) FROM c
GROUP BY extract_date, content_id HAVING count(*) > 1
UNION ALL
SELECT 'content_attributes_daily', r.extract_date, r.content_id, 'unknown_content', count(*)
FROM attrs r LEFT JOIN known k ON k.content_id = r.content_id
WHERE k.known_from IS NULL OR k.known_from > r.extract_date
GROUP BY r.extract_date, r.content_id
