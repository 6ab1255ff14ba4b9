-- Name and quota of every plan after all daily batches: the last clean row of each plan wins.
WITH rows_once AS (
    SELECT DISTINCT subscription_id, subscription_name, max_contents_per_month, created_at, updated_at, extract_date
    FROM subscriptions_daily
), conflicts AS (
    SELECT subscription_id, extract_date FROM rows_once GROUP BY 1, 2 HAVING count(*) > 1
), clean AS (
    SELECT r.* FROM rows_once r
    WHERE subscription_name IS NOT NULL AND max_contents_per_month IS NOT NULL AND created_at IS NOT NULL
        AND updated_at IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.subscription_id = r.subscription_id
                        AND c.extract_date = r.extract_date)
), last_rows AS (
    SELECT subscription_id, subscription_name, max_contents_per_month FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extract_date DESC) AS rn FROM clean
    ) WHERE rn = 1
)
SELECT coalesce(l.subscription_id, h.subscription_id) AS subscription_id,
    coalesce(l.subscription_name, h.subscription_name) AS subscription_name,
    coalesce(l.max_contents_per_month, h.max_contents_per_month) AS max_contents_per_month
FROM subscriptions_historical h FULL OUTER JOIN last_rows l ON h.subscription_id = l.subscription_id
