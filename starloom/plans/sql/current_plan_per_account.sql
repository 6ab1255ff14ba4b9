-- Each account's latest plan start, ties to the greatest plan id, with the plan's current name.
WITH starts AS (
    SELECT DISTINCT account_id, subscription_id, start_date FROM (
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_historical
        UNION ALL
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_daily
    ) WHERE account_id IS NOT NULL AND subscription_id IS NOT NULL AND start_date IS NOT NULL
), latest AS (
    SELECT account_id, subscription_id, start_date FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start_date DESC, subscription_id DESC) AS rn
        FROM starts
    ) WHERE rn = 1
)
SELECT l.account_id, l.subscription_id, l.start_date, p.subscription_name
FROM latest l LEFT JOIN plan_dimension_values p ON p.subscription_id = l.subscription_id
