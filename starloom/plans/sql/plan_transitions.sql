-- Moves between consecutive different plans in each account's ordered plan starts.
WITH starts AS (
    SELECT DISTINCT account_id, subscription_id, start_date FROM (
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_historical
        UNION ALL
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_daily
    ) WHERE account_id IS NOT NULL AND subscription_id IS NOT NULL AND start_date IS NOT NULL
), ordered AS (
    SELECT account_id, subscription_id,
        lag(subscription_id) OVER (PARTITION BY account_id ORDER BY start_date, subscription_id) AS previous
    FROM starts
)
SELECT previous AS from_subscription_id, subscription_id AS to_subscription_id,
    count(*) AS transitions, count(DISTINCT account_id) AS accounts
FROM ordered
WHERE previous IS NOT NULL AND previous <> subscription_id
GROUP BY 1, 2
