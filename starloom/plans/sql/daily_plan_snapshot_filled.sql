-- Every account's plan in effect on each day from 2024-12-31 to 2025-01-30, carried forward between starts.
WITH starts AS (
    SELECT DISTINCT account_id, subscription_id, start_date FROM (
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_historical
        UNION ALL
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_daily
    ) WHERE account_id IS NOT NULL AND subscription_id IS NOT NULL AND start_date IS NOT NULL
), days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-12-31', DATE '2025-01-30', INTERVAL 1 DAY) t(d)
), ranked AS (
    SELECT days.d, s.account_id, s.subscription_id,
        row_number() OVER (PARTITION BY days.d, s.account_id ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
    FROM days JOIN starts s ON s.start_date <= days.d
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, account_id, subscription_id FROM ranked WHERE rn = 1
