-- Accounts whose contents created in a month exceed the quota of the plan in force that month.
WITH rows AS (
    SELECT content_id, account_id, created_at FROM contents_historical
    UNION ALL SELECT content_id, account_id, created_at FROM contents_daily
), first_created AS (
    SELECT content_id, min(created_at) AS created_at FROM rows GROUP BY content_id
), owners AS (
    SELECT f.content_id, f.created_at, min(r.account_id) AS account_id
    FROM first_created f JOIN rows r ON r.content_id = f.content_id AND r.created_at = f.created_at
    GROUP BY f.content_id, f.created_at
), monthly AS (
    SELECT account_id, CAST(strftime(created_at, '%Y%m') AS INTEGER) AS year_month, count(*) AS contents
    FROM owners WHERE account_id IS NOT NULL GROUP BY 1, 2
), starts AS (
    SELECT DISTINCT account_id, subscription_id, start_date FROM (
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_historical
        UNION ALL
        SELECT account_id, subscription_id, start_date FROM accounts_subscription_daily
    ) WHERE account_id IS NOT NULL AND subscription_id IS NOT NULL AND start_date IS NOT NULL
), in_force AS (
    SELECT account_id, year_month, contents, subscription_id FROM (
        SELECT m.*, s.subscription_id,
            row_number() OVER (PARTITION BY m.account_id, m.year_month
                               ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
        FROM monthly m JOIN starts s ON s.account_id = m.account_id
        WHERE s.start_date <= last_day(strptime(CAST(m.year_month AS VARCHAR) || '01', '%Y%m%d'))
    ) WHERE rn = 1
)
SELECT i.account_id, i.year_month, i.subscription_id, p.max_contents_per_month, i.contents
FROM in_force i JOIN plan_dimension_values p ON p.subscription_id = i.subscription_id
WHERE i.contents > p.max_contents_per_month
