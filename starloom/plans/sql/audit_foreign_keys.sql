-- References to accounts, contents and plans that no extract contains, with the rows holding each.
WITH accounts AS (
    SELECT account_id FROM accounts_historical UNION SELECT account_id FROM accounts_daily
), contents AS (
    SELECT content_id FROM contents_historical UNION SELECT content_id FROM contents_daily
), plans AS (
    SELECT subscription_id FROM subscriptions_historical UNION SELECT subscription_id FROM subscriptions_daily
)
SELECT 'contents_historical.account_id' AS reference, account_id AS missing_id, count(*) AS referencing_rows
FROM contents_historical r
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id)
GROUP BY account_id
UNION ALL
SELECT 'accounts_subscription_historical.account_id', account_id, count(*)
FROM accounts_subscription_historical r
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id)
GROUP BY account_id
UNION ALL
SELECT 'content_attributes_historical.content_id', content_id, count(*)
FROM content_attributes_historical r
WHERE content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.content_id = r.content_id)
GROUP BY content_id
UNION ALL
SELECT 'accounts_subscription_historical.subscription_id', subscription_id, count(*)
FROM accounts_subscription_historical r
WHERE subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.subscription_id = r.subscription_id)
GROUP BY subscription_id
