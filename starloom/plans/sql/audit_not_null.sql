-- Historical rows with a NULL in a column the model requires, per table, id and column.
SELECT 'subscriptions_historical' AS table_name, subscription_id AS entity_id, 'subscription_id' AS column_name, count(*) AS null_rows FROM subscriptions_historical WHERE subscription_id IS NULL GROUP BY subscription_id
UNION ALL SELECT 'subscriptions_historical', subscription_id, 'subscription_name', count(*) FROM subscriptions_historical WHERE subscription_name IS NULL GROUP BY subscription_id
UNION ALL SELECT 'subscriptions_historical', subscription_id, 'max_contents_per_month', count(*) FROM subscriptions_historical WHERE max_contents_per_month IS NULL GROUP BY subscription_id
UNION ALL SELECT 'subscriptions_historical', subscription_id, 'created_at', count(*) FROM subscriptions_historical WHERE created_at IS NULL GROUP BY subscription_id
UNION ALL SELECT 'subscriptions_historical', subscription_id, 'updated_at', count(*) FROM subscriptions_historical WHERE updated_at IS NULL GROUP BY subscription_id
UNION ALL SELECT 'accounts_historical', account_id, 'account_name', count(*) FROM accounts_historical WHERE account_name IS NULL GROUP BY account_id
UNION ALL SELECT 'accounts_historical', account_id, 'email', count(*) FROM accounts_historical WHERE email IS NULL GROUP BY account_id
UNION ALL SELECT 'accounts_historical', account_id, 'created_at', count(*) FROM accounts_historical WHERE created_at IS NULL GROUP BY account_id
UNION ALL SELECT 'contents_historical', content_id, 'title', count(*) FROM contents_historical WHERE title IS NULL GROUP BY content_id
UNION ALL SELECT 'contents_historical', content_id, 'content_type', count(*) FROM contents_historical WHERE content_type IS NULL GROUP BY content_id
