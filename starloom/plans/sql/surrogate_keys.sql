-- Distinct historical account rows with the account key recipe: md5 of the parts as text, no separator.
SELECT DISTINCT
    account_id, account_name, email, created_at, updated_at,
    md5(CAST(account_id AS VARCHAR) || account_name || email || CAST(created_at AS VARCHAR)
        || CAST(updated_at AS VARCHAR)) AS account_key
FROM accounts_historical
