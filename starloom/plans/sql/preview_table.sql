-- The first five account rows with every column ascending, NULLs first.
SELECT * FROM accounts_historical
ORDER BY account_id NULLS FIRST, account_name NULLS FIRST, email NULLS FIRST, created_at NULLS FIRST,
    updated_at NULLS FIRST
LIMIT 5
