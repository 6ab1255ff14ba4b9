-- Initial versioned account dimension: clean historical accounts, each one open version.
WITH rows_once AS (
    SELECT DISTINCT account_id, account_name, email, created_at, updated_at FROM accounts_historical
), single AS (
    SELECT account_id FROM rows_once GROUP BY account_id HAVING count(*) = 1
), clean AS (
    SELECT r.* FROM rows_once r JOIN single USING (account_id)
    WHERE account_name IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    md5(CAST(account_id AS VARCHAR) || account_name || email || CAST(created_at AS VARCHAR)
        || CAST(updated_at AS VARCHAR)) AS account_key,
    account_id, account_name, email, created_at, updated_at,
    DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, TRUE AS is_current
FROM clean
UNION ALL
SELECT 'NA', NULL, 'No Aplica', 'na@example.com', NULL, NULL, DATE '1900-01-01', DATE '9999-12-31', TRUE
