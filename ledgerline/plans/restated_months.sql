-- Rows per ledger and month with their first and last change (every row counts).
WITH f AS (
    SELECT 'revenue' AS ledger, date_trunc('month', acct_period)::DATE AS month, last_modified FROM revenue_docs
    UNION ALL
    SELECT 'expense', date_trunc('month', acct_period)::DATE, last_modified FROM expense_docs
)
SELECT ledger, month, count(*) AS n_changed, min(last_modified) AS first_change, max(last_modified) AS last_change
FROM f GROUP BY ledger, month
