-- Rows and late amounts per ledger and month with a ten-day close window.
WITH f AS (
    SELECT 'revenue' AS ledger, date_trunc('month', acct_period)::DATE AS month, last_modified,
           amt_tax_exc_loc AS amount FROM revenue_docs
    UNION ALL
    SELECT 'expense', date_trunc('month', acct_period)::DATE, last_modified, exp_amt FROM expense_docs
)
SELECT ledger, month, count(*) AS n_rows,
       count(*) FILTER (WHERE last_modified > (month + INTERVAL 1 MONTH + INTERVAL 10 DAY)) AS n_late,
       CAST(coalesce(sum(amount) FILTER (WHERE last_modified > (month + INTERVAL 1 MONTH + INTERVAL 10 DAY)), 0)
            AS DECIMAL(38,6)) AS late_amount
FROM f GROUP BY ledger, month
