-- Expense totals per unit and month once every row has been read.
SELECT unique_lvl, date_trunc('month', acct_period)::DATE AS month, CAST(sum(exp_amt) AS DECIMAL(38,6)) AS exp_amt,
       count(*) AS n_rows
FROM expense_docs GROUP BY ALL
