-- The expense feed loaded by month into an empty table.
SELECT source_no, fin_con, fin_ind, unique_lvl, prim_subj, exp_item_code, acct_period, date,
       year(acct_period) AS year, exp_amt, date_trunc('month', acct_period)::DATE AS month
FROM expense_docs
