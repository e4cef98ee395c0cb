-- Expense per business line over all months, pool rows spread at the shared rate.
SELECT x.source_no, x.fin_con, x.fin_ind, x.unique_lvl, x.source_lvl,
       coalesce(lr.bus_line, x.bus_line) AS bus_line, x.category, x.prim_subj, x.exp_item_code,
       x.acct_period, x.year,
       CASE WHEN lr.bus_line IS NOT NULL THEN CAST(x.exp_amt * lr.rate AS DECIMAL(24,6)) ELSE x.exp_amt END AS exp_amt,
       CASE WHEN lr.bus_line IS NOT NULL THEN lr.rate ELSE x.rate END AS rate
FROM {expense_lines} AS x
LEFT JOIN line_rates lr ON x.bus_line = '无' AND lr.date = x.acct_period
