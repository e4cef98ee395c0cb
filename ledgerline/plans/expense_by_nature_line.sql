-- Allocated expense per month, business line and expense nature.
SELECT a.acct_period, a.bus_line, i.exp_nature, CAST(coalesce(sum(a.exp_amt), 0) AS DECIMAL(38,6)) AS exp_amt
FROM {expense_allocation} AS a
LEFT JOIN expense_items i ON i.encoding = a.exp_item_code
GROUP BY a.acct_period, a.bus_line, i.exp_nature
