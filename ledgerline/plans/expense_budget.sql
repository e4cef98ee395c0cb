-- Expense plan with unit, account and expense item.
SELECT p.org_code, o.target AS unique_lvl, p.bus_line, substr(e.target, 1, 4) AS account_name, e.class_1 AS item_code, p.note,
       p.date, p.amt AS amount, 'B2501' AS version
FROM {budget_extract} AS p
JOIN code_maps o ON o.dimension = '组织' AND o.code = p.org_code
JOIN code_maps e ON e.dimension = '费用' AND e.code = p.expense_key
WHERE p.feed = 'expense'
