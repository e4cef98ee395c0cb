-- Expense rows with a present, attributable unit.
SELECT * FROM expense_docs WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0
