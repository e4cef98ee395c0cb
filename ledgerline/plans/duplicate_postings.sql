-- Expense rows occurring more than once, identical in every column.
SELECT *, count(*) AS copies FROM expense_docs GROUP BY ALL HAVING count(*) > 1
