-- Expense rows of documents without expense rules, at their unit's line.
SELECT f.source_no, f.unique_lvl, f.unique_lvl AS source_lvl, f.acct_period, f.prim_subj, f.exp_amt,
       o.bus_line, CASE WHEN o.bus_line = '无' THEN '公摊费用' ELSE '直接归属' END AS category,
       CAST(1 AS DECIMAL(13,10)) AS rate
FROM expense_docs f
LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
WHERE NOT EXISTS (SELECT 1 FROM alloc_rules r WHERE r.class = '费用' AND r.source_no = f.source_no)
