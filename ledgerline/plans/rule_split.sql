-- Revenue rows of documents with revenue rules, once per rule.
SELECT f.source_no, f.acct_period, r.unique_lvl, f.unique_lvl AS source_lvl, r.bus_line, r.category, r.rate,
       CAST(f.amt_tax_exc_loc * r.rate AS DECIMAL(24,6)) AS amt_tax_exc_loc,
       CAST(f.cost_amt * r.rate AS DECIMAL(24,6)) AS cost_amt
FROM revenue_docs f
JOIN alloc_rules r ON r.source_no = f.source_no AND r.class = '收入'
