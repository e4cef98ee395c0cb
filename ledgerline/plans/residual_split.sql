-- Pool rows for the remainder of expense documents whose rule rates total under 1.
WITH totals AS (
    SELECT source_no, coalesce(sum(rate), 0) AS t FROM alloc_rules WHERE class = '费用' GROUP BY source_no
)
SELECT f.source_no, f.unique_lvl, f.unique_lvl AS source_lvl, f.acct_period, f.prim_subj,
       '无' AS bus_line, '公摊费用' AS category, CAST(1 - t.t AS DECIMAL(13,10)) AS rate,
       CAST(f.exp_amt * CAST(1 - t.t AS DECIMAL(13,10)) AS DECIMAL(24,6)) AS exp_amt
FROM expense_docs f JOIN totals t ON t.source_no = f.source_no
WHERE t.t < 1
