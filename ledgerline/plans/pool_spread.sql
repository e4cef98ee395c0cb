-- Expense of pool-line units spread at the shared rate of its date.
WITH pool AS (
    SELECT f.source_no, f.unique_lvl, f.acct_period, f.prim_subj, f.exp_amt
    FROM expense_docs f JOIN org_units o ON o.unique_lvl = f.unique_lvl AND o.bus_line = '无'
)
SELECT p.source_no, p.unique_lvl, p.acct_period, p.prim_subj, coalesce(lr.bus_line, '无') AS bus_line,
       '公摊费用' AS category, coalesce(lr.rate, CAST(1 AS DECIMAL(13,10))) AS rate,
       CASE WHEN lr.bus_line IS NULL THEN p.exp_amt ELSE CAST(p.exp_amt * lr.rate AS DECIMAL(24,6)) END AS exp_amt
FROM pool p LEFT JOIN line_rates lr ON lr.date = p.acct_period
