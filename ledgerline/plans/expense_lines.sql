-- Expense per business line over all months before the pool is spread: rules, residual, defaults, rename.
WITH facts AS (
    SELECT * FROM expense_docs
    WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0
),
r AS (
    SELECT source_no, unique_lvl AS r_unit, bus_line AS r_line, category AS r_cat, rate AS r_rate
    FROM alloc_rules WHERE class = '费用'
),
totals AS (
    SELECT source_no, coalesce(sum(r_rate), 0) AS t FROM r GROUP BY source_no
),
alloc AS (
    SELECT f.source_no, f.fin_con, f.fin_ind, r.r_unit AS unique_lvl, f.unique_lvl AS source_lvl,
           r.r_line AS bus_line, r.r_cat AS category, f.prim_subj, f.exp_item_code, f.acct_period, f.year,
           CAST(f.exp_amt * r.r_rate AS DECIMAL(24,6)) AS exp_amt, r.r_rate AS rate
    FROM facts f JOIN r ON r.source_no = f.source_no
    UNION ALL
    SELECT f.source_no, f.fin_con, f.fin_ind, f.unique_lvl, f.unique_lvl, '无', '公摊费用',
           f.prim_subj, f.exp_item_code, f.acct_period, f.year,
           CAST(f.exp_amt * CAST(1 - t.t AS DECIMAL(13,10)) AS DECIMAL(24,6)),
           CAST(1 - t.t AS DECIMAL(13,10))
    FROM facts f JOIN totals t ON t.source_no = f.source_no
    WHERE t.t < 1
    UNION ALL
    SELECT f.source_no, f.fin_con, f.fin_ind, f.unique_lvl, f.unique_lvl,
           o.bus_line, CASE WHEN o.bus_line = '无' THEN '公摊费用' ELSE '直接归属' END,
           f.prim_subj, f.exp_item_code, f.acct_period, f.year, f.exp_amt, CAST(1 AS DECIMAL(13,10))
    FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source_no = f.source_no)
),
renamed AS (
    SELECT * REPLACE (CASE WHEN bus_line = '能源硬件' AND acct_period >= DATE '2025-08-01' THEN '能源运营'
                           ELSE bus_line END AS bus_line)
    FROM alloc
)
SELECT * FROM renamed
