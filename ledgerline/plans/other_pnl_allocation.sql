-- Other P&L per business line over all months, rule unit in source_lvl.
WITH facts AS (
    SELECT * FROM pnl_docs
    WHERE prim_subj NOT IN ('营业利润', '净利润', '利润总额', '营业收入', '营业成本',
                            '销售费用', '管理费用', '研发费用', '财务费用')
),
r AS (
    SELECT source_no, unique_lvl AS r_unit, bus_line AS r_line, category AS r_cat, rate AS r_rate
    FROM alloc_rules WHERE class = '其他'
),
accrual AS (
    SELECT DISTINCT source_no FROM alloc_rules WHERE class IN ('预提-综合比例', '预提-特殊比例')
),
alloc AS (
    SELECT f.source_no, f.fin_con, f.fin_ind, f.unique_lvl, r.r_unit AS source_lvl, r.r_line AS bus_line,
           r.r_cat AS category, f.prim_subj, f.date, f.year,
           CAST(f.mo_amt * r.r_rate AS DECIMAL(24,6)) AS mo_amt, r.r_rate AS rate
    FROM facts f JOIN r ON r.source_no = f.source_no
    UNION ALL
    SELECT f.source_no, f.fin_con, f.fin_ind, f.unique_lvl, f.unique_lvl, o.bus_line,
           CASE WHEN o.bus_line = '无' THEN '无' ELSE '直接归属' END, f.prim_subj, f.date, f.year,
           f.mo_amt, CAST(1 AS DECIMAL(13,10))
    FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
    WHERE (NOT EXISTS (SELECT 1 FROM r WHERE r.source_no = f.source_no)
           AND f.unique_lvl IS NOT NULL AND strpos(f.unique_lvl, '无归属') = 0)
       OR EXISTS (SELECT 1 FROM accrual a WHERE a.source_no = f.source_no)
)
SELECT * FROM alloc WHERE mo_amt IS NOT NULL
