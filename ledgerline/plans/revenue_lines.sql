-- Revenue and cost-of-sales rows per business line over all months, before the shared pool is spread.
WITH facts AS (
    SELECT * FROM revenue_docs
    WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0
),
r AS (
    SELECT source_no, unique_lvl AS r_unit, bus_line AS r_line, category AS r_cat, rate AS r_rate
    FROM alloc_rules WHERE class = '收入'
),
alloc AS (
    SELECT f.source_no, f.fin_con, f.fin_ind, r.r_unit AS unique_lvl, f.unique_lvl AS source_lvl,
           r.r_line AS bus_line, r.r_cat AS category, f.acct_period, f.year, r.r_rate AS rate,
           CAST(f.amt_tax_exc_loc * r.r_rate AS DECIMAL(24,6)) AS amt,
           CAST(f.cost_amt * r.r_rate AS DECIMAL(24,6)) AS c1,
           CAST(f.freight_cost * r.r_rate AS DECIMAL(24,6)) AS c2,
           CAST(f.soft_cost * r.r_rate AS DECIMAL(24,6)) AS c3,
           CAST(f.tariff_cost * r.r_rate AS DECIMAL(24,6)) AS c4
    FROM facts f JOIN r ON r.source_no = f.source_no
    UNION ALL
    SELECT f.source_no, f.fin_con, f.fin_ind, f.unique_lvl, f.unique_lvl,
           o.bus_line, CASE WHEN o.bus_line = '无' THEN '无' ELSE '直接归属' END,
           f.acct_period, f.year, CAST(1 AS DECIMAL(13,10)),
           f.amt_tax_exc_loc, f.cost_amt, f.freight_cost, f.soft_cost, f.tariff_cost
    FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source_no = f.source_no)
),
long AS (
    SELECT *, '营业收入' AS prim_subj, amt AS mo_amt FROM alloc WHERE amt IS NOT NULL
    UNION ALL SELECT *, '营业成本', c1 FROM alloc WHERE c1 IS NOT NULL
    UNION ALL SELECT *, '营业成本', c2 FROM alloc WHERE c2 IS NOT NULL
    UNION ALL SELECT *, '营业成本', c3 FROM alloc WHERE c3 IS NOT NULL
    UNION ALL SELECT *, '营业成本', c4 FROM alloc WHERE c4 IS NOT NULL
),
renamed AS (
    SELECT source_no, fin_con, fin_ind, unique_lvl, source_lvl,
           CASE WHEN bus_line = '能源硬件' AND acct_period >= DATE '2025-08-01' THEN '能源运营'
                ELSE bus_line END AS bus_line,
           category, acct_period, year, prim_subj, mo_amt, rate
    FROM long
)
SELECT * FROM renamed
