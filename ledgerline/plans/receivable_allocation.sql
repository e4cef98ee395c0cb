-- Receivable balances per business line over all months.
WITH facts AS (
    SELECT * FROM receivable_docs
    WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0
),
r AS (
    SELECT source_no, unique_lvl AS r_unit, bus_line AS r_line,
           CASE category WHEN '前台' THEN '直接归属' WHEN '中台' THEN '间接归属'
                         WHEN '后台' THEN '间接归属' ELSE category END AS r_cat,
           rate AS r_rate
    FROM alloc_rules WHERE class = '应收'
)
SELECT f.source_no, r.r_unit AS unique_lvl, f.unique_lvl AS source_lvl, r.r_line AS bus_line,
       r.r_cat AS category, f.acct_period, r.r_rate AS rate,
       CAST(f.ar_balance * r.r_rate AS DECIMAL(24,6)) AS ar_balance,
       CAST(f.ovd_amt * r.r_rate AS DECIMAL(24,6)) AS ovd_amt,
       CAST(f.undue_amt * r.r_rate AS DECIMAL(24,6)) AS undue_amt,
       CAST(f.acct_age_3y_plus * r.r_rate AS DECIMAL(24,6)) AS acct_age_3y_plus,
       CAST(f.yr_repay_amt * r.r_rate AS DECIMAL(24,6)) AS yr_repay_amt
FROM facts f JOIN r ON r.source_no = f.source_no
UNION ALL
SELECT f.source_no, f.unique_lvl, f.unique_lvl, o.bus_line,
       CASE WHEN o.bus_line = '无' THEN '无' ELSE '直接归属' END, f.acct_period,
       CAST(1 AS DECIMAL(13,10)), f.ar_balance, f.ovd_amt, f.undue_amt, f.acct_age_3y_plus, f.yr_repay_amt
FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source_no = f.source_no)
