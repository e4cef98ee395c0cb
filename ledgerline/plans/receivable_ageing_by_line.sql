-- Allocated receivable balance, overdue and ageing over a year per month and line.
WITH facts AS (
    SELECT * FROM receivable_docs WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0
),
r AS (SELECT * FROM alloc_rules WHERE class = '应收'),
a AS (
    SELECT f.acct_period, r.bus_line, CAST(f.ar_balance * r.rate AS DECIMAL(24,6)) AS ar,
           CAST(f.ovd_amt * r.rate AS DECIMAL(24,6)) AS ovd,
           CAST(f.acct_age_1_2y * r.rate AS DECIMAL(24,6)) AS a1,
           CAST(f.acct_age_2_3y * r.rate AS DECIMAL(24,6)) AS a2,
           CAST(f.acct_age_3y_plus * r.rate AS DECIMAL(24,6)) AS a3
    FROM facts f JOIN r ON r.source_no = f.source_no
    UNION ALL
    SELECT f.acct_period, o.bus_line, f.ar_balance, f.ovd_amt, f.acct_age_1_2y, f.acct_age_2_3y, f.acct_age_3y_plus
    FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source_no = f.source_no)
),
g AS (
    SELECT acct_period, bus_line, coalesce(sum(ar), 0) AS ar_balance, coalesce(sum(ovd), 0) AS ovd_amt,
           coalesce(sum(a1), 0) + coalesce(sum(a2), 0) + coalesce(sum(a3), 0) AS aged_over_1y
    FROM a GROUP BY acct_period, bus_line
)
SELECT acct_period, bus_line, CAST(ar_balance AS DECIMAL(38,6)) AS ar_balance, CAST(ovd_amt AS DECIMAL(38,6)) AS ovd_amt,
       CAST(aged_over_1y AS DECIMAL(38,6)) AS aged_over_1y,
       CASE WHEN ar_balance <> 0 THEN CAST(ovd_amt AS DOUBLE) / CAST(ar_balance AS DOUBLE) END AS overdue_share
FROM g
