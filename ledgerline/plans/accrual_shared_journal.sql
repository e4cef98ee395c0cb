-- Shared-rate journals for pool postings of documents with a shared-rate accrual rule.
WITH ledger AS (SELECT * FROM {other_pnl_allocation} AS allocated),
pool AS (
    SELECT date, year, source_no, unique_lvl, source_lvl, prim_subj, CAST(sum(mo_amt) AS DECIMAL(24,6)) AS s
    FROM ledger
    WHERE bus_line = '无'
      AND source_no IN (SELECT source_no FROM alloc_rules WHERE class = '预提-综合比例')
      AND date IS NOT NULL AND year IS NOT NULL AND source_no IS NOT NULL AND unique_lvl IS NOT NULL
      AND source_lvl IS NOT NULL AND prim_subj IS NOT NULL
    GROUP BY ALL
),
spread AS (
    SELECT p.*, r.bus_line AS line, r.rate, CAST(p.s * r.rate AS DECIMAL(24,6)) AS amt
    FROM pool p JOIN line_rates r ON r.date = p.date
)
SELECT source_no, '业报调整' AS fin_con, '预提损益分摊' AS fin_ind, unique_lvl, source_lvl, line AS bus_line,
       '预提费用' AS category, prim_subj, date, year, amt AS mo_amt, rate
FROM spread WHERE amt <> 0
UNION ALL
SELECT source_no, '业报调整', '预提损益冲销', unique_lvl, source_lvl, '无', '预提费用', prim_subj, date, year,
       -amt, rate
FROM spread WHERE amt <> 0
