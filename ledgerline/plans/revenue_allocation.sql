-- Revenue and cost-of-sales rows per business line over all months.
SELECT x.source_no, x.fin_con, x.fin_ind, x.unique_lvl, x.source_lvl,
       coalesce(lr.bus_line, x.bus_line) AS bus_line, x.category, x.acct_period, x.year, x.prim_subj,
       CASE WHEN lr.bus_line IS NOT NULL THEN CAST(x.mo_amt * lr.rate AS DECIMAL(24,6)) ELSE x.mo_amt END AS mo_amt,
       CASE WHEN lr.bus_line IS NOT NULL THEN lr.rate ELSE x.rate END AS rate
FROM {revenue_lines} AS x
LEFT JOIN line_rates lr ON x.bus_line = '无' AND lr.date = x.acct_period
