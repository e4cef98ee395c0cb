-- Profit plan with unit and account.
SELECT p.org_code, o.target AS unique_lvl, p.bus_line, i.target AS account, p.date, p.amt AS amount, 'B2501' AS version
FROM {budget_extract} AS p
JOIN code_maps o ON o.dimension = '组织' AND o.code = p.org_code
JOIN code_maps i ON i.dimension = '指标' AND i.code = p.ind_code
WHERE p.feed = 'profit'
