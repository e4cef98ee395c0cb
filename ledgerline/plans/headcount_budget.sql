-- Planned people at month end.
SELECT p.org_code, o.target AS unique_lvl, p.dept_name, p.bus_line, p.date, p.amt AS heads, 'B2501' AS version
FROM {budget_extract} AS p JOIN code_maps o ON o.dimension = '组织' AND o.code = p.org_code
WHERE p.feed = 'headcount'
