-- Planned transaction volume with product codes, from units of ten thousand.
SELECT p.org_name, p.prod_name AS product_name, m.target AS product_code, p.date, p.amt * 10000 AS amount, 'B2501' AS version
FROM {budget_extract} AS p JOIN code_maps m ON m.dimension = '流水产品' AND m.code = p.prod_name
WHERE p.feed = 'volume'
