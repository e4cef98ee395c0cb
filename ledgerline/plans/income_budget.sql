-- Income plan with customer, indicator, unit and product; two accounts are negative cost.
SELECT p.org_code, o.target AS unique_lvl, p.cust_code, c.target AS cust_name, c.class_1 AS cust_category, c.class_2 AS region,
       p.prod_code AS product_code, g.target AS product_name, p.ind_code AS indicator_code, i.class_1 AS indicator_name,
       CASE WHEN p.ind_code NOT IN ('BA01050302', 'BA01051404') AND strpos(i.class_1, '收入') > 0 THEN '营业收入' ELSE '营业成本' END AS account,
       p.bus_line, p.date, CASE WHEN p.ind_code IN ('BA01050302', 'BA01051404') THEN -p.amt ELSE p.amt END AS amount, 'B2501' AS version
FROM {budget_extract} AS p
JOIN code_maps o ON o.dimension = '组织' AND o.code = p.org_code
JOIN code_maps c ON c.dimension = '客户' AND c.code = p.cust_code
JOIN code_maps g ON g.dimension = '产品' AND g.code = p.prod_code
JOIN code_maps i ON i.dimension = '指标' AND i.code = p.ind_code
WHERE p.feed = 'income'
