-- Profit and transaction volume of 2025 against plan version B2501, by month.
WITH plans AS (
    SELECT *, try_cast(year || '-' || lpad(regexp_extract(period, '^([0-9]{1,2})月份$', 1), 2, '0') || '-01' AS DATE) AS month
    FROM plan_lines WHERE year = '2025'
),
sides AS (
    SELECT 'profit' AS part, p.month, CASE p.bus_line WHEN '待分摊业务线' THEN '抵销数' ELSE p.bus_line END AS bus_line,
           m.target AS item, p.amt AS plan_amt, NULL AS actual_amt
    FROM plans p LEFT JOIN code_maps m ON m.dimension = '指标' AND m.code = p.ind_code
    WHERE p.feed = 'profit' AND p.version = 'B2501' AND p.ind_code IS DISTINCT FROM 'ARPT0122'
    UNION ALL SELECT 'profit', month, bus_line, item, NULL, amt FROM {line_totals} AS totals WHERE year(month) = 2025
    UNION ALL SELECT 'volume', month, NULL, prod_name, amt * 10000, NULL
    FROM plans WHERE feed = 'volume' AND version = 'B2501' AND subj_code = 'BA0116'
    UNION ALL SELECT 'volume', month, NULL, prod_name, NULL, CAST(amt AS DECIMAL(30,8)) * 0.01 FROM plans WHERE feed = 'volume_actual'
)
SELECT part, month, bus_line, item, coalesce(sum(plan_amt), 0) AS plan_amt, coalesce(sum(actual_amt), 0) AS actual_amt,
       coalesce(sum(actual_amt), 0) - coalesce(sum(plan_amt), 0) AS variance
FROM sides GROUP BY part, month, bus_line, item
