-- Stock rows split by the rules each row carries, or whole at their unit's line.
WITH facts AS (SELECT * FROM stock_docs WHERE unique_lvl IS NOT NULL AND strpos(unique_lvl, '无归属') = 0),
split AS (
    SELECT f.*, unnest(f.rules) AS rule FROM facts f WHERE len(f.rules) > 0
)
SELECT class, source_no, acct_period, rule.bus_line AS bus_line, CAST(ref_amt * rule.rate AS DECIMAL(24,6)) AS ref_amt,
       CAST(amt_1_2y * rule.rate AS DECIMAL(24,6)) AS amt_1_2y, CAST(amt_2_3y * rule.rate AS DECIMAL(24,6)) AS amt_2_3y,
       CAST(amt_3y_plus * rule.rate AS DECIMAL(24,6)) AS amt_3y_plus, CAST(order_amount * rule.rate AS DECIMAL(24,6)) AS order_amount,
       CAST(unreceived_inventory * rule.rate AS DECIMAL(24,6)) AS unreceived_inventory
FROM split
UNION ALL
SELECT f.class, f.source_no, f.acct_period, o.bus_line, f.ref_amt, f.amt_1_2y, f.amt_2_3y, f.amt_3y_plus, f.order_amount, f.unreceived_inventory
FROM facts f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl WHERE coalesce(len(f.rules), 0) = 0
