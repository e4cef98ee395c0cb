-- Revenue, gross and net profit per month and org line of front- and middle-office units.
WITH s AS (SELECT * FROM {company_profit} AS statement),
picked AS (
    SELECT s.period AS date, o.bus_line, s.prim_subj, s.amt
    FROM s JOIN org_units o ON o.unique_lvl = s.unique_lvl
    WHERE o.category IN ('前台', '中台') AND o.bus_line NOT IN ('无', '抵销数')
      AND ((s.prim_subj = '营业收入' AND s.kind = 'detail')
           OR (s.kind = 'indicator' AND s.prim_subj IN ('毛利润', '净利润')))
      AND s.amt IS NOT NULL AND s.amt <> 0
)
SELECT date, bus_line,
       CAST(coalesce(sum(amt) FILTER (WHERE prim_subj = '营业收入'), 0) AS DECIMAL(24,6)) AS revenue,
       CAST(coalesce(sum(amt) FILTER (WHERE prim_subj = '毛利润'), 0) AS DECIMAL(24,6)) AS gross_profit,
       CAST(coalesce(sum(amt) FILTER (WHERE prim_subj = '净利润'), 0) AS DECIMAL(24,6)) AS net_profit
FROM picked GROUP BY date, bus_line
