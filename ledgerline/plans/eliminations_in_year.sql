-- Monthly eliminations within each year, all months, numbered in unit, account, date order.
-- A year that starts after January has no earlier value for its first observation, so that one gives no row.
WITH v AS (
    SELECT unique_lvl, subj_name, date, coalesce(sum(offset_num), 0) AS value
    FROM elim_balances WHERE subj_name NOT IN ('营业利润', '净利润', '利润总额') GROUP BY ALL
),
m AS (
    SELECT *, CASE WHEN month(date) = 1 THEN value
                   ELSE value - lag(value) OVER (PARTITION BY unique_lvl, subj_name, year(date) ORDER BY date) END AS mo_amt
    FROM v
)
SELECT unique_lvl, subj_name AS prim_subj, date, year(date) AS year, '抵销数' AS bus_line, '抵销数' AS category,
       CAST(1 AS DECIMAL(13,10)) AS rate, CAST(mo_amt AS DECIMAL(24,6)) AS mo_amt,
       'O' || CAST(row_number() OVER (ORDER BY unique_lvl, subj_name, date) - 1 AS VARCHAR) AS row_id
FROM m WHERE mo_amt <> 0
