-- Each line's signed share of a front- or middle-office unit's allocated labour expense.
WITH a AS (SELECT * FROM {expense_allocation} AS allocated),
lines AS (
    SELECT acct_period AS date, unique_lvl, bus_line, sum(exp_amt) AS s
    FROM a
    WHERE exp_item_code IN (SELECT encoding FROM expense_items WHERE exp_nature = '人力费用')
      AND unique_lvl IN (SELECT unique_lvl FROM org_units WHERE category IN ('前台', '中台'))
    GROUP BY ALL
),
shares AS (
    SELECT date, unique_lvl, bus_line,
           CASE WHEN sum(s) OVER (PARTITION BY date, unique_lvl) <> 0
                THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY date, unique_lvl) AS DOUBLE) END
               AS expense_ratio
    FROM lines
)
SELECT * FROM shares WHERE expense_ratio IS NOT NULL AND expense_ratio <> 0
