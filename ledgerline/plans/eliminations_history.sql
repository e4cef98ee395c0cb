-- Monthly eliminations over all history; January and first observations keep their value.
WITH v AS (
    SELECT subj_name, unique_lvl, date, coalesce(sum(offset_num), 0) AS value
    FROM elim_balances GROUP BY ALL
)
SELECT subj_name, unique_lvl, date,
       CAST(CASE WHEN month(date) = 1 OR lag(value) OVER w IS NULL THEN value
                 ELSE value - lag(value) OVER w END AS DECIMAL(24,6)) AS offset_num
FROM v
WINDOW w AS (PARTITION BY subj_name, unique_lvl ORDER BY date)
