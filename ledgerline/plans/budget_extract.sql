-- Rows of the six planning feeds of 2025, version B2501, with date, expense key and published line.
WITH plan AS (
    SELECT *, CASE WHEN feed IN ('expense', 'income', 'profit') AND bus_line = '待分摊业务线' THEN '抵销数' ELSE bus_line END AS line,
           try_cast(year || '-' || lpad(nullif(regexp_extract(period, '^([0-9]{1,2})月份$', 1), ''), 2, '0') || '-01' AS DATE) AS date,
           CASE WHEN feed = 'expense'
                THEN dept_attr || '-' || coalesce(nullif(asset_type, ''), '默认成员') || '-' || subj_code END AS expense_key
    FROM plan_lines
    WHERE year = '2025' AND version = 'B2501' AND feed <> 'volume_actual'
      AND (feed <> 'volume' OR subj_code = 'BA0116') AND (feed <> 'profit' OR ind_code IS DISTINCT FROM 'ARPT0122')
)
SELECT * EXCLUDE (line) REPLACE (line AS bus_line) FROM plan
