-- Plan keys that version B2507 added to, dropped from or changed against B2501 of 2025.
WITH keyed AS (
    SELECT feed,
           CASE WHEN feed <> 'rates' THEN try_cast(year || '-' || lpad(regexp_extract(period, '^([0-9]{1,2})月份$', 1), 2, '0') || '-01' AS DATE)
           END AS month,
           CASE feed WHEN 'volume' THEN org_name WHEN 'rates' THEN NULL ELSE org_code END AS org,
           CASE WHEN feed <> 'volume' THEN bus_line END AS bus_line,
           CASE feed WHEN 'expense' THEN subj_code WHEN 'volume' THEN prod_name WHEN 'headcount' THEN NULL ELSE ind_code END AS code,
           version, amt
    FROM plan_lines WHERE year = '2025' AND version IN ('B2501', 'B2507') AND feed <> 'volume_actual'
),
sums AS (
    SELECT feed, month, org, bus_line, code,
           coalesce(sum(amt) FILTER (version = 'B2501'), 0) AS old_value, coalesce(sum(amt) FILTER (version = 'B2507'), 0) AS new_value,
           count(*) FILTER (version = 'B2501') AS old_rows, count(*) FILTER (version = 'B2507') AS new_rows
    FROM keyed GROUP BY ALL
)
SELECT feed, month, org, bus_line, code,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped' ELSE 'changed' END AS status,
       old_value, new_value, new_value - old_value AS change
FROM sums WHERE old_rows = 0 OR new_rows = 0 OR old_value <> new_value
