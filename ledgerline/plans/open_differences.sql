-- Unbroken runs of months with a balance difference per company, counterparty and alias.
WITH reported AS (SELECT * FROM {recon_balances} AS balances WHERE date <> DATE '1900-01-01'),
marked AS (
    SELECT *, lag(date) OVER (PARTITION BY company, counterparty, alias ORDER BY date) IS DISTINCT FROM date - INTERVAL 1 MONTH AS starts
    FROM reported
),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY company, counterparty, alias ORDER BY date) AS run FROM marked),
groups AS (
    SELECT regexp_replace(code, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name, min(target) AS target FROM code_maps WHERE dimension = '公司' GROUP BY 1
),
found AS (
    SELECT company, counterparty, alias, min(date) AS first_month, max(date) AS last_month, CAST(count(*) AS INTEGER) AS months_open,
           arg_min(difference, date) AS first_difference, arg_max(difference, date) AS last_difference,
           max(abs(difference)) AS largest_difference, max(date) = (SELECT max(date) FROM reported) AS still_open
    FROM runs GROUP BY company, counterparty, alias, run
)
SELECT f.*, a.target AS company_group, b.target AS counterparty_group
FROM found f
LEFT JOIN groups a ON a.name = regexp_replace(f.company, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')
LEFT JOIN groups b ON b.name = regexp_replace(f.counterparty, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')
