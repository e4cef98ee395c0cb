-- The latest rate set copied to each month of the table's span that has no rates.
WITH span AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM line_rates
),
missing AS (
    SELECT month FROM span WHERE month NOT IN (SELECT DISTINCT date_trunc('month', date)::DATE FROM line_rates)
)
SELECT r.bus_line, m.month AS date, r.rate
FROM line_rates r, missing m
WHERE r.date = (SELECT max(date) FROM line_rates)
