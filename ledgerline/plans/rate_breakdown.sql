-- Composite rate per month and line with its four shares, drivers and rank within the month.
WITH f AS (SELECT * FROM {financial_drivers} AS fin),
h AS (SELECT * FROM {headcount_allocation} AS heads),
d AS (
    SELECT coalesce(f.date, h.date) AS date, coalesce(f.bus_line, h.bus_line) AS bus_line,
           coalesce(f.revenue, 0) AS revenue, coalesce(f.gross_profit, 0) AS gross_profit,
           coalesce(f.net_profit, 0) AS net_profit, coalesce(h.personnel_count, 0) AS personnel_count
    FROM f FULL JOIN h ON h.date = f.date AND h.bus_line = f.bus_line
),
s AS (
    SELECT *,
        coalesce(abs(revenue::DOUBLE) / nullif(sum(abs(revenue::DOUBLE)) OVER (PARTITION BY date), 0), 0) AS revenue_share,
        coalesce(abs(gross_profit::DOUBLE) / nullif(sum(abs(gross_profit::DOUBLE)) OVER (PARTITION BY date), 0), 0) AS gross_share,
        coalesce(abs(net_profit::DOUBLE) / nullif(sum(abs(net_profit::DOUBLE)) OVER (PARTITION BY date), 0), 0) AS net_share,
        coalesce(abs(personnel_count::DOUBLE) / nullif(sum(abs(personnel_count::DOUBLE)) OVER (PARTITION BY date), 0), 0) AS headcount_share
    FROM d
),
r AS (
    SELECT *, CAST((revenue_share + gross_share + net_share + headcount_share) / 4 AS DECIMAL(13,10)) AS rate FROM s
)
SELECT date, bus_line, CAST(row_number() OVER (PARTITION BY date ORDER BY rate DESC, bus_line) AS INTEGER) AS position,
       rate, revenue_share, gross_share, net_share, headcount_share,
       CAST(revenue AS DECIMAL(24,6)) AS revenue, CAST(gross_profit AS DECIMAL(24,6)) AS gross_profit,
       CAST(net_profit AS DECIMAL(24,6)) AS net_profit, CAST(personnel_count AS DOUBLE) AS personnel_count
FROM r WHERE rate <> 0
