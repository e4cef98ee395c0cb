-- Profit indicators of each line by month, with earlier months and years.
WITH found AS (SELECT * FROM {line_totals} AS totals WHERE kind = 'indicator'),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month, min(month) AS first FROM found),
series AS (
    SELECT m.month, m.first, l.bus_line, i.item
    FROM months m, (SELECT DISTINCT bus_line FROM found) l, (SELECT unnest(['毛利润', '营业利润', '净利润']) AS item) i
),
amounts AS (
    SELECT s.*, coalesce(f.amt, 0) AS amt
    FROM series s LEFT JOIN found f ON f.month = s.month AND f.item = s.item AND f.bus_line IS NOT DISTINCT FROM s.bus_line
),
dated AS (SELECT *, sum(amt) OVER (PARTITION BY bus_line, item, year(month) ORDER BY month) AS ytd FROM amounts)
SELECT d.month, d.bus_line, d.item, d.amt, p.amt AS prev_amt, y.amt AS last_year_amt, d.ytd AS ytd_amt,
       CASE WHEN make_date(year(d.month) - 1, 1, 1) >= d.first THEN y.ytd END AS last_year_ytd_amt
FROM dated d
LEFT JOIN dated p ON p.month = d.month - INTERVAL 1 MONTH AND p.item = d.item AND p.bus_line IS NOT DISTINCT FROM d.bus_line
LEFT JOIN dated y ON y.month = d.month - INTERVAL 1 YEAR AND y.item = d.item AND y.bus_line IS NOT DISTINCT FROM d.bus_line
