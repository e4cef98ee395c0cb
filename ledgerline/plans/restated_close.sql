-- Profit per month and line before and after the rows changed since 2025-10-01.
WITH earlier AS (
    WITH revenue_docs AS (SELECT * FROM main.revenue_docs WHERE last_modified <= TIMESTAMP '2025-10-01'),
         expense_docs AS (SELECT * FROM main.expense_docs WHERE last_modified <= TIMESTAMP '2025-10-01')
    SELECT month, bus_line, item, sum(amt) AS amt FROM {line_totals} AS totals GROUP BY ALL
),
later AS (SELECT month, bus_line, item, sum(amt) AS amt FROM {line_totals} AS totals GROUP BY ALL)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.bus_line, b.bus_line) AS bus_line, coalesce(a.item, b.item) AS item,
       coalesce(b.amt, 0) AS before_amt, coalesce(a.amt, 0) AS after_amt, after_amt - before_amt AS change
FROM later a FULL JOIN earlier b
  ON a.month = b.month AND a.bus_line IS NOT DISTINCT FROM b.bus_line AND a.item = b.item
WHERE coalesce(a.amt, 0) <> coalesce(b.amt, 0)
