-- Sales against the counterparty's purchases per pair and date.
WITH s AS (SELECT * FROM {recon_staging} AS staged),
l AS (SELECT co_abbr AS company, cp_abbr AS counterparty, date, sum(amt) AS v
      FROM s WHERE major_cat = '销售发生额' GROUP BY ALL),
r AS (SELECT cp_abbr AS company, co_abbr AS counterparty, date, sum(amt) AS v
      FROM s WHERE major_cat = '采购发生额' GROUP BY ALL),
m AS (
    SELECT coalesce(l.company, r.company) AS company, coalesce(l.counterparty, r.counterparty) AS counterparty,
           coalesce(l.date, r.date) AS date,
           CAST(round_even(coalesce(l.v, 0), 2) AS DECIMAL(24,2)) AS sales_amt,
           CAST(round_even(coalesce(r.v, 0), 2) AS DECIMAL(24,2)) AS purchase_amt
    FROM l FULL JOIN r
      ON l.company IS NOT DISTINCT FROM r.company AND l.counterparty IS NOT DISTINCT FROM r.counterparty
     AND l.date IS NOT DISTINCT FROM r.date
)
SELECT *, CAST(sales_amt - purchase_amt AS DECIMAL(24,2)) AS difference
FROM m WHERE abs(sales_amt - purchase_amt) >= 0.05
