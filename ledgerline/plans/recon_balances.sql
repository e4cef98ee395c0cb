-- Receivable against payable balances per company, counterparty, alias and date.
WITH s AS (SELECT * FROM {recon_staging} AS staged WHERE major_cat = '往来余额'),
a AS (
    SELECT s.*, coalesce(al.alias, '') AS alias
    FROM s LEFT JOIN account_aliases al ON al.account = s.prim_subj
),
l AS (
    SELECT co_abbr AS company, cp_abbr AS counterparty, alias, date, sum(amt) AS v
    FROM a WHERE strpos(prim_subj, '收') > 0 GROUP BY ALL
),
r AS (
    SELECT cp_abbr AS company, co_abbr AS counterparty, alias, date, sum(amt) AS v
    FROM a WHERE strpos(prim_subj, '付') > 0 AND co_abbr IS NOT NULL AND cp_abbr IS NOT NULL GROUP BY ALL
),
m AS (
    SELECT coalesce(l.company, r.company) AS company, coalesce(l.counterparty, r.counterparty) AS counterparty,
           coalesce(l.alias, r.alias) AS alias, coalesce(l.date, r.date) AS date,
           CAST(round_even(coalesce(l.v, 0), 2) AS DECIMAL(24,2)) AS receivable_amt,
           CAST(round_even(coalesce(r.v, 0), 2) AS DECIMAL(24,2)) AS payable_amt
    FROM l FULL JOIN r
      ON l.company IS NOT DISTINCT FROM r.company AND l.counterparty IS NOT DISTINCT FROM r.counterparty
     AND l.alias IS NOT DISTINCT FROM r.alias AND l.date IS NOT DISTINCT FROM r.date
)
SELECT *, CAST(receivable_amt - payable_amt AS DECIMAL(24,2)) AS difference
FROM m WHERE abs(receivable_amt - payable_amt) >= 0.01
