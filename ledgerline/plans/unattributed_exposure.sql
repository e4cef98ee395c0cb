-- Revenue and expense per month that allocation cannot reach, by reason.
WITH f AS (
    SELECT acct_period, unique_lvl, amt_tax_exc_loc AS rev, CAST(NULL AS DECIMAL(24,6)) AS exp FROM revenue_docs
    UNION ALL
    SELECT acct_period, unique_lvl, NULL, exp_amt FROM expense_docs
),
r AS (
    SELECT date_trunc('month', acct_period)::DATE AS month,
           CASE WHEN unique_lvl IS NULL THEN 'null_unit'
                WHEN strpos(unique_lvl, '无归属') > 0 THEN 'unattributed'
                WHEN unique_lvl NOT IN (SELECT unique_lvl FROM org_units) THEN 'unknown_unit' END AS reason,
           rev, exp
    FROM f
)
SELECT month, reason, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(exp), 0) AS DECIMAL(38,6)) AS expense, count(*) AS n_rows
FROM r WHERE reason IS NOT NULL GROUP BY month, reason
