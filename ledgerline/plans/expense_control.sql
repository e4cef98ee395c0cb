-- Spending of 2025 against expense plan B2501 per unit, account, nature and month.
WITH plan AS (
    SELECT o.target AS unit, substr(e.target, 1, 4) AS account, e.class_1 AS item, p.date AS month, p.amt AS plan, 0 AS actual
    FROM {budget_extract} AS p
    LEFT JOIN code_maps o ON o.dimension = '组织' AND o.code = p.org_code
    LEFT JOIN code_maps e ON e.dimension = '费用' AND e.code = p.expense_key
    WHERE p.feed = 'expense' AND p.date IS NOT NULL
    UNION ALL
    SELECT unique_lvl, prim_subj, exp_item_code, date_trunc('month', acct_period)::DATE, 0, exp_amt FROM expense_docs WHERE year(acct_period) = 2025
),
sums AS (
    SELECT p.unit, p.account, i.exp_nature AS nature, p.month, coalesce(sum(p.plan), 0) AS plan_amt, coalesce(sum(p.actual), 0) AS actual_amt
    FROM plan p LEFT JOIN expense_items i ON i.encoding = p.item GROUP BY ALL
)
SELECT *, sum(plan_amt) OVER year_to_date AS ytd_plan, sum(actual_amt) OVER year_to_date AS ytd_actual,
       sum(plan_amt) OVER (PARTITION BY unit, account, nature) - sum(actual_amt) OVER year_to_date AS year_left
FROM sums WINDOW year_to_date AS (PARTITION BY unit, account, nature ORDER BY month)
