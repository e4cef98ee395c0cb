-- Company statement: account totals and the three profit indicators per entity, unit and month.
WITH l AS (SELECT * FROM {company_ledger} AS ledger),
d AS (
    SELECT fin_con, fin_ind, unique_lvl, period, prim_subj, sum(amt) AS amt FROM l GROUP BY ALL
),
signs(acc, g, o, n) AS (
    VALUES ('营业收入', 1, 1, 1), ('营业成本', -1, -1, -1), ('税金及附加', 0, -1, -1), ('销售费用', 0, -1, -1),
           ('管理费用', 0, -1, -1), ('研发费用', 0, -1, -1), ('财务费用', 0, -1, -1), ('信用减值损失', 0, 1, 1),
           ('资产减值损失', 0, 1, 1), ('资产处置收益', 0, 1, 1), ('公允价值变动收益', 0, 1, 1), ('其他收益', 0, 1, 1),
           ('投资收益', 0, 1, 1), ('营业外收入', 0, 0, 1), ('营业外支出', 0, 0, -1), ('所得税费用', 0, 0, -1)
),
i AS (
    SELECT fin_con, fin_ind, unique_lvl, period,
           sum(amt * coalesce(g, 0)) AS g, sum(amt * coalesce(o, 0)) AS o, sum(amt * coalesce(n, 0)) AS n
    FROM d LEFT JOIN signs ON signs.acc = d.prim_subj
    GROUP BY fin_con, fin_ind, unique_lvl, period
)
SELECT fin_con, fin_ind, unique_lvl, period, prim_subj, 'detail' AS kind, CAST(amt AS DECIMAL(24,6)) AS amt FROM d
UNION ALL SELECT fin_con, fin_ind, unique_lvl, period, '毛利润', 'indicator', CAST(g AS DECIMAL(24,6)) FROM i
UNION ALL SELECT fin_con, fin_ind, unique_lvl, period, '营业利润', 'indicator', CAST(o AS DECIMAL(24,6)) FROM i
UNION ALL SELECT fin_con, fin_ind, unique_lvl, period, '净利润', 'indicator', CAST(n AS DECIMAL(24,6)) FROM i
