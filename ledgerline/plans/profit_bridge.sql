-- Company statement against business-line statement per month and item, with the part that has no unit.
WITH lost AS (
    SELECT period AS month, prim_subj AS item, sum(amt) AS amt FROM {company_ledger} AS ledger
    WHERE class <> '抵销数' AND (unique_lvl IS NULL OR strpos(unique_lvl, '无归属') > 0) GROUP BY ALL
),
signs AS (
    SELECT unnest(['营业收入', '营业成本', '税金及附加', '销售费用', '管理费用', '研发费用', '财务费用', '信用减值损失', '资产减值损失',
                   '资产处置收益', '公允价值变动收益', '其他收益', '投资收益', '营业外收入', '营业外支出', '所得税费用']) AS item,
           unnest([1, -1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]) AS gross,
           unnest([1, -1, -1, -1, -1, -1, -1, 1, 1, 1, 1, 1, 1, 0, 0, 0]) AS operating,
           unnest([1, -1, -1, -1, -1, -1, -1, 1, 1, 1, 1, 1, 1, 1, -1, -1]) AS net
),
lost_items AS (
    SELECT month, 'detail' AS kind, item, amt FROM lost
    UNION ALL SELECT month, 'indicator', '毛利润', sum(amt * gross) FROM lost JOIN signs USING (item) GROUP BY ALL
    UNION ALL SELECT month, 'indicator', '营业利润', sum(amt * operating) FROM lost JOIN signs USING (item) GROUP BY ALL
    UNION ALL SELECT month, 'indicator', '净利润', sum(amt * net) FROM lost JOIN signs USING (item) GROUP BY ALL
),
company AS (SELECT period AS month, kind, prim_subj AS item, sum(amt) AS amt FROM {company_profit} AS statement GROUP BY ALL),
lines AS (SELECT month, kind, item, sum(amt) AS amt FROM {line_totals} AS totals GROUP BY ALL)
SELECT month, kind, item, coalesce(c.amt, 0) AS company_amt, coalesce(l.amt, 0) AS line_amt,
       coalesce(u.amt, 0) AS unattributed_amt, company_amt - line_amt - unattributed_amt AS other_gap
FROM company c FULL JOIN lines l USING (month, kind, item) LEFT JOIN lost_items u USING (month, kind, item)
