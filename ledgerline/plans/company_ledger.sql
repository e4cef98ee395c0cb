-- Unallocated revenue, cost, expense, other P&L and eliminations as one ledger, all months.
WITH rev AS (
    SELECT fin_con, fin_ind, unique_lvl, '营业收入' AS prim_subj, date_trunc('month', acct_period)::DATE AS period,
           amt_tax_exc_loc AS amt FROM revenue_docs
    UNION ALL SELECT fin_con, fin_ind, unique_lvl, '营业成本', date_trunc('month', acct_period)::DATE, cost_amt FROM revenue_docs
    UNION ALL SELECT fin_con, fin_ind, unique_lvl, '营业成本', date_trunc('month', acct_period)::DATE, freight_cost FROM revenue_docs
    UNION ALL SELECT fin_con, fin_ind, unique_lvl, '营业成本', date_trunc('month', acct_period)::DATE, soft_cost FROM revenue_docs
    UNION ALL SELECT fin_con, fin_ind, unique_lvl, '营业成本', date_trunc('month', acct_period)::DATE, tariff_cost FROM revenue_docs
),
l AS (
    SELECT fin_con, fin_ind, unique_lvl, prim_subj, period, '收入' AS class, amt FROM rev
    UNION ALL
    SELECT fin_con, fin_ind, unique_lvl, prim_subj, date_trunc('month', acct_period)::DATE, '费用', exp_amt
    FROM expense_docs
    UNION ALL
    SELECT fin_con, fin_ind, unique_lvl, prim_subj, date_trunc('month', date)::DATE, '其他', mo_amt
    FROM pnl_docs
    WHERE prim_subj NOT IN ('营业利润', '净利润', '利润总额', '营业收入', '营业成本', '销售费用', '管理费用',
                            '研发费用', '财务费用', '政府补贴', '分摊税费', '分摊收益', '退税收入')
    UNION ALL
    SELECT NULL, NULL, unique_lvl, subj_name, date_trunc('month', date)::DATE, '抵销数', offset_num
    FROM {eliminations_history} AS monthly
)
SELECT * FROM l WHERE amt IS NOT NULL AND amt <> 0
