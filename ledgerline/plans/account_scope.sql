-- Other-P&L rows without the accounts the allocation reader excludes.
SELECT * FROM pnl_docs
WHERE prim_subj NOT IN ('营业利润', '净利润', '利润总额', '营业收入', '营业成本',
                        '销售费用', '管理费用', '研发费用', '财务费用')
