-- Other-P&L rows with the deferred-items unit recoded and the unit's attribution.
SELECT p.source_no,
       CASE WHEN p.unique_lvl = '无归属-其他调整-待摊事项' THEN '总部-公共部门-公共部门' ELSE p.unique_lvl END AS unique_lvl,
       p.prim_subj, p.date, p.mo_amt,
       CASE o.category WHEN '前台' THEN '直接归属' WHEN '中台' THEN '间接归属' WHEN '后台' THEN '间接归属'
                       ELSE o.category END AS attribution
FROM pnl_docs p LEFT JOIN org_units o ON o.unique_lvl = p.unique_lvl
