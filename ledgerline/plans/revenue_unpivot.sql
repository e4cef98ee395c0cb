-- Revenue rows as one revenue row and one cost-of-sales row per non-null cost.
SELECT source_no, unique_lvl, acct_period, '营业收入' AS prim_subj, NULL AS cost_kind,
       amt_tax_exc_loc AS mo_amt, tax_amt
FROM revenue_docs WHERE amt_tax_exc_loc IS NOT NULL
UNION ALL SELECT source_no, unique_lvl, acct_period, '营业成本', 'cost_amt', cost_amt, tax_amt
FROM revenue_docs WHERE cost_amt IS NOT NULL
UNION ALL SELECT source_no, unique_lvl, acct_period, '营业成本', 'freight_cost', freight_cost, tax_amt
FROM revenue_docs WHERE freight_cost IS NOT NULL
UNION ALL SELECT source_no, unique_lvl, acct_period, '营业成本', 'soft_cost', soft_cost, tax_amt
FROM revenue_docs WHERE soft_cost IS NOT NULL
UNION ALL SELECT source_no, unique_lvl, acct_period, '营业成本', 'tariff_cost', tariff_cost, tax_amt
FROM revenue_docs WHERE tariff_cost IS NOT NULL
