-- Documents whose allocated amounts miss what was posted.
WITH posted AS (
    SELECT 'revenue' AS ledger, source_no, acct_period AS date, amt_tax_exc_loc AS amt FROM revenue_docs
    UNION ALL SELECT 'expense', source_no, acct_period, exp_amt FROM expense_docs
    UNION ALL SELECT 'other', source_no, date, mo_amt FROM pnl_docs
    WHERE prim_subj NOT IN ('营业利润', '净利润', '利润总额', '营业收入', '营业成本', '销售费用', '管理费用', '研发费用', '财务费用')
    UNION ALL SELECT 'receivable', source_no, acct_period, ar_balance FROM receivable_docs
    UNION ALL SELECT 'inventory', source_no, acct_period, ref_amt FROM stock_docs WHERE class = '存货'
    UNION ALL SELECT 'in_transit', source_no, acct_period, order_amount FROM stock_docs WHERE class = '在途存货'
),
allocated AS (
    SELECT 'revenue' AS ledger, source_no, acct_period AS date, mo_amt AS amt FROM {revenue_lines} AS revenue WHERE prim_subj = '营业收入'
    UNION ALL SELECT 'expense', source_no, acct_period, exp_amt FROM {expense_lines} AS expense
    UNION ALL SELECT 'other', source_no, date, mo_amt FROM {other_pnl_allocation} AS other
    UNION ALL SELECT 'receivable', source_no, acct_period, ar_balance FROM {receivable_allocation} AS receivable
    UNION ALL SELECT 'inventory', source_no, acct_period, ref_amt FROM {stock_allocation} AS inventory WHERE class = '存货'
    UNION ALL SELECT 'in_transit', source_no, acct_period, order_amount FROM {stock_allocation} AS transit WHERE class = '在途存货'
),
sides AS (
    SELECT ledger, source_no, date, amt AS posted, 0 AS allocated FROM posted
    UNION ALL SELECT ledger, source_no, date, 0, amt FROM allocated
)
SELECT ledger, source_no, date_trunc('month', date)::DATE AS month, coalesce(sum(posted), 0) AS posted_amt,
       coalesce(sum(allocated), 0) AS allocated_amt, coalesce(sum(posted), 0) - coalesce(sum(allocated), 0) AS gap
FROM sides GROUP BY 1, 2, 3 HAVING abs(coalesce(sum(posted), 0) - coalesce(sum(allocated), 0)) >= 0.01
