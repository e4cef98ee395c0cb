-- The three reconciliation results in one layout with ISO text dates.
SELECT 'balances' AS result, company, counterparty, alias, strftime(date, '%Y-%m-%d') AS date,
       receivable_amt AS left_amt, payable_amt AS right_amt, difference
FROM {recon_balances} AS balances
UNION ALL
SELECT 'trade', company, counterparty, CAST(NULL AS VARCHAR), strftime(date, '%Y-%m-%d'), sales_amt, purchase_amt,
       difference
FROM {recon_trade} AS trade
UNION ALL
SELECT 'cash', company, counterparty, alias, strftime(date, '%Y-%m-%d'), receipt_amt, payment_amt, difference
FROM {recon_cashflow} AS cash
