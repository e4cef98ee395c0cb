-- Receivables and stock per month and business line.
WITH rows AS (
    SELECT acct_period, bus_line, ar_balance AS receivable, ovd_amt AS overdue, 0 AS inventory, 0 AS aged, 0 AS transit, 0 AS unreceived
    FROM {receivable_allocation} AS receivables
    UNION ALL
    SELECT acct_period, bus_line, 0, 0, ref_amt, coalesce(amt_1_2y, 0) + coalesce(amt_2_3y, 0) + coalesce(amt_3y_plus, 0), 0, 0
    FROM {stock_allocation} AS inventory WHERE class = '存货'
    UNION ALL
    SELECT acct_period, bus_line, 0, 0, 0, 0, order_amount, unreceived_inventory FROM {stock_allocation} AS transit WHERE class = '在途存货'
)
SELECT date_trunc('month', acct_period)::DATE AS month, bus_line, coalesce(sum(receivable), 0) AS receivable, coalesce(sum(overdue), 0) AS overdue,
       coalesce(sum(inventory), 0) AS inventory, coalesce(sum(aged), 0) AS aged_inventory, coalesce(sum(transit), 0) AS in_transit,
       coalesce(sum(unreceived), 0) AS unreceived
FROM rows GROUP BY 1, 2
HAVING coalesce(sum(receivable), 0) <> 0 OR coalesce(sum(overdue), 0) <> 0 OR coalesce(sum(inventory), 0) <> 0 OR coalesce(sum(aged), 0) <> 0
    OR coalesce(sum(transit), 0) <> 0 OR coalesce(sum(unreceived), 0) <> 0
