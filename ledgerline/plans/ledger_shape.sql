-- Allocated expense in the business-line ledger layout.
SELECT source_no, fin_con, fin_ind, source_lvl AS unique_lvl, unique_lvl AS sec_dist_lvl, bus_line, category,
       prim_subj, acct_period AS date, year, exp_amt AS mo_amt, rate
FROM {expense_allocation} AS allocated
