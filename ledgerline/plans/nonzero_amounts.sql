-- Other-P&L postings with a non-null, non-zero amount.
SELECT * FROM pnl_docs WHERE mo_amt IS NOT NULL AND mo_amt <> 0
