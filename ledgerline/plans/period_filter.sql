-- Every dated revenue row.
SELECT * FROM revenue_docs WHERE acct_period IS NOT NULL
