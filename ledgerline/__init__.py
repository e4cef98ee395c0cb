"""ledgerline: management-accounting jobs on Spark.

Allocation of revenue, expense, other P&L and balances to business lines,
shared-cost rates, company and business-line profit statements with
eliminations, intercompany reconciliation and period-safe table loads, all
written as DataFrame transformations.
"""

__version__ = "0.1.0"
