"""Reading the finance tables of a warehouse folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy:
operators add filters and projections, and Catalyst pushes them into the
scan (``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = (
    "revenue_docs", "expense_docs", "pnl_docs", "receivable_docs", "elim_balances",
    "payroll_counts", "alloc_rules", "ic_entries",
)
DIMENSION_TABLES = ("org_units", "expense_items", "line_rates", "account_aliases")


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


class Warehouse:
    """Lazy accessor for the tables under one folder: ``Warehouse(spark, root).expense_docs``.

    Each table is resolved (files listed, footers read for the schema) once
    per accessor; later uses share that DataFrame, and Catalyst gives each
    branch of a plan its own instance of the relation.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """The same folder with some tables replaced by other rows."""
        other = Warehouse(self.spark, self.root)
        other._tables = {**self._tables, **tables}
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]
