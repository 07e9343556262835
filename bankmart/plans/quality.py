"""Data-quality and load checks over the record and gold tables.

Each check returns a small DataFrame; every count is computed by Spark as an
aggregate, and the labelled one-row results are stacked with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.plans import reports
from bankmart.plans.gold import Gold


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_keys(tables: Mapping[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Rows whose key column is NULL, per (table, column); zero counts are listed."""
    by_table: dict[str, list[str]] = {}
    for table, col in keys:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"'{table}' AS table_name",
                                       f"stack({len(cols)}, {stack}) AS (key_column, null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECORD_KEYS = [
    ("customer_records", "customer_id"),
    ("account_records", "account_id"),
    ("account_records", "customer_id"),
    ("txn_records", "transaction_id"),
    ("txn_records", "customer_id"),
    ("loan_records", "loan_id"),
    ("loan_records", "customer_id"),
    ("card_records", "card_id"),
]


def duplicate_keys(customer_records: DataFrame) -> DataFrame:
    """Customers delivered in more than one record, with record and file counts."""
    per_record = (customer_records.where(F.col("customer_id").isNotNull())
                  .select("customer_id", "rec_id", "src_file").dropDuplicates(["customer_id", "rec_id"]))
    return (per_record.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("src_file").alias("files"))
            .where(F.col("records") > 1))


def orphan_rows(gold: Gold) -> DataFrame:
    """Fact rows whose customer or branch is missing from its dimension (NULL included).

    Each fact is read once: its keys are left-joined to both dimensions'
    keys and both orphan counts come from one aggregation.
    """
    facts = {
        "fact_account_balances": gold.fact_account_balances,
        "fact_transactions": gold.fact_transactions,
        "fact_loans": gold.fact_loans,
    }
    customers = gold.dim_customer.select("customer_id", F.lit(True).alias("_has_customer"))
    branches = gold.dim_branch.select("branch_id", F.lit(True).alias("_has_branch"))
    parts = []
    for fname, fact in facts.items():
        flagged = (fact.select("customer_id", "branch_id")
                   .join(customers, "customer_id", "left").join(branches, "branch_id", "left"))
        counts = flagged.agg(F.count(F.when(F.col("_has_customer").isNull(), 1)).alias("c"),
                             F.count(F.when(F.col("_has_branch").isNull(), 1)).alias("b"))
        parts.append(counts.selectExpr(f"'{fname}' AS fact_table",
                                       "stack(2, 'dim_customer', c, 'dim_branch', b) AS (dim_table, orphans)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_VIEWS: dict[str, Callable[[Gold], DataFrame]] = {
    "kpi_summary": reports.kpi_summary,
    "segment_stats": reports.segment_stats,
    "loan_portfolio": reports.loan_portfolio,
    "monthly_txn_trends": reports.monthly_txn_trends,
    "regional_performance": reports.regional_performance,
    "risk_distribution": reports.risk_distribution,
}


def smoke_views(views: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Check that each view returns rows, reading at most ``n`` of them."""
    parts = [df.limit(n).agg(F.count(F.lit(1)).alias("sample_rows"))
             .select(F.lit(name).alias("view_name"), "sample_rows", (F.col("sample_rows") > 0).alias("ok"))
             for name, df in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
