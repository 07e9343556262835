"""Star schema: customer, branch and product dimensions; account, transaction,
loan and card facts.

Two grains are offered.

* **Entity grain** (default): each business key once, from its newest
  delivery.  Dimensions and facts come from :func:`newest_per_key`, which
  keeps one row per key in every map task, so hot keys never concentrate.
* **As-written grain** (``*_wide``): the flattened cross product the original
  silver table produces, over the one document kept per file time.  Instead of
  materialising that product, every fact row carries ``_weight``: the number
  of copies the cross product would hold.  For one customer record, with
  ``b(a) = max(1, beneficiaries of a)``, ``A = max(1, sum b(a))`` and ``T``,
  ``L``, ``C`` the transaction, loan and card counts floored at 1, an account
  row has weight ``b(a)*T*L*C``, a transaction ``A*L*C`` and a loan ``A*T*C``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.lineage import cut_lineage
from bankmart.operators.snapshot import (
    RECORD_ORDER,
    distinct_records,
    kept_documents,
    newest_per_key,
    parent_lineage,
)
from bankmart.schema import (
    ACCOUNT_FIELDS,
    CARD_FIELDS,
    CUSTOMER_FIELDS,
    DIM_BRANCH_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_ACCOUNT_COLUMNS,
    FACT_CARD_COLUMNS,
    FACT_LOAN_COLUMNS,
    FACT_TRANSACTION_COLUMNS,
    LOAN_FIELDS,
    TRANSACTION_FIELDS,
)
from bankmart.sources.records import Feed


def _rename(df: DataFrame, mapping: list[tuple[str, str]], extra: tuple[str, ...] = ()) -> DataFrame:
    return df.selectExpr(*[f"`{src}` AS `{dst}`" for dst, src in mapping], *extra)


# --------------------------------------------------------------------------
# Entity grain
# --------------------------------------------------------------------------

def _with_parent(children: DataFrame, feed: Feed, extra: tuple[str, ...] = ("primary_branch_id",)) -> DataFrame:
    """Attach the parent record's time, file and branch to child rows."""
    return children.join(parent_lineage(feed.customers, extra), "rec_id")


_CHILD_TABLES = {
    "accounts": ("account_id", ACCOUNT_FIELDS, ("beneficiaries",)),
    "transactions": ("transaction_id", TRANSACTION_FIELDS, ()),
    "loans": ("loan_id", LOAN_FIELDS, ()),
    "cards": ("card_id", CARD_FIELDS, ()),
}


def _told_apart_by(table: str) -> tuple[str, ...]:
    """All columns of a child table but its key and free text, which is long and seldom used."""
    key, fields, extra = _CHILD_TABLES[table]
    return ("customer_id", *[f.name for f in fields if f.name not in (key, "transaction_description")], *extra)


#: Key of each current table, and the columns that decide between rows of one record with the same key.
CURRENT_KEYS = {
    "customers": ("customer_id", ()),
    "branches": ("primary_branch_id", ()),
    "products": ("product_id", ("product_name", "product_type", "product_category")),
    **{table: (key, _told_apart_by(table)) for table, (key, _, _) in _CHILD_TABLES.items()},
}


def candidates(feed: Feed, table: str) -> DataFrame:
    """Rows competing for a current-table key, with the record order columns.

    The current table is the newest row per key (:func:`newest_per_key`),
    whether computed at once or merged batch by batch, since the newest of a
    union is the newest of the parts' newest.
    """
    if table == "customers":
        return feed.customers.select(*RECORD_ORDER, "doc_key", "bank_name", *[f.name for f in CUSTOMER_FIELDS])
    if table == "branches":
        return feed.customers.select(*RECORD_ORDER, *[src for _, src in DIM_BRANCH_COLUMNS])
    if table == "products":
        return _with_parent(feed.accounts.select("rec_id", *[src for _, src in DIM_PRODUCT_COLUMNS]), feed, ())
    key, fields, extra = _CHILD_TABLES[table]
    names = [f.name for f in fields if f.name != key]
    return _with_parent(getattr(feed, table).select("rec_id", key, "customer_id", *names, *extra), feed)


def current(feed: Feed, table: str) -> DataFrame:
    """Newest candidate per key, with the record order columns."""
    key, ties = CURRENT_KEYS[table]
    return newest_per_key(candidates(feed, table), [key], ties)


# Published gold tables: the current table each is built from and its columns.
GOLD_FROM_CURRENT = {
    "dim_customer": ("customers", DIM_CUSTOMER_COLUMNS),
    "dim_branch": ("branches", DIM_BRANCH_COLUMNS),
    "dim_product": ("products", DIM_PRODUCT_COLUMNS),
    "fact_account_balances": ("accounts", FACT_ACCOUNT_COLUMNS),
    "fact_transactions": ("transactions", FACT_TRANSACTION_COLUMNS),
    "fact_loans": ("loans", FACT_LOAN_COLUMNS),
    "fact_cards": ("cards", FACT_CARD_COLUMNS),
}


def publish(name: str, current_rows: DataFrame) -> DataFrame:
    """Gold table ``name`` from its current rows."""
    return _rename(current_rows, GOLD_FROM_CURRENT[name][1])


def current_customers(feed: Feed) -> DataFrame:
    """Newest record per non-NULL customer_id, all silver columns plus lineage."""
    return current(feed, "customers")


def dim_customer(feed: Feed) -> DataFrame:
    return publish("dim_customer", current(feed, "customers"))


def dim_branch(feed: Feed) -> DataFrame:
    """One row per branch_id with the attributes of its newest delivery."""
    return publish("dim_branch", current(feed, "branches"))


def dim_product(feed: Feed) -> DataFrame:
    """One row per product_id with name, type and category of its newest delivery."""
    return publish("dim_product", current(feed, "products"))


def current_accounts(feed: Feed) -> DataFrame:
    """Newest row per account_id, silver names, with lineage and beneficiaries."""
    return current(feed, "accounts")


def fact_account_balances(feed: Feed) -> DataFrame:
    return publish("fact_account_balances", current(feed, "accounts"))


def fact_transactions(feed: Feed) -> DataFrame:
    return publish("fact_transactions", current(feed, "transactions"))


def fact_loans(feed: Feed) -> DataFrame:
    return publish("fact_loans", current(feed, "loans"))


def fact_cards(feed: Feed) -> DataFrame:
    return publish("fact_cards", current(feed, "cards"))


# --------------------------------------------------------------------------
# As-written grain
# --------------------------------------------------------------------------

def kept_records(feed: Feed) -> DataFrame:
    """Distinct customer records of the documents the as-written silver keeps."""
    return distinct_records(kept_documents(feed.customers))


def _kept_children(children: DataFrame, kept: DataFrame) -> DataFrame:
    """Child rows of kept records, exact copies counted once."""
    return children.join(kept.select("rec_id"), "rec_id", "left_semi").dropDuplicates()


def _beneficiary_factor(col: str = "beneficiaries") -> F.Column:
    n = F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(col))
    return F.greatest(F.lit(1), n).cast("bigint")


def record_weights(feed: Feed, kept: DataFrame | None = None) -> DataFrame:
    """Per kept record: A (accounts with beneficiaries), T, L, C, each floored at 1."""
    kept = kept if kept is not None else kept_records(feed)
    records = kept.select("rec_id", "primary_branch_id")
    acc = (_kept_children(feed.accounts.select("rec_id", "account_id", "beneficiaries"), kept)
           .groupBy("rec_id").agg(F.sum(_beneficiary_factor()).alias("n_acc")))
    counts = []
    for children, name in ((feed.transactions, "n_txn"), (feed.loans, "n_loan"), (feed.cards, "n_card")):
        counts.append(_kept_children(children, kept).groupBy("rec_id").agg(F.count(F.lit(1)).alias(name)))
    out = records
    for part in (acc, *counts):
        out = out.join(part, "rec_id", "left")
    one = F.lit(1).cast("bigint")
    return out.select(
        "rec_id",
        "primary_branch_id",
        F.greatest(one, F.coalesce("n_acc", one)).alias("w_a"),
        F.greatest(one, F.coalesce("n_txn", one)).alias("w_t"),
        F.greatest(one, F.coalesce("n_loan", one)).alias("w_l"),
        F.greatest(one, F.coalesce("n_card", one)).alias("w_c"),
    )


def _wide_fact(feed: Feed, children: DataFrame, key: str, weight: F.Column,
               mapping: list[tuple[str, str]], kept: DataFrame | None, weights: DataFrame | None) -> DataFrame:
    kept = kept if kept is not None else kept_records(feed)
    weights = weights if weights is not None else record_weights(feed, kept)
    rows = _kept_children(children, kept).where(F.col(key).isNotNull()).join(weights, "rec_id")
    return _rename(rows.withColumn("_weight", weight), mapping, ("_weight",))


def fact_account_balances_wide(feed: Feed, kept: DataFrame | None = None,
                               weights: DataFrame | None = None) -> DataFrame:
    w = _beneficiary_factor() * F.col("w_t") * F.col("w_l") * F.col("w_c")
    return _wide_fact(feed, feed.accounts, "account_id", w, FACT_ACCOUNT_COLUMNS, kept, weights)


def fact_transactions_wide(feed: Feed, kept: DataFrame | None = None,
                           weights: DataFrame | None = None) -> DataFrame:
    w = F.col("w_a") * F.col("w_l") * F.col("w_c")
    return _wide_fact(feed, feed.transactions, "transaction_id", w, FACT_TRANSACTION_COLUMNS, kept, weights)


def fact_loans_wide(feed: Feed, kept: DataFrame | None = None, weights: DataFrame | None = None) -> DataFrame:
    w = F.col("w_a") * F.col("w_t") * F.col("w_c")
    return _wide_fact(feed, feed.loans, "loan_id", w, FACT_LOAN_COLUMNS, kept, weights)


def dim_branch_wide(feed: Feed) -> DataFrame:
    """Distinct whole branch rows of the kept documents (a changed branch repeats)."""
    rows = kept_documents(feed.customers).where(F.col("primary_branch_id").isNotNull())
    return _rename(rows, DIM_BRANCH_COLUMNS).distinct()


def dim_product_wide(feed: Feed) -> DataFrame:
    """Distinct whole product rows from accounts of the kept documents."""
    kept_ids = kept_documents(feed.customers).select("rec_id")
    rows = feed.accounts.where(F.col("product_id").isNotNull()).join(kept_ids, "rec_id", "left_semi")
    return _rename(rows, DIM_PRODUCT_COLUMNS).distinct()


class Gold:
    """Lazily built gold tables over one feed."""

    def __init__(self, feed: Feed):
        self.feed = feed

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.feed)

    @cached_property
    def current_customers(self) -> DataFrame:
        return current_customers(self.feed)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return dim_branch(self.feed)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.feed)

    @cached_property
    def current_accounts(self) -> DataFrame:
        return current_accounts(self.feed)

    @cached_property
    def fact_account_balances(self) -> DataFrame:
        return fact_account_balances(self.feed)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return fact_transactions(self.feed)

    @cached_property
    def fact_loans(self) -> DataFrame:
        return fact_loans(self.feed)

    @cached_property
    def fact_cards(self) -> DataFrame:
        return fact_cards(self.feed)

    @cached_property
    def kept(self) -> DataFrame:
        cols = ["rec_id", "src_ts", "src_file", "doc_key", "customer_id", *[src for _, src in DIM_BRANCH_COLUMNS]]
        return cut_lineage(kept_records(self.feed).select(*cols))

    @cached_property
    def weights(self) -> DataFrame:
        return cut_lineage(record_weights(self.feed, self.kept))

    @cached_property
    def fact_account_balances_wide(self) -> DataFrame:
        return fact_account_balances_wide(self.feed, self.kept, self.weights)

    @cached_property
    def fact_transactions_wide(self) -> DataFrame:
        return fact_transactions_wide(self.feed, self.kept, self.weights)

    @cached_property
    def fact_loans_wide(self) -> DataFrame:
        return fact_loans_wide(self.feed, self.kept, self.weights)

    @cached_property
    def dim_branch_wide(self) -> DataFrame:
        return _rename(self.kept.where(F.col("primary_branch_id").isNotNull()), DIM_BRANCH_COLUMNS).distinct()

    @cached_property
    def dim_product_wide(self) -> DataFrame:
        return dim_product_wide(self.feed)
