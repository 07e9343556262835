"""Portfolio, risk, fraud and trend reports over the gold tables.

Every report is one DataFrame plan.  Joins between facts are never taken row
by row: each fact is first aggregated to the join key (customer or branch),
then the small per-key results are joined.  At the as-written grain the
cross-join multiplicities are applied as weights, so the plans stay linear in
the data instead of multiplying it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.numeric import count_when, dec, is_true, multiplied, rounded, rounded_in
from bankmart.plans.gold import Gold

def _one() -> Column:
    return F.lit(1).cast("bigint")


def _w(weighted: bool) -> Column:
    return F.col("_weight") if weighted else _one()


def _wdec(weighted: bool) -> Column:
    return _w(weighted).cast("decimal(38,0)")


# --------------------------------------------------------------------------
# V1 bank summary
# --------------------------------------------------------------------------

def kpi_summary(gold: Gold, customers: DataFrame | None = None) -> DataFrame:
    """One row: counts, balances, volumes, exposure, average score, flags.

    Only facts of current customers count (or of ``customers``, a subset of
    the customer dimension).  Each fact is aggregated per customer first
    (map-side partial aggregation), then joined to the customer dimension,
    which is already partitioned by customer.
    """
    dim = (customers if customers is not None else gold.dim_customer).select("customer_id", "credit_score")
    acc = gold.fact_account_balances.groupBy("customer_id").agg(
        F.count("account_id").alias("n_acc"),
        F.sum("current_balance").alias("s_bal"),
        F.count("current_balance").alias("c_bal"),
        F.sum("interest_earned_ytd").alias("s_int"),
    )
    txn = gold.fact_transactions.groupBy("customer_id").agg(
        F.count("transaction_id").alias("n_txn"),
        F.sum("amount").alias("s_amt"),
        count_when(is_true("fraud_is_flagged")).alias("n_flag"),
    )
    loan = gold.fact_loans.groupBy("customer_id").agg(
        F.count("loan_id").alias("n_loan"),
        F.sum("loan_amount").alias("s_lamt"),
        F.sum("outstanding_balance").alias("s_out"),
    )
    per = dim.join(acc, "customer_id", "left").join(txn, "customer_id", "left").join(loan, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return per.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("n_acc"), zero).alias("total_accounts"),
        F.sum("s_bal").alias("total_deposit_balance"),
        (F.sum("s_bal") / F.sum("c_bal")).alias("avg_account_balance"),
        F.sum("s_int").alias("total_interest_earned_ytd"),
        F.coalesce(F.sum("n_txn"), zero).alias("total_transactions"),
        F.sum("s_amt").alias("total_transaction_volume"),
        F.coalesce(F.sum("n_loan"), zero).alias("total_loans"),
        F.sum("s_lamt").alias("total_loan_amount"),
        F.sum("s_out").alias("total_loan_outstanding"),
        F.avg("credit_score").cast("double").alias("avg_credit_score"),
        F.sum(F.coalesce("n_flag", zero)).cast("bigint").alias("flagged_transactions"),
    )


def kpi_summary_wide(gold: Gold) -> DataFrame:
    """The bank summary as written: three facts left-joined per customer.

    A customer's account rows repeat once per transaction and loan copy, and
    so on.  With nA, nT, nL the summed weights per customer (floored at 1), an
    account row counts ``w*nT*nL`` times, a transaction ``w*nA*nL``, a loan
    ``w*nA*nT`` and the customer itself ``nA*nT*nL`` times.  These counts grow
    with the cube of a customer's rows; ``flagged_transactions`` is NULL once it
    passes what a bigint holds.
    """
    dim = gold.dim_customer.select("customer_id", "credit_score")
    ids = dim.select("customer_id")

    def per_customer(df: DataFrame, prefix: str, sums: dict[str, Column], flags: Column | None = None) -> DataFrame:
        w = F.col("_weight").cast("double")
        aggs = [F.sum(F.col("_weight").cast("decimal(38,0)")).alias(f"{prefix}_w")]
        for name, col in sums.items():
            aggs.append(F.sum(col * w).alias(f"{prefix}_s_{name}"))
            aggs.append(F.sum(F.when(col.isNotNull(), w)).alias(f"{prefix}_c_{name}"))
        if flags is not None:
            whole = F.col("_weight").cast("decimal(38,0)")
            aggs.append(F.sum(F.when(flags, whole).otherwise(F.lit(0).cast("decimal(38,0)"))).alias(f"{prefix}_flag"))
        return df.join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(*aggs)

    acc = per_customer(gold.fact_account_balances_wide, "a",
                       {"bal": F.col("current_balance"), "int": F.col("interest_earned_ytd")})
    txn = per_customer(gold.fact_transactions_wide, "t", {"amt": F.col("amount")}, is_true("fraud_is_flagged"))
    loan = per_customer(gold.fact_loans_wide, "l",
                        {"lamt": F.col("loan_amount"), "out": F.col("outstanding_balance")})
    one = F.lit(1).cast("decimal(38,0)")
    per = (dim.join(acc, "customer_id", "left").join(txn, "customer_id", "left").join(loan, "customer_id", "left")
           .withColumn("nA", F.greatest(one, F.coalesce("a_w", one)))
           .withColumn("nT", F.greatest(one, F.coalesce("t_w", one)))
           .withColumn("nL", F.greatest(one, F.coalesce("l_w", one))))
    m_acc = F.col("nT").cast("double") * F.col("nL").cast("double")
    m_txn = F.col("nA").cast("double") * F.col("nL").cast("double")
    m_loan = F.col("nA").cast("double") * F.col("nT").cast("double")
    m_cust = m_acc * F.col("nA").cast("double")
    per = per.select(
        "customer_id",
        (F.col("a_s_bal") * m_acc).alias("bal"),
        (F.col("a_c_bal") * m_acc).alias("bal_n"),
        (F.col("a_s_int") * m_acc).alias("int"),
        (F.col("t_s_amt") * m_txn).alias("amt"),
        (F.col("l_s_lamt") * m_loan).alias("lamt"),
        (F.col("l_s_out") * m_loan).alias("out"),
        (F.col("credit_score") * m_cust).alias("score"),
        F.when(F.col("credit_score").isNotNull(), m_cust).alias("score_n"),
        (F.coalesce(F.col("t_flag"), F.lit(0).cast("decimal(38,0)")) * F.col("nA") * F.col("nL")).alias("flag"),
    )
    # Distinct fact ids of current customers, one row each, counted in the
    # same aggregation as the per-customer sums.
    acc_ids = gold.fact_account_balances_wide.join(ids, "customer_id", "left_semi").select("account_id").distinct()
    txn_ids = gold.fact_transactions_wide.join(ids, "customer_id", "left_semi").select("transaction_id").distinct()
    loan_ids = gold.fact_loans_wide.join(ids, "customer_id", "left_semi").select("loan_id").distinct()
    rows = (per.unionByName(acc_ids, allowMissingColumns=True)
            .unionByName(txn_ids, allowMissingColumns=True)
            .unionByName(loan_ids, allowMissingColumns=True))
    return rows.agg(
        F.count("customer_id").alias("total_customers"),
        F.count("account_id").alias("total_accounts"),
        F.sum("bal").alias("total_deposit_balance"),
        (F.sum("bal") / F.sum("bal_n")).alias("avg_account_balance"),
        F.sum("int").alias("total_interest_earned_ytd"),
        F.count("transaction_id").alias("total_transactions"),
        F.sum("amt").alias("total_transaction_volume"),
        F.count("loan_id").alias("total_loans"),
        F.sum("lamt").alias("total_loan_amount"),
        F.sum("out").alias("total_loan_outstanding"),
        (F.sum("score") / F.sum("score_n")).alias("avg_credit_score"),
        F.sum("flag").try_cast("bigint").alias("flagged_transactions"),
    )


# --------------------------------------------------------------------------
# V2, V6 customer profiles
# --------------------------------------------------------------------------

def segment_stats(gold: Gold) -> DataFrame:
    return gold.dim_customer.groupBy("customer_segment", "customer_tier").agg(
        F.count("customer_id").alias("customer_count"),
        F.avg("annual_income").alias("avg_annual_income"),
        F.avg("credit_score").cast("double").alias("avg_credit_score"),
        F.avg("churn_risk_score").alias("avg_churn_risk"),
        F.avg("lifetime_value_score").alias("avg_lifetime_value"),
        F.avg("total_deposit_balance").alias("avg_deposit_balance"),
        F.avg("total_loan_outstanding").alias("avg_loan_outstanding"),
        F.avg("estimated_net_worth").alias("avg_net_worth"),
    )


def risk_distribution(gold: Gold) -> DataFrame:
    return gold.dim_customer.groupBy(
        "risk_rating", "customer_segment", "kyc_status", "pep_status", "fatca_status"
    ).agg(
        F.count("customer_id").alias("customer_count"),
        F.avg("credit_score").cast("double").alias("avg_credit_score"),
        F.avg("aml_risk_score").alias("avg_aml_risk_score"),
        F.avg("churn_risk_score").alias("avg_churn_risk"),
        F.avg("annual_income").alias("avg_annual_income"),
        F.avg("total_loan_outstanding").alias("avg_loan_outstanding"),
    )


# --------------------------------------------------------------------------
# V3 loan book, V4 monthly trends
# --------------------------------------------------------------------------

def _wavg(col: str, weighted: bool) -> Column:
    if not weighted:
        return F.avg(col).cast("double")
    w = F.col("_weight").cast("double")
    return F.sum(F.col(col) * w) / F.sum(F.when(F.col(col).isNotNull(), w))


def _wsum(col: str, weighted: bool, integral: bool = False) -> Column:
    if not weighted:
        return F.sum(col)
    if integral:
        return F.sum(F.col(col).cast("decimal(38,0)") * F.col("_weight").cast("decimal(38,0)")).cast("bigint")
    return F.sum(F.col(col) * F.col("_weight").cast("double"))


def _ids(col: str, weighted: bool) -> Column:
    """How many entities there are; only as-written rows repeat an id."""
    return F.count_distinct(col) if weighted else F.count(col)


def _loan_portfolio(loans: DataFrame, weighted: bool) -> DataFrame:
    return loans.groupBy("loan_type", "loan_purpose", "loan_status").agg(
        _ids("loan_id", weighted).alias("loan_count"),
        _wsum("loan_amount", weighted).alias("total_loan_amount"),
        _wsum("outstanding_balance", weighted).alias("total_outstanding"),
        _wavg("interest_rate", weighted).alias("avg_interest_rate"),
        _wavg("term_months", weighted).alias("avg_term_months"),
        _wsum("missed_payments", weighted, integral=True).alias("total_missed_payments"),
        _wavg("emi_amount", weighted).alias("avg_emi_amount"),
        _wsum("origination_fee", weighted).alias("total_origination_fees"),
    )


def loan_portfolio(gold: Gold) -> DataFrame:
    return _loan_portfolio(gold.fact_loans, False)


def loan_portfolio_wide(gold: Gold) -> DataFrame:
    return _loan_portfolio(gold.fact_loans_wide, True)


def monthly_trends_of(txns: DataFrame, weighted: bool = False) -> DataFrame:
    """Monthly trends of a transaction fact; with ``weighted`` every row counts ``_weight`` times."""
    w = _w(weighted)
    return txns.groupBy(
        F.trunc("transaction_date", "month").alias("txn_month"), "transaction_type", "channel"
    ).agg(
        _ids("transaction_id", weighted).alias("txn_count"),
        _wsum("amount", weighted).alias("total_amount"),
        _wavg("amount", weighted).alias("avg_amount"),
        F.sum(F.when(is_true("is_international"), w).otherwise(F.lit(0))).cast("bigint").alias("international_count"),
        F.sum(F.when(is_true("fraud_is_flagged"), w).otherwise(F.lit(0))).cast("bigint").alias("fraud_flagged_count"),
    )


def monthly_txn_trends(gold: Gold) -> DataFrame:
    return monthly_trends_of(gold.fact_transactions, False)


def monthly_txn_trends_wide(gold: Gold) -> DataFrame:
    return monthly_trends_of(gold.fact_transactions_wide, True)


# --------------------------------------------------------------------------
# V5 branch performance
# --------------------------------------------------------------------------

GROUP = ["region", "state", "branch_name", "branch_type"]


def _weight_of(df: DataFrame) -> Column:
    return F.col("_weight") if "_weight" in df.columns else _one()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _branch_performance(dim_rows: DataFrame, accounts: DataFrame, loans: DataFrame, cross: bool) -> DataFrame:
    """Branch groups with their accounts and loans, each fact read once.

    ``dim_rows`` may hold a branch more than once (as-written dimension); each
    row contributes the branch's facts again (multiplicity ``m``).  With
    ``cross`` the accounts of a branch are further multiplied by its summed
    loan weight and vice versa, as the as-written account-by-loan join does.
    Every fact row is joined to its branch's groups (a small table) and the
    groups are aggregated in one pass per fact; distinct counts are taken in
    the same aggregation.
    """
    acc = accounts.where(F.col("branch_id").isNotNull())
    lo = loans.where(F.col("branch_id").isNotNull())
    wa = _weight_of(acc).cast("double")
    wl = _weight_of(lo).cast("double")
    groups = dim_rows.groupBy(*GROUP, "branch_id").agg(F.count(F.lit(1)).cast("double").alias("m"))
    if cross:
        acc_w = acc.groupBy("branch_id").agg(F.sum(wa).alias("wA"))
        loan_w = lo.groupBy("branch_id").agg(F.sum(wl).alias("wL"))
        one = F.lit(1.0)
        groups = (groups.join(acc_w, "branch_id", "left").join(loan_w, "branch_id", "left")
                  .select(*GROUP, "branch_id",
                          (F.col("m") * F.greatest(one, F.coalesce("wL", one))).alias("fA"),
                          (F.col("m") * F.greatest(one, F.coalesce("wA", one))).alias("fL")))
    else:
        groups = groups.select(*GROUP, "branch_id", F.col("m").alias("fA"), F.col("m").alias("fL"))
    fa = (acc.select("branch_id", "customer_id", "account_id", "current_balance", "interest_earned_ytd",
                     wa.alias("w"))
          .join(groups.drop("fL"), "branch_id").withColumn("f", F.col("w") * F.col("fA")))
    acc_g = fa.groupBy(*GROUP).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        _ids("account_id", cross).alias("account_count"),
        F.sum(F.col("current_balance") * F.col("f")).alias("total_deposits"),
        (F.sum(F.col("current_balance") * F.col("f"))
         / F.sum(F.when(F.col("current_balance").isNotNull(), F.col("f")))).alias("avg_account_balance"),
        F.sum(F.col("interest_earned_ytd") * F.col("f")).alias("total_interest_ytd"),
    )
    fl = (lo.select("branch_id", "loan_id", "outstanding_balance", wl.alias("w"))
          .join(groups.drop("fA"), "branch_id").withColumn("f", F.col("w") * F.col("fL")))
    loan_g = fl.groupBy(*GROUP).agg(
        _ids("loan_id", cross).alias("loan_count"),
        F.sum(F.col("outstanding_balance") * F.col("f")).alias("total_loan_outstanding"),
    )
    out = _null_safe_join(dim_rows.select(*GROUP).distinct(), acc_g, GROUP, "left")
    out = _null_safe_join(out, loan_g, GROUP, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *GROUP,
        F.coalesce("customer_count", zero).alias("customer_count"),
        F.coalesce("account_count", zero).alias("account_count"),
        "total_deposits", "avg_account_balance", "total_interest_ytd",
        F.coalesce("loan_count", zero).alias("loan_count"),
        "total_loan_outstanding",
    )


def regional_performance(gold: Gold) -> DataFrame:
    return _branch_performance(gold.dim_branch, gold.fact_account_balances, gold.fact_loans, cross=False)


def regional_performance_wide(gold: Gold) -> DataFrame:
    return _branch_performance(gold.dim_branch_wide, gold.fact_account_balances_wide, gold.fact_loans_wide,
                               cross=True)


# --------------------------------------------------------------------------
# D1-D6 dashboard queries
# --------------------------------------------------------------------------

def risk_kpis(gold: Gold) -> DataFrame:
    d = gold.dim_customer
    agg = d.agg(
        F.count(F.lit(1)).alias("total_cust"),
        count_when(F.col("risk_rating") == "High").alias("high_risk"),
        F.avg(dec("credit_score")).alias("_avg_score"),
        F.avg(dec("aml_risk_score")).alias("_avg_aml"),
        count_when(F.col("pep_status") == "PEP").alias("pep_cnt"),
        count_when(F.col("pep_status") == "Former PEP").alias("fmrpep_cnt"),
    )
    pct = dec(F.col("high_risk") * F.lit(100)) / F.col("total_cust").cast("decimal(20,0)")
    return agg.select(
        "total_cust",
        "high_risk",
        F.when(F.col("total_cust") > 0, rounded(pct, 1)).alias("high_risk_pct"),
        rounded(F.col("_avg_score"), 0).alias("avg_score"),
        rounded(F.col("_avg_aml"), 1).alias("avg_aml"),
        "pep_cnt",
        "fmrpep_cnt",
    )


def risk_rating_counts(gold: Gold) -> DataFrame:
    return (gold.dim_customer.groupBy("risk_rating").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("risk_rating").asc_nulls_last()))


def credit_score_histogram(gold: Gold, width: int = 50) -> DataFrame:
    bucket = (F.floor(F.col("credit_score") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (gold.dim_customer.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("cnt"))
            .select("bucket",
                    F.concat(F.col("bucket").cast("string"), F.lit("-"),
                             (F.col("bucket") + F.lit(width - 1)).cast("string")).alias("label"),
                    "cnt")
            .orderBy(F.col("bucket").asc_nulls_last()))


def _loan_status_summary(loans: DataFrame, weighted: bool, positive_only: bool) -> DataFrame:
    w = _wdec(weighted)
    out = loans.groupBy(F.col("loan_status").alias("status")).agg(
        F.sum(w).cast("bigint").alias("loans"),
        rounded_in(F.sum(multiplied("outstanding_balance", w)), 9, 2).alias("outstanding_b"),
        F.sum(F.col("missed_payments").cast("decimal(38,0)") * w).cast("bigint").alias("missed_payments"),
    )
    if positive_only:
        out = out.where(F.col("outstanding_b") > 0)
    return out.orderBy(F.col("outstanding_b").desc_nulls_first(), F.col("status").asc_nulls_last())


def loan_status_summary(gold: Gold, positive_only: bool = False) -> DataFrame:
    return _loan_status_summary(gold.fact_loans, False, positive_only)


def loan_status_summary_wide(gold: Gold, positive_only: bool = False) -> DataFrame:
    return _loan_status_summary(gold.fact_loans_wide, True, positive_only)


def _fraud_reasons(txns: DataFrame, weighted: bool) -> DataFrame:
    w = _wdec(weighted)
    flagged = txns.where(is_true("fraud_is_flagged"))
    return (flagged.groupBy(F.coalesce("fraud_flag_reason", F.lit("Unspecified")).alias("reason"))
            .agg(F.sum(w).cast("bigint").alias("flags"),
                 rounded_in(F.sum(multiplied("amount", w)), 6, 1).alias("amount_m"))
            .orderBy(F.col("flags").desc(), F.col("reason").asc()))


def fraud_reasons(gold: Gold) -> DataFrame:
    return _fraud_reasons(gold.fact_transactions, False)


def fraud_reasons_wide(gold: Gold) -> DataFrame:
    return _fraud_reasons(gold.fact_transactions_wide, True)


def _top_risk_exposure(gold: Gold, loans: DataFrame, weighted: bool, n: int) -> DataFrame:
    high = gold.dim_customer.where(F.col("risk_rating") == "High").select(
        "customer_id", "full_name", "credit_score", "aml_risk_score", "pep_status")
    w = _wdec(weighted)
    per = loans.join(high.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        (F.sum(F.when(F.col("loan_id").isNotNull(), w)) if weighted else F.count("loan_id")).cast("bigint").alias("loans"),
        F.sum(dec("outstanding_balance") * w).alias("_out"),
        F.sum(F.col("missed_payments").cast("decimal(38,0)") * w).cast("bigint").alias("missed"),
    )
    joined = high.join(per, "customer_id")
    return (joined.select(
        "customer_id", "full_name", "credit_score",
        rounded(dec("aml_risk_score"), 1).alias("aml_score"),
        "pep_status", F.coalesce("loans", F.lit(0).cast("bigint")).alias("loans"),
        rounded_in(F.col("_out"), 6, 2).alias("outstanding_m"),
        "missed",
    ).orderBy(F.col("outstanding_m").desc_nulls_first(), F.col("customer_id").asc()).limit(n))


def top_risk_exposure(gold: Gold, n: int = 20) -> DataFrame:
    return _top_risk_exposure(gold, gold.fact_loans, False, n)


def top_risk_exposure_wide(gold: Gold, n: int = 20) -> DataFrame:
    return _top_risk_exposure(gold, gold.fact_loans_wide, True, n)
