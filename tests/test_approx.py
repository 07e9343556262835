"""Approximate figures stay within their stated error of exact counts."""

import numpy as np

from bankmart import jobs


def test_distinct_holders_per_branch(spark, sf):
    got = {r.branch_id: (r.approx_customers, r.accounts) for r in jobs.approx_customers_by_branch(spark, sf).collect()}
    facts = jobs.fact_account_balances(spark, sf).toPandas()
    for branch, grp in facts.groupby("branch_id", dropna=False):
        exact = grp["customer_id"].dropna().nunique()
        key = None if branch != branch else branch
        est, accounts = got[key]
        assert accounts == len(grp)
        assert est == exact if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_rank_error(spark, sf):
    facts = jobs.fact_transactions(spark, sf).toPandas()
    facts = facts[facts["amount"].notna()]
    for r in jobs.approx_amount_quantiles(spark, sf).collect():
        values = np.sort(facts[facts["channel"].isna() if r.channel is None else facts["channel"] == r.channel]
                         ["amount"].to_numpy())
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            frac = np.searchsorted(values, v, side="right") / len(values)
            assert abs(frac - q) <= 0.01 + 1 / len(values)


def test_top_merchants_cover_every_heavy_hitter(spark, sf):
    facts = jobs.fact_transactions(spark, sf).toPandas()
    counts = facts["merchant_name"].dropna().value_counts()
    total = counts.sum()
    got = {r.merchant_name: r.est_count for r in jobs.approx_top_merchants(spark, sf).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= set(got)
    assert all(counts[m] >= 0.009 * total and abs(c - counts[m]) <= 0.001 * total for m, c in got.items())
