"""The hand-checked three-customer delivery at both grains."""

import itertools

import pytest

from bankmart import jobs
from bankmart.plans import reports
from bankmart.plans.gold import Gold
from bankmart.sources.records import read_feed
from records_fixture import three_customers, write_tables


@pytest.fixture(scope="module")
def root(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("three"))
    return write_tables(spark, str(data_root / "sf0.001"), out, three_customers())


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_entity_grain(spark, root):
    k = _one(jobs.kpi_summary(spark, root))
    assert (k.total_customers, k.total_accounts, k.total_transactions, k.total_loans) == (3, 3, 3, 3)
    assert (k.total_deposit_balance, k.total_transaction_volume, k.total_loan_outstanding) == (350, 35, 1700)
    assert k.flagged_transactions == 1 and k.avg_credit_score == 700


def test_wide_grain_matches_literal_cross_product(spark, root):
    k = _one(jobs.kpi_summary_wide(spark, root))
    assert (k.total_customers, k.total_accounts, k.total_transactions, k.total_loans) == (3, 3, 3, 3)
    assert k.total_deposit_balance == 145600
    assert k.total_transaction_volume == 25960
    assert k.total_loan_outstanding == 1730800
    assert k.flagged_transactions == 864
    assert k.avg_credit_score == pytest.approx(1043200 / 1737)


def test_wide_fact_weights_count_cross_product_rows(spark, root):
    gold = Gold(read_feed(spark, root))
    for df in (gold.fact_account_balances_wide, gold.fact_transactions_wide, gold.fact_loans_wide):
        assert df.agg({"_weight": "sum"}).first()[0] == 14


def test_weights_equal_a_literal_explode(spark, root):
    """Brute force: enumerate silver rows as the flattening does, and count copies."""
    rows = three_customers()
    by_rec = {r["rec_id"]: r for r in rows["customer_records"]}
    copies = {"A": {}, "T": {}, "L": {}}
    for rec in by_rec:
        accs = [a for a in rows["account_records"] if a["rec_id"] == rec]
        acc_ben = [(a["account_id"], b) for a in accs for b in (a.get("beneficiaries") or [None])] or [(None, None)]
        txns = [t["transaction_id"] for t in rows["txn_records"] if t["rec_id"] == rec] or [None]
        loans = [x["loan_id"] for x in rows["loan_records"] if x["rec_id"] == rec] or [None]
        cards = [c["card_id"] for c in rows["card_records"] if c["rec_id"] == rec] or [None]
        for (a, _), t, lo, _c in itertools.product(acc_ben, txns, loans, cards):
            for kind, key in (("A", a), ("T", t), ("L", lo)):
                if key is not None:
                    copies[kind][key] = copies[kind].get(key, 0) + 1
    gold = Gold(read_feed(spark, root))
    got = {
        "A": {r.account_id: r._weight for r in gold.fact_account_balances_wide.collect()},
        "T": {r.transaction_id: r._weight for r in gold.fact_transactions_wide.collect()},
        "L": {r.loan_id: r._weight for r in gold.fact_loans_wide.collect()},
    }
    assert got == copies


def test_branch_performance_both_grains(spark, root):
    gold = Gold(read_feed(spark, root))
    entity = {r.branch_name: r for r in reports.regional_performance(gold).collect()}
    assert (entity["Branch B1"].customer_count, entity["Branch B1"].total_deposits,
            entity["Branch B1"].total_loan_outstanding) == (1, 150, 1000)
    assert (entity["Branch B2"].total_deposits, entity["Branch B2"].total_loan_outstanding) == (200, 700)
    wide = {r.branch_name: r for r in reports.regional_performance_wide(gold).collect()}
    assert (wide["Branch B1"].customer_count, wide["Branch B1"].total_deposits,
            wide["Branch B1"].total_loan_outstanding) == (1, 12000, 144000)
    assert (wide["Branch B2"].total_deposits, wide["Branch B2"].total_loan_outstanding) == (800, 1400)


def test_top_exposure_loan_counts(spark, root):
    entity = {r.customer_id: r.loans for r in jobs.top_risk_exposure(spark, root).collect()}
    wide = {r.customer_id: r.loans for r in jobs.top_risk_exposure_wide(spark, root).collect()}
    assert entity == {"C1": 1, "C3": 2}
    assert wide == {"C1": 12, "C3": 2}


def test_empty_tables(spark, data_root, tmp_path):
    root = write_tables(spark, str(data_root / "sf0.001"), str(tmp_path), {})
    k = _one(jobs.kpi_summary(spark, root))
    assert (k.total_customers, k.total_accounts, k.total_transactions, k.total_loans) == (0, 0, 0, 0)
    assert k.total_deposit_balance is None and k.flagged_transactions is None
    r = _one(jobs.risk_kpis(spark, root))
    assert r.total_cust == 0 and r.high_risk is None and r.high_risk_pct is None and r.avg_score is None


def test_filtered_gold_restricts_any_report(spark, root):
    from bankmart.plans.insights import FilteredGold

    gold = Gold(read_feed(spark, root))
    high = FilteredGold(gold, ratings=["High"])
    assert {r.customer_id for r in high.dim_customer.collect()} == {"C1", "C3"}
    k = reports.kpi_summary(high).first()
    assert (k.total_customers, k.total_deposit_balance, k.total_loan_outstanding) == (2, 350, 1700)
    perf = {r.branch_name: r.customer_count for r in reports.regional_performance(high).collect()}
    assert perf == {"Branch B1": 1, "Branch B2": 1}
