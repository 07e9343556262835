"""Reports at their edges, on a few made-up rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bankmart.functions.numeric import multiplied, rounded_in
from bankmart.plans.insights import aum_by_region, loan_delinquency_buckets, utilisation
from bankmart.plans.reports import kpi_summary_wide


@pytest.mark.parametrize("amount, power, places, want", [
    (4_999_999.6, 9, 2, 0.0), (5_000_000.0, 9, 2, 0.01), (14_999_999.99, 9, 2, 0.01), (49_999.9999, 6, 1, 0.0),
    (50_000.0, 6, 1, 0.1), (-5_000_000.0, 9, 2, -0.01), (1_234_567_890.12, 6, 2, 1234.57)])
def test_sums_are_rounded_once(spark, amount, power, places, want):
    rows = spark.createDataFrame([(amount, 1)], "x double, n bigint")
    assert rows.agg(rounded_in(F.sum(multiplied("x", F.col("n"))), power, places)).first()[0] == want


def test_total_row_without_accounts(spark):
    gold = SimpleNamespace(dim_branch=spark.createDataFrame([("b", "North")], "branch_id string, region string"),
                           fact_account_balances=spark.createDataFrame([], "branch_id string, current_balance double"))
    assert [tuple(r) for r in aum_by_region(gold).collect()] == [("total", None, 0, None)]


def test_loan_shares_of_an_empty_book(spark):
    loans = spark.createDataFrame([(0, 0.0)], "missed_payments int, outstanding_balance double")
    assert loan_delinquency_buckets(SimpleNamespace(fact_loans=loans)).first().share is None


def test_card_utilisation_covers_cards_with_both_figures(spark):
    cards = spark.createDataFrame([("b", "Gold", 50.0, 100.0), ("b", "Gold", 30.0, None), ("b", None, 5.0, 0.0)],
                                  "branch_id string, rewards_tier string, current_balance double, credit_limit double")
    rows = {r.rewards_tier: tuple(r)[2:] for r in utilisation(cards).collect()}
    assert rows == {"Gold": (2, 80.0, 100.0, 50.0), None: (1, 5.0, 0.0, None)}


def test_copies_beyond_a_bigint_leave_the_summary_whole(spark):
    customers = spark.createDataFrame([("c", 700)], "customer_id string, credit_score bigint")
    many = 10**7
    gold = SimpleNamespace(
        dim_customer=customers,
        fact_account_balances_wide=spark.createDataFrame(
            [("c", "a", 1.0, 0.5, many)], "customer_id string, account_id string, current_balance double, interest_earned_ytd double, _weight bigint"),
        fact_transactions_wide=spark.createDataFrame(
            [("c", "t", 2.0, True, many)], "customer_id string, transaction_id string, amount double, fraud_is_flagged boolean, _weight bigint"),
        fact_loans_wide=spark.createDataFrame(
            [("c", "l", 3.0, 4.0, many)], "customer_id string, loan_id string, loan_amount double, outstanding_balance double, _weight bigint"))
    row = kpi_summary_wide(gold).first()
    assert row.flagged_transactions is None
    assert (row.total_customers, row.total_transactions, row.avg_credit_score) == (1, 1, 700)
    assert row.total_transaction_volume == pytest.approx(2e21)
