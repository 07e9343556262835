"""Property: wide-grain weights equal a literal enumeration of the flattened rows."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankmart.plans.gold import Gold
from bankmart.sources.records import read_feed
from records_fixture import write_tables

record_shape = st.tuples(
    st.integers(0, 2),                          # file time slot (shared slots make ties)
    st.lists(st.integers(0, 2), max_size=3),    # accounts, each with this many beneficiaries
    st.integers(0, 3),                          # transactions
    st.integers(0, 2),                          # loans
    st.integers(0, 2),                          # cards
)


def _tables(shapes):
    """Made-up records: one customer per record, one file per record."""
    rows = {"customer_records": [], "account_records": [], "txn_records": [], "loan_records": [], "card_records": []}
    for rec, (slot, accounts, n_txn, n_loan, n_card) in enumerate(shapes):
        rows["customer_records"].append({"rec_id": rec, "src_file": f"f{rec:03d}", "src_ts": dt.datetime(2024, 1, 1 + slot),
                                         "customer_id": f"C{rec}", "primary_branch": {"branch_id": "B"}})
        for a, n_ben in enumerate(accounts):
            ben = [{"beneficiary_id": f"X{b}"} for b in range(n_ben)] or None
            rows["account_records"].append({"rec_id": rec, "customer_id": f"C{rec}", "account_id": f"A{rec}_{a}",
                                            "beneficiaries": ben})
        for t in range(n_txn):
            rows["txn_records"].append({"rec_id": rec, "customer_id": f"C{rec}", "transaction_id": f"T{rec}_{t}"})
        for x in range(n_loan):
            rows["loan_records"].append({"rec_id": rec, "customer_id": f"C{rec}", "loan_id": f"L{rec}_{x}"})
        for c in range(n_card):
            rows["card_records"].append({"rec_id": rec, "customer_id": f"C{rec}", "card_id": f"K{rec}_{c}"})
    return rows


def _literal(shapes):
    kept_file = {}
    for rec, shape in enumerate(shapes):
        kept_file[shape[0]] = max(kept_file.get(shape[0], ""), f"f{rec:03d}")
    copies = {"A": {}, "T": {}, "L": {}}
    for rec, (slot, accounts, n_txn, n_loan, n_card) in enumerate(shapes):
        if kept_file[slot] != f"f{rec:03d}":
            continue
        acc = [f"A{rec}_{a}" for a, n in enumerate(accounts) for _ in range(max(1, n))] or [None]
        txn = [f"T{rec}_{t}" for t in range(n_txn)] or [None]
        loan = [f"L{rec}_{x}" for x in range(n_loan)] or [None]
        card = list(range(n_card)) or [None]
        for a, t, lo, _ in itertools.product(acc, txn, loan, card):
            for kind, key in (("A", a), ("T", t), ("L", lo)):
                if key is not None:
                    copies[kind][key] = copies[kind].get(key, 0) + 1
    return copies


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record_shape, min_size=1, max_size=5))
def test_weights_equal_literal_flatten(spark, data_root, tmp_path_factory, shapes):
    root = write_tables(spark, str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("w")), _tables(shapes))
    gold = Gold(read_feed(spark, root))
    got = {
        "A": {r.account_id: r._weight for r in gold.fact_account_balances_wide.collect()},
        "T": {r.transaction_id: r._weight for r in gold.fact_transactions_wide.collect()},
        "L": {r.loan_id: r._weight for r in gold.fact_loans_wide.collect()},
    }
    assert got == _literal(shapes)
