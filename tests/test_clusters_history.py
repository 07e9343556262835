"""Identity clusters and versioned histories against brute-force versions."""

import datetime as dt
import random


from bankmart.operators.lineage import cut_lineage
from bankmart.plans import clusters
from bankmart.plans.clusters import connected_components, identity_edges
from bankmart.plans.history import customer_history, merge_customer_history


def _union_find(n_nodes, pairs):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(i) for i in range(n_nodes)]


def test_clusters_match_union_find(spark):
    rnd = random.Random(7)
    # Made-up identifiers: ids, tax numbers, phones and emails are invented.
    people = []
    for i in range(300):
        people.append((f"P{i:04d}", f"TIN{rnd.randrange(260)}" if rnd.random() < 0.5 else None,
                       f"555-{rnd.randrange(400)}" if rnd.random() < 0.5 else None,
                       f" User{rnd.randrange(350)}@Example.org " if rnd.random() < 0.5 else None))
    df = spark.createDataFrame(people, "customer_id string, tin string, phone_primary string, email string")
    labels = {r.node: r.label for r in connected_components(identity_edges(df)).collect()}
    index = {p[0]: i for i, p in enumerate(people)}
    pairs = []
    for col in (1, 2, 3):
        holders = {}
        for p in people:
            if p[col] is not None:
                holders.setdefault(p[col].strip().lower(), []).append(index[p[0]])
        for members in holders.values():
            pairs += [(members[0], m) for m in members[1:]]
    roots = _union_find(len(people), pairs)
    sizes = {}
    for r in roots:
        sizes[r] = sizes.get(r, 0) + 1
    expected = {people[i][0]: people[roots[i]][0] for i in range(len(people)) if sizes[roots[i]] > 1}
    assert labels == expected


def test_a_long_chain_of_links_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(clusters, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    nodes = list(range(300))
    random.Random(3).shuffle(nodes)
    pairs = list(zip(nodes, nodes[1:])) + [(1000, 1001)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(nodes, 0), 1000: 1000, 1001: 1000}
    assert len(rounds) <= 12


def _records(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, src_ts timestamp_ntz, src_file string, rec_id long, "
                                       "credit_score long, risk_rating string, customer_segment string, "
                                       "customer_tier string, branch_id string, kyc_status string")


T = [dt.datetime(2024, 1, d) for d in range(1, 8)]
ROWS = [
    ("C1", T[0], "f1", 1, 700, "Low", "S", "G", "B1", "Verified"),
    ("C1", T[1], "f2", 2, 700, "Low", "S", "G", "B1", "Verified"),
    ("C1", T[2], "f3", 3, 650, "Low", "S", "G", "B1", "Verified"),
    ("C1", T[3], "f4", 4, 700, "Low", "S", "G", "B1", None),
    ("C1", T[4], "f5", 5, 700, "Low", "S", "G", "B1", None),
    ("C2", T[0], "f1", 6, None, "High", "S", "G", "B2", "Pending"),
]


def test_customer_history_versions(spark):
    got = sorted((r.customer_id, r.version, r.credit_score, r.kyc_status, r.valid_from, r.valid_to, r.is_current)
                 for r in customer_history(_records(spark, ROWS)).collect())
    assert got == [
        ("C1", 1, 700, "Verified", T[0], T[2], False),
        ("C1", 2, 650, "Verified", T[2], T[3], False),
        ("C1", 3, 700, None, T[3], None, True),
        ("C2", 1, None, "Pending", T[0], None, True),
    ]


def test_history_merge_is_idempotent_and_order_free(spark, tmp_path):
    folder = str(tmp_path / "hist")
    merge_customer_history(spark, folder, _records(spark, ROWS[3:]))
    merge_customer_history(spark, folder, _records(spark, ROWS[:3]))
    again = merge_customer_history(spark, folder, _records(spark, ROWS[:3]))
    cols = ["customer_id", "version", "credit_score", "kyc_status", "valid_from", "valid_to", "is_current"]
    once = customer_history(_records(spark, ROWS)).select(*cols)
    assert sorted(again.select(*cols).collect()) == sorted(once.collect())


def test_runs_split_a_hot_key_across_slices(spark):
    from bankmart.operators.runs import version_runs

    # Made-up history of one busy key: values change every 7 records, with a repeat of an old value.
    rows = [("K", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "f", i, (i // 7) % 3) for i in range(400)]
    rows += [("Q", dt.datetime(2024, 1, 1), "f", 1000, 5)]
    df = spark.createDataFrame(rows, "k string, src_ts timestamp_ntz, src_file string, rec_id long, v long")
    got = version_runs(df, "k", ["src_ts", "src_file", "rec_id"], ["v"], partitions=8).orderBy("k", "version")
    got = [(r.k, r.version, r.v, r.rec_id, r.is_current) for r in got.collect()]
    expected, last = [], None
    for _, _, _, rec, v in rows[:400]:
        if v != last:
            expected.append(("K", len(expected) + 1, v, rec, False))
            last = v
    expected[-1] = expected[-1][:4] + (True,)
    assert got == expected + [("Q", 1, 5, 1000, True)]
