"""Bronze loading from a stage folder of made-up files."""

import calendar
import datetime as dt
import os

import pandas as pd
import pytest

from bankmart import landing
from bankmart.sources import bronze
from bankmart.sources.bronze import BronzeStore
from bankmart.sources.documents import LENIENT, split_documents

# Made-up deliveries: invented bank, customers and values.
GOOD = b'{"bank": "Test Bank", "customers": [{"customer_id": "C1", "age": 41.5, "accounts": [{"account_id": "A1"}]}]}'
TWO_LINES = (b'{"bank": "Test Bank", "customers": [{"customer_id": "C2"}]}\n'
             b'{"bank": "Test Bank", "customers": [{"customer_id": "C3", "transactions": null}]}\n')
FILES = {
    "in/a.json": (GOOD, dt.datetime(2024, 1, 1, 10)),
    "in/b.json": (TWO_LINES, dt.datetime(2024, 1, 2, 10)),
    "in/c_same_time.json": (GOOD, dt.datetime(2024, 1, 2, 10)),
    "in/dup.json": (b'{"bank": "A", "bank": "B", "customers": []}', dt.datetime(2024, 1, 3)),
    "in/bad.json": (b'{"bank": "Ren\xe9e", "customers": []}', dt.datetime(2024, 1, 3)),
    "in/arr.json": (b'[{"customers": []}]', dt.datetime(2024, 1, 3)),
    "in/mixed.json": (b'{"customers": []} [1] {"customers": [{"customer_id": "C4"}]}', dt.datetime(2024, 1, 4)),
    "in/empty.json": (b"", dt.datetime(2024, 1, 4)),
    "in/probe.txt": (b"stage write check\n", dt.datetime(2024, 1, 4)),
    "in/upper.JSON": (GOOD, dt.datetime(2024, 1, 4)),
}


def make_stage(folder, files=FILES):
    for rel, (content, mtime) in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
        ts = calendar.timegm(mtime.timetuple())
        os.utime(path, (ts, ts))
    return folder


@pytest.fixture()
def stage(tmp_path):
    return make_stage(str(tmp_path / "stage"))


def test_list_stage_lists_every_file(spark, stage):
    rows = {r.path: r for r in landing.list_stage(spark, stage).collect()}
    assert set(rows) == set(FILES)
    assert rows["in/empty.json"].length == 0 and rows["in/empty.json"].loadable
    assert not rows["in/probe.txt"].loadable and not rows["in/upper.JSON"].loadable
    assert rows["in/a.json"].modified_at == dt.datetime(2024, 1, 1, 10)


def test_ingest_rejects_and_log(spark, stage, tmp_path):
    work = str(tmp_path / "work")
    bronze = landing.ingest_bronze(spark, stage, work).collect()
    docs = sorted((r._stg_file_name, r._doc_pos, r.record_count) for r in bronze)
    assert docs == [("in/a.json", 0, 1), ("in/b.json", 0, 1), ("in/b.json", 1, 1), ("in/c_same_time.json", 0, 1),
                    ("in/mixed.json", 0, 0), ("in/mixed.json", 2, 1)]
    assert len({r.id for r in bronze}) == len(bronze)
    store = BronzeStore(f"{work}/store")
    rejects = sorted((r.path, r.doc_pos, r.reason) for r in store.rejects(spark).collect())
    assert rejects == [("in/arr.json", 0, "not_object"), ("in/bad.json", None, "not_utf8"),
                       ("in/dup.json", 0, "parse"), ("in/mixed.json", 1, "not_object")]
    log = {r.path: r for r in store.load_log(spark).collect()}
    assert log["in/mixed.json"].status == "Partially loaded" and log["in/mixed.json"].first_error == "not_object"
    assert log["in/empty.json"].status == "Loaded" and log["in/empty.json"].rows_parsed == 0
    assert log["in/bad.json"].status == "Load failed"
    assert "in/probe.txt" not in log
    # A second load of the same stage adds nothing; a new file is added with fresh ids.
    assert landing.ingest_bronze(spark, stage, work).count() == len(bronze)
    make_stage(stage, {"in/late.json": (GOOD, dt.datetime(2023, 12, 1))})
    after = landing.ingest_bronze(spark, stage, work).collect()
    assert len(after) == len(bronze) + 1 and len({r.id for r in after}) == len(after)


def test_reload_is_stable(spark, stage, tmp_path):
    work = str(tmp_path / "work")
    landing.ingest_bronze(spark, stage, work)
    first = {(r._stg_file_name, r._doc_pos): r.id for r in landing.reload_bronze(spark, stage, work).collect()}
    second = {(r._stg_file_name, r._doc_pos): r.id for r in landing.reload_bronze(spark, stage, work).collect()}
    assert first == second and len(first) == 6


def test_silver_and_wide_file_choice(spark, stage, tmp_path):
    work = str(tmp_path / "work")
    s = landing.silver(spark, stage, work)
    custs = {(r._stg_file_name, r._doc_pos, r.cust_pos): r for r in s.customers.collect()}
    assert len(custs) == 5
    assert custs[("in/a.json", 0, 0)].age == 42
    assert s.accounts.count() == 2 and s.transactions.count() == 0
    kept = {r.index_record_ts: r._stg_file_name for r in landing.latest_file_wide(spark, stage, work).collect()}
    assert kept[dt.datetime(2024, 1, 2, 10)] == "in/c_same_time.json"


def test_type_violations_and_whole_numbers(spark, stage, tmp_path):
    bronze = landing.ingest_bronze(spark, stage, str(tmp_path / "work"))
    ages = {r.raw_age: r.age_int for r in landing.whole_number_cast(bronze).collect()}
    assert ages == {"41.5": 42}
    v = {r.field: (r.present, r.bad) for r in landing.type_violations(bronze).collect()}
    assert v["age"] == (2, 0) and v["credit_score"] == (0, 0) and len(v) == 8


def test_reports_over_stored_gold(spark, stage, tmp_path):
    from bankmart.plans import reports

    work = str(tmp_path / "lake")
    counts = {r.table_name: r.rows for r in landing.full_refresh(spark, stage, work).collect()}
    assert counts["bronze"] == 6 and counts["dim_customer"] == 4
    lake = landing.stored_gold(spark, work)
    k = reports.kpi_summary(lake).first()
    assert k.total_customers == 4 and k.total_accounts == 1
    assert spark.sql("SELECT total_customers FROM kpi_summary").first()[0] == 4


def test_column_rules(spark, stage, tmp_path):
    store = BronzeStore(str(tmp_path / "ruled"), version="v" * 256)
    store.ingest(spark, stage)
    checks = {(r.column_name, r.rule): (r.max_chars, r.checked, r.violations) for r in store.column_checks(spark).collect()}
    assert len(checks) == 8
    assert checks["json_version", "max_length"] == (255, 8, 8)
    assert checks["record_count", "not_null"] == (None, 8, 2)
    assert checks["json_data", "not_null"] == (None, 8, 0)
    assert store.bronze(spark).count() == 0
    reasons = [r.reason for r in store.rejects(spark).collect()]
    assert reasons.count("max_length:json_version") == 6 and reasons.count("not_object") == 2


def test_lenient_load(spark, stage, tmp_path):
    strict = BronzeStore(str(tmp_path / "strict"))
    lenient = BronzeStore(str(tmp_path / "lenient"), LENIENT)
    strict.ingest(spark, stage)
    lenient.ingest(spark, stage)
    files = lambda store: {r._stg_file_name for r in store.bronze(spark).collect()}
    assert files(lenient) - files(strict) == {"in/dup.json", "in/bad.json", "in/arr.json"} and files(strict) < files(lenient)


def test_rows_of_the_flat_table(spark, tmp_path):
    # Made-up customers: one with every kind of array, one with none.
    full = (b'{"customers": [{"customer_id": "C1", "accounts": [{"beneficiaries": [{}, {}, {}]}, {"beneficiaries": null}, {}],'
            b' "transactions": [{}, {}], "loans": [], "credit_cards": [{}, {}, {}]}, {"accounts": null}]}')
    when = dt.datetime(2024, 1, 1)
    stage = make_stage(str(tmp_path / "stage"), {
        "a.json": (GOOD, when), "b.json": (full, when), "c.json": (b'{"customers": []}', when + dt.timedelta(days=1))})
    rows = landing.silver_wide_weights(spark, stage, str(tmp_path / "work")).collect()
    assert {tuple(r) for r in rows} == {
        ("b.json", 0, 0, "C1", 5, 2, 0, 3, 30), ("b.json", 0, 1, None, 0, 0, 0, 0, 1), ("c.json", 0, None, None, 0, 0, 0, 0, 1)}


def test_workers_split_few_files_at_a_time(spark, tmp_path, monkeypatch):
    stage = make_stage(str(tmp_path / "stage"), {f"in/{i:02d}.json": (GOOD, dt.datetime(2024, 1, 1)) for i in range(20)})
    held = []

    def sizes(batches):
        yield from (pd.DataFrame({"n": [len(batch)]}) for batch in batches)

    def split(files, fmt):
        held.extend(r.n for r in files.coalesce(1).select("path").mapInPandas(sizes, "n long").collect())
        return split_documents(files, fmt)

    monkeypatch.setattr(bronze, "split_documents", split)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert landing.ingest_bronze(spark, stage, str(tmp_path / "work")).count() == 20
    assert sum(held) == 20 and max(held) <= bronze.FILES_TOGETHER
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
