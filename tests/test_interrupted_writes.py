"""Loads, reloads and histories that are stopped on the way, repeated or reopened."""

import datetime as dt

import pytest

from bankmart.operators import commits
from bankmart.plans.history import merge_customer_history
from bankmart.sources import bronze
from bankmart.sources.bronze import BronzeStore
from bankmart.streaming.bronze_stream import stream_bronze
from test_clusters_history import ROWS, _records
from test_stage_load import GOOD, make_stage


def _ids(spark, store):
    rows = store.bronze(spark).select("_stg_file_name", "_doc_pos", "id").collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_interrupted_reloaded_and_streamed_loads_agree(spark, tmp_path, monkeypatch):
    stage, root = make_stage(str(tmp_path / "stage")), str(tmp_path / "store")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(bronze, "publish", stop)
        BronzeStore(root).ingest(spark, stage)
    assert not _ids(spark, BronzeStore(root))
    BronzeStore(root).ingest(spark, stage)
    first = _ids(spark, BronzeStore(root))
    assert len(first) == 6
    stream_bronze(spark, stage, streamed := BronzeStore(str(tmp_path / "streamed")), str(tmp_path / "c")).awaitTermination()
    assert _ids(spark, streamed) == first
    make_stage(stage, {"in/a_new.json": (GOOD, dt.datetime(2023, 12, 1))})
    BronzeStore(root).reload(spark, stage)
    assert first < _ids(spark, BronzeStore(root)) and BronzeStore(root).loads(spark).count() == 1


def test_history_without_its_list_of_generations_is_an_error(spark, tmp_path):
    folder = str(tmp_path / "history")
    merge_customer_history(spark, folder, _records(spark, ROWS))
    (tmp_path / "history" / "generations").rename(tmp_path / "lost")
    with pytest.raises(FileNotFoundError):
        merge_customer_history(spark, folder, _records(spark, ROWS[:1]))
    assert commits.newest(spark, f"{folder}/generations") is None
