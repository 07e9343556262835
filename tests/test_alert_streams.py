"""Alert streams against a plain walk through the rows in order of arrival, with restarts in between."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bankmart.streaming import alerts


def _in_order(spark, path):
    return spark.read.parquet(path).withColumn("arrival_no", F.col("_metadata.row_index"))  # one file per table


class _Kept:
    """The state of one key, and the handle that gives it out."""

    value = None

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_keys_are_handled_as_plain_rows():
    """A data frame for each key would take most of a stream's time."""
    first = alerts.FirstFlag()
    first.init(_Kept())
    rows = [Row(transaction_id="t", rec_id=n, arrival=n) for n in (2, 1)]
    assert list(first.handleInputRows(("t",), iter(rows), None)) == [Row(transaction_id="t", rec_id=1)]
    assert list(first.handleInputRows(("t",), iter(rows), None)) == []

    changes = alerts.StatusChanges()
    changes.init(_Kept())
    rows = [Row(src_ts=ts, src_file="f", rec_id=n, risk_rating=risk, kyc_status=None, pep_status="No", arrival=n)
            for n, ts, risk in ((3, "2024-01-01", "Low"), (2, "2024-01-03", "High"), (1, "2024-01-02", "Low"))]
    assert [tuple(row) for row in changes.handleInputRows(("c",), iter(rows), None)] == [(2, "risk_rating", "c", "Low", "High")]
    assert list(changes.handleInputRows(("c",), iter(rows), None)) == []
