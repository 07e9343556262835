"""Alerts that a delivery raises at most once, from state that Spark keeps per key.

* :func:`stream_fraud_alerts` reports a transaction the first time a delivery
  shows it flagged.
* :func:`stream_status_alerts` reports each change of a customer's risk rating,
  KYC status or PEP status between the newest record so far and a newer one.

The state of a key is one small row in Spark's state store, so a batch reads
what its own keys need and nothing of the alerts written before.  Alerts go to
a Parquet sink, and the checkpoint makes every batch count once across
restarts.  Both take the column that gives the order of arrival; of one key, the
narrow rows of one batch are sorted in memory (limit a batch with
``maxFilesPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

FRAUD_ALERT = "transaction_id string, rec_id bigint, customer_id string, amount double, reason string"
STATUS_ALERT = "rec_id bigint, field string, customer_id string, old_value string, new_value string"
STATUS_FIELDS = {"risk_rating": "risk_rating", "kyc_status": "compliance.kyc_status", "pep_status": "compliance.pep_status"}
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class FirstFlag(StatefulProcessor):
    """The first flagged row of a transaction; the state tells that it was reported."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reported = handle.getValueState("reported", "reported boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first = min(rows, key=lambda row: row.arrival)  # the rows of a key have to be read to the end
        if not self.reported.exists():
            self.reported.update((True,))
            yield Row(**{name: first[name] for name in first.__fields__ if name != "arrival"})

    def close(self) -> None:
        pass


class StatusChanges(StatefulProcessor):
    """What each newer record of a customer changes; the state is the newest record so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = ", ".join(f"{name} string" for name in STATUS_FIELDS)
        self.newest = handle.getValueState("newest", f"src_ts string, src_file string, rec_id bigint, {fields}")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = before = self.newest.get()
        for row in sorted(rows, key=lambda row: row.arrival):
            record = (row.src_ts, row.src_file, row.rec_id, *[row[name] for name in STATUS_FIELDS])
            if newest is not None:
                if record[:3] <= tuple(newest[:3]):
                    continue
                for field, old, new in zip(STATUS_FIELDS, newest[3:], record[3:]):
                    if old != new:
                        yield Row(rec_id=row.rec_id, field=field, customer_id=key[0], old_value=old, new_value=new)
            newest = record
        if newest is not before:
            self.newest.update(newest)

    def close(self) -> None:
        pass


def _start(spark: SparkSession, alerts: DataFrame, sink: str, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Start the query with the state store that keyed state needs, and leave the session's own setting as it was."""
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def stream_fraud_alerts(spark: SparkSession, transactions: DataFrame, sink: str, checkpoint: str, order_col: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append one alert per transaction to ``sink``, from the first row that shows it flagged."""
    flagged = transactions.where("fraud_flags.is_flagged AND transaction_id IS NOT NULL").select(
        "transaction_id", "rec_id", "customer_id", "amount",
        F.coalesce("fraud_flags.flag_reason", F.lit("Unspecified")).alias("reason"), F.col(order_col).alias("arrival"))
    alerts = flagged.groupBy("transaction_id").transformWithState(FirstFlag(), FRAUD_ALERT, "append", "none")
    return _start(spark, alerts, sink, checkpoint, processing_time)


def stream_status_alerts(spark: SparkSession, customers: DataFrame, sink: str, checkpoint: str, order_col: str,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append one alert to ``sink`` for every status that a newer record changes.

    A record is newer by file time, then file name, then record id.  A
    customer's first record, late older ones and copies raise none.
    """
    statuses = customers.where("customer_id IS NOT NULL").select(
        "customer_id", F.col("src_ts").cast("string").alias("src_ts"), "src_file", "rec_id",
        *[F.col(path).alias(name) for name, path in STATUS_FIELDS.items()], F.col(order_col).alias("arrival"))
    alerts = statuses.groupBy("customer_id").transformWithState(StatusChanges(), STATUS_ALERT, "append", "none")
    return _start(spark, alerts, sink, checkpoint, processing_time)
