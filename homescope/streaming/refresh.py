"""Keep the six report tables current while listing records arrive.

Running state is the keyed aggregate of ``plans.report_aggregates``: per
report key a row count and exact price sum and count, kept by Structured
Streaming in the checkpoint folder. Its size is the number of distinct keys
(cities, pairs, layouts, periods, words), not the number of records. After
each micro-batch the whole aggregate is handed to ``foreachBatch`` (complete
mode), which derives the six reports and overwrites their tables, so a
replayed batch rewrites the same contents. Late records count like any
other; nothing is dropped for lateness, so no watermark is used.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homescope.operators.cleaning import drop_incomplete
from homescope.operators.tokens import Segmenter
from homescope.plans.publish import REPORT_TABLES
from homescope.plans.report_aggregates import report_aggregates, reports_from_aggregates
from homescope.sources.report_store import ReportStore


def start_report_refresh(
    stream: DataFrame, seg: Segmenter, store: ReportStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the refresh; with ``available_now`` it processes what has arrived and stops."""
    agg = report_aggregates(drop_incomplete(stream), seg)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The running state is spread over many partitions, the few report keys need only one. Without this,
        # the task that writes a report would hold the sort buffers of every partition at once.
        keys = batch.repartition(1).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys.count()  # computed before the reports are written side by side
            store.write_all({REPORT_TABLES[rep]: df for rep, df in reports_from_aggregates(keys).items()})
        finally:
            keys.unpersist()

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_reports_long(spark, store: ReportStore) -> DataFrame:
    """The six stored report tables in the long form of ``reports_long``."""
    from homescope.plans.reports import reports_long

    return reports_long({rep: store.read(spark, table) for rep, table in REPORT_TABLES.items()})
