"""Pass on only what changes in the six reports as listing records arrive.

A stored table keeps the report aggregates of each arrival day, whose size is the
number of distinct report keys of that day. After a micro-batch the reports are
worked out as they stood at the end of each day that the batch touched, or that came
later, and at the end of the day before. Rows that differ from one day to the next are
the day's changes; they replace those stored for the day, so a batch that runs again or
a day that arrives in parts ends with the same changes.

The stored reports take only the rows that differ from what they hold.

Defined results: a day without complete listing rows has no changes; before the first
complete row the reports are empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homescope.functions.timecols import utc_date
from homescope.operators.cleaning import drop_incomplete
from homescope.operators.tokens import Segmenter
from homescope.plans.report_aggregates import AGG_SCHEMA, report_aggregates, reports_within
from homescope.plans.reports import reports_long
from homescope.streaming.stored_table import StoredTable, start_storing

DAILY_SCHEMA = f"day date, {AGG_SCHEMA}"
ROW = ("report", "k1", "k2", "position")
ROW_SCHEMA = "report string, k1 string, k2 string, position int"
CHANGES_SCHEMA = f"{ROW_SCHEMA}, change string, total bigint, avg_price double"


def _added_up(daily: DataFrame) -> DataFrame:
    return daily.groupBy("day", "kind", "k1", "k2").agg(
        F.sum("rows").alias("rows"), F.sum("price_sum").cast("decimal(38,6)").alias("price_sum"), F.sum("price_n").alias("price_n")
    )


def _newest(changes: DataFrame) -> DataFrame:
    """The last change of each report row; removed rows stay, as older folders may still hold them."""
    last = F.max_by(F.struct("change", "total", "avg_price"), "version")
    return changes.groupBy(*ROW).agg(last.alias("last"), F.max("version").alias("version")).select(*ROW, "last.*", "version")


def report_states(daily: DataFrame, days: list[dt.date]) -> DataFrame:
    """The six reports in long form as they stood at the end of each of ``days``, which ascend."""
    # All that came before the first day is added up once.
    since = _added_up(daily.withColumn("day", F.greatest("day", F.lit(days[0]))))
    later = F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("day"))
    return reports_long(reports_within(_added_up(since.withColumn("day", F.explode(later))), "day"), keep=("day",))


def changes_between(before: DataFrame, now: DataFrame, *by: str) -> DataFrame:
    """Report rows that are added, changed or removed from ``before`` to ``now``, for each value of the columns ``by``."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*by, *ROW, F.struct("total", "avg_price").alias(name))

    both = side(before, "old").unionByName(side(now, "new"), allowMissingColumns=True).groupBy(*by, *ROW).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*by, *ROW, change.alias("change"), "new.total", "new.avg_price")


def _reports(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/reports", f"{CHANGES_SCHEMA}, version bigint", _newest)


def stored_reports(spark: SparkSession, path: str) -> DataFrame:
    """The six reports in long form over all records that have arrived."""
    return _reports(spark, path).read().filter("change != 'removed'").select(*ROW, "total", "avg_price")


def stored_changes(spark: SparkSession, path: str) -> DataFrame:
    """(day, report, k1, k2, position, change, total, avg_price): what each arrival day changed."""
    return spark.read.schema(f"{CHANGES_SCHEMA}, day date").parquet(f"{path}/changes").select(
        "day", *ROW, "change", "total", "avg_price"
    )


def start_report_updates(
    stream: DataFrame, seg: Segmenter, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the changes of each arrival day and the reports under ``path`` from a crawl stream."""
    spark = stream.sparkSession
    daily, reports = StoredTable(spark, f"{path}/daily", DAILY_SCHEMA, _added_up), _reports(spark, path)

    def by_day(crawls: DataFrame) -> DataFrame:
        rows = drop_incomplete(crawls).withColumn("day", utc_date("ingested_at"))
        return report_aggregates(rows, seg, keep=("day",)).select("day", "kind", "k1", "k2", "rows", "price_sum", "price_n")

    def last_state(_: DataFrame) -> DataFrame:
        # The daily table has taken this batch already.
        known = daily.read()
        last = known.agg(F.max("day")).first()[0]
        now = report_states(known, [last]) if last else spark.createDataFrame([], f"{ROW_SCHEMA}, total bigint, avg_price double")
        return changes_between(stored_reports(spark, path), now).withColumn("version", F.lit(daily.committed()[0]).cast("bigint"))

    def replace_days(batch: DataFrame) -> None:
        first = batch.agg(F.min("day")).first()[0]
        if first is None:
            return
        known = daily.read()
        days = sorted(r["day"] for r in known.select("day").distinct().collect())  # days, not records
        touched = [d for d in days if d >= first]
        days = days[-len(touched) - 1:]
        states = report_states(known, days).persist()
        following = F.get(F.array(*map(F.lit, days)), F.array_position(F.array(*map(F.lit, days)), F.col("day")).cast("int"))
        before = states.withColumn("day", following).filter("day is not null")
        changes = changes_between(before, states, "day").filter(F.col("day") >= F.lit(first))
        writer = changes.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{path}/changes")
        states.unpersist()

    return start_storing(stream, {daily: lambda batch: batch, reports: last_state}, checkpoint, available_now, prepare=by_day, after=replace_days)
