"""Tables that jobs and streams keep up to date: late and repeated deliveries, crashes, reruns, quarantines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from homescope.operators.cleaning import write_normalized
from homescope.plans.sources_merge import crawl_candidates, merge_into, newest_per_listing
from homescope.schema import CRAWL_SCHEMA
from homescope.sources.feed import FEED_SCHEMA, ingest_json_feed
from homescope.plans.reports import all_reports, reports_long
from homescope.streaming import daily_counts, feed_ingest, report_updates, snapshot
from homescope.streaming.sources import crawl_stream, feed_stream
from homescope.streaming.stored_table import StoredTable
from homescope.operators.tokens import Segmenter

DAY = dt.datetime(2026, 3, 2, 8)


def crawl(listing, hours, price="8500", city="南宁"):
    """A made-up crawl record."""
    t = DAY + dt.timedelta(hours=hours)
    return (listing, "site", "https://site.example/1", t, t, city, "三居", "南", "2005", price, "120万", "学区")


def line(line_id, line_no, text):
    """A made-up delivery of one export line."""
    return (line_id, "feed/2026-03-02/part-0.jsonl", line_no, DAY, text)


def deliver(spark, folder, nth, rows, schema, start):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/{nth}")
    start().awaitTermination()


def test_smaller_line_id_replaces_a_stored_line(spark, scratch_dir):
    def start():
        return feed_ingest.start_feed_ingest(feed_stream(spark, f"{scratch_dir}/in/*"), table, f"{scratch_dir}/checkpoint")

    table = f"{scratch_dir}/table"
    deliver(spark, scratch_dir, 0, [line(9, 1, '{"id": 1}'), line(8, 2, '{"id": 2}')], FEED_SCHEMA, start)
    deliver(spark, scratch_dir, 1, [line(3, 1, '{"id": 5}'), line(4, 2, "{broken")], FEED_SCHEMA, start)
    assert [(r.line_id, r.listing_id) for r in feed_ingest.ingested_listings(spark, table).collect()] == [(3, 5)]
    assert [r.line_id for r in feed_ingest.quarantined_lines(spark, table).collect()] == [4]
    # A good line that a cut-off delivery had replaced comes back with a still earlier one.
    deliver(spark, scratch_dir, 2, [line(2, 2, '{"id": 7}')], FEED_SCHEMA, start)
    assert {(r.line_id, r.listing_id) for r in feed_ingest.ingested_listings(spark, table).collect()} == {(3, 5), (2, 7)}
    assert feed_ingest.quarantined_lines(spark, table).count() == 0


def test_batch_that_was_written_but_not_committed_runs_again(spark, scratch_dir):
    def start_listings():
        return snapshot.start_snapshot_upsert(
            crawl_stream(spark, f"{scratch_dir}/in/*"), f"{scratch_dir}/listings", f"{scratch_dir}/a")

    def start_counts():
        return daily_counts.start_daily_city_counts(
            crawl_stream(spark, f"{scratch_dir}/in/*"), f"{scratch_dir}/counts", f"{scratch_dir}/b")

    def state():
        listings = snapshot.stored_listings(spark, f"{scratch_dir}/listings").collect()
        counts = daily_counts.daily_city_counts(spark, f"{scratch_dir}/counts").collect()
        return sorted((r.listing_id, r.unit_price) for r in listings), [(r.city, r.crawls, r.listings) for r in counts]

    deliver(spark, scratch_dir, 0, [crawl(1, 5, "9000"), crawl(1, 2), crawl(2, 1)], CRAWL_SCHEMA, start_listings)
    start_counts().awaitTermination()
    deliver(spark, scratch_dir, 1, [crawl(1, 3, "7000"), crawl(2, 4, "8600")], CRAWL_SCHEMA, start_listings)
    start_counts().awaitTermination()
    expected = [(1, "9000"), (2, "8600")], [("南宁", 5, 2)]
    assert state() == expected
    for checkpoint in "ab":
        for name in ("1", ".1.crc"):
            os.remove(f"{scratch_dir}/{checkpoint}/commits/{name}")
    start_listings().awaitTermination()
    start_counts().awaitTermination()
    assert state() == expected


def total_table(spark, path):
    """A made-up table of sums."""
    return StoredTable(spark, path, "k string, n bigint", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), merged_folders=3)


def test_batches_are_merged_and_folders_stay_few(spark, scratch_dir):
    table = total_table(spark, f"{scratch_dir}/t")
    assert table.read().count() == 0
    for batch in range(14):
        table.add(spark.createDataFrame([("a", 1), (str(batch % 2), 1)], "k string, n bigint"), batch)
        assert {r.k: r.n for r in table.read().collect()}["a"] == batch + 1
        assert len(table.committed()[1]) <= 6
    assert [size for size, _ in table.committed()[1]] == [2, 1, 0, 0]
    # Every folder on disk is either read or reported as no longer needed.
    on_disk = {f for f in os.listdir(f"{scratch_dir}/t") if f.startswith("data-")}
    assert on_disk == {name for _, name in table.committed()[1]} | {os.path.basename(f) for f in table.unused_folders()}


def test_crash_before_and_after_a_commit(spark, scratch_dir, monkeypatch):
    one = spark.createDataFrame([("a", 1)], "k string, n bigint")
    table = total_table(spark, f"{scratch_dir}/t")
    table.add(one, 0)

    def crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as broken:
        broken.setattr(StoredTable, "_commit", crash)
        with pytest.raises(OSError):
            table.add(one, 1)
    assert table.read().first().n == 1 and len(table.unused_folders()) == 1
    # The batch runs again, once after the crash and once more after its commit.
    for _ in range(2):
        total_table(spark, f"{scratch_dir}/t").add(one, 1)
        assert table.read().first().n == 2


def test_older_record_changes_nothing_in_the_listing_table(spark):
    stored = newest_per_listing(crawl_candidates(spark.createDataFrame([crawl(1, 5, "9000"), crawl(2, 5)], CRAWL_SCHEMA)))
    late = crawl_candidates(spark.createDataFrame([crawl(1, 2, "100"), crawl(2, 6, "8600"), crawl(3, 0)], CRAWL_SCHEMA))
    got = {r.listing_id: float(r.unit_price) for r in merge_into(stored, late).collect()}
    assert got == {1: 9000.0, 2: 8600.0, 3: 8500.0}


def test_quarantines_are_replaced_by_a_rerun(spark, scratch_dir):
    good, bad = f"{scratch_dir}/good", f"{scratch_dir}/bad"
    lines = spark.createDataFrame([line(1, 1, '{"id": 1}'), line(2, 2, '{"id": 1} x'), line(3, 3, "")], FEED_SCHEMA)
    for _ in range(2):
        ingest_json_feed(lines, good, bad)
        assert sorted((r.line_id, r.line) for r in spark.read.parquet(bad).collect()) == [(2, '{"id": 1} x'), (3, "")]
        assert [r.line_id for r in spark.read.parquet(good).collect()] == [1]
    good, bad = f"{scratch_dir}/prices", f"{scratch_dir}/unreadable"
    crawls = spark.createDataFrame([crawl(1, 0), crawl(2, 0, "12x"), crawl(3, 0, None)], CRAWL_SCHEMA)
    for _ in range(2):
        write_normalized(crawls, good, bad)
        assert [(r.listing_id, r.raw_unit_price) for r in spark.read.parquet(bad).collect()] == [(2, "12x")]
        assert spark.read.parquet(good).count() == 3


def test_report_changes_add_up_to_each_days_reports(spark, scratch_dir):
    cities = ["南宁", "柳州", "桂林"]
    rows = [crawl(i, 5 * i, str(7000 + 37 * (i % 5)), cities[i * i % 7 % 3]) for i in range(30)]
    rows = [(*r[:6], f"{i % 8}居", *r[7:11], ["学区", "地铁 学区", "江景", None][i % 4]) for i, r in enumerate(rows)]
    seg = Segmenter(["学区", "地铁", "江景"])
    as_rows = lambda df: {tuple(r) for r in df.select("report", "k1", "k2", "position", "total", "avg_price").collect()}
    found = []
    # Cut inside a day, then in one piece.
    for name, cuts in (("parts", [0, 7, 8, 21, 30]), ("whole", [0, 30])):
        folder = f"{scratch_dir}/{name}"
        for nth, (a, b) in enumerate(zip(cuts, cuts[1:])):
            deliver(spark, folder, nth, rows[a:b], CRAWL_SCHEMA, lambda: report_updates.start_report_updates(
                crawl_stream(spark, f"{folder}/in/*"), seg, f"{folder}/table", f"{folder}/checkpoint"))
        found.append(sorted(map(tuple, report_updates.stored_changes(spark, f"{folder}/table").collect()), key=str))
        assert as_rows(report_updates.stored_reports(spark, f"{folder}/table")) == as_rows(reports_long(all_reports(spark.createDataFrame(rows, CRAWL_SCHEMA), seg)))
    assert found[0] == found[1]
    state = {}
    for day in sorted({c[0] for c in found[0]}):
        for _, *key, change, total, price in (c for c in found[0] if c[0] == day):
            assert (change == "added") == (tuple(key) not in state) and state.get(tuple(key)) != (total, price)
            state[tuple(key)] = total, price
            if change == "removed":
                del state[tuple(key)]
        past = spark.createDataFrame([r for r in rows if r[4].date() <= day], CRAWL_SCHEMA)
        assert {(*k, *v) for k, v in state.items()} == as_rows(reports_long(all_reports(past, seg)))
    assert "removed" in {c[5] for c in found[0]}
