"""Record versions, restatement chains, keyed and incremental silver, checked by brute force."""

from __future__ import annotations

import datetime as dt
import os
from lakemart.plans.incremental import IncrementalSilver, RecordKeyedSilver, lines_of_files
from lakemart.plans.tables import raw_feed, silver, table
from lakemart.sources.feed import FEED_SCHEMA, FILES_SCHEMA


def _t(day):
    return dt.datetime(2020, 1, day)


def test_incremental_silver_equals_full_rebuild_after_a_stop(spark, small_dir, scratch):
    feed = raw_feed(spark, small_dir)
    files = table(spark, small_dir, "feed_files")
    root = os.path.join(scratch, "inc")
    loader = IncrementalSilver(spark, root)
    loader.run(feed, files, max_files=2)
    # a run that stopped before committing: its output is never read
    orphan = silver(spark, small_dir).limit(5)
    orphan.write.parquet(os.path.join(root, "rows", "run=stopped"))
    while IncrementalSilver(spark, root).run(feed, files, max_files=2):
        pass
    got = IncrementalSilver(spark, root).read()
    full = silver(spark, small_dir)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert IncrementalSilver(spark, root).run(feed, files) == 0


def _feed(spark, lines):
    """Made-up money lines: (record, file, day of delivery, value)."""
    rows = [(r, "x", "PERU", "Fruit", "Million $", "2019", v, None, f, _t(day)) for r, f, day, v in lines]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_a_run_writes_only_its_own_records(spark, scratch):
    lines = [(1, "a", 1, "1"), (2, "a", 1, "2"), (3, "a", 1, "3"), (2, "b", 2, "5"), (3, "c", 3, "none"), (4, "d", 4, "7")]
    feed = _feed(spark, lines)
    files = spark.createDataFrame([(f, _t(d), "UTF-8", "h", None) for d, f in enumerate("abcd", 1)], FILES_SCHEMA)
    keyed = RecordKeyedSilver(spark, os.path.join(scratch, "keyed"))
    assert keyed.read().count() == 0 and keyed.read().columns == feed.columns
    while keyed.run(feed, files, max_files=1):
        pass
    per_run = spark.read.parquet(os.path.join(scratch, "keyed", "rows")).groupBy("run").count()
    assert sorted(r["count"] for r in per_run.collect()) == [1, 1, 1, 3]
    copy = keyed.copy_to(os.path.join(scratch, "copy"))
    assert spark.read.parquet(os.path.join(scratch, "copy", "rows")).count() == 4
    assert copy.run(feed, files) == 0
    for silver_rows in (keyed.read(), copy.read()):
        assert {r.RecordId: r.FoodValue for r in silver_rows.collect()} == {1: 1.0, 2: 5.0, 4: 7.0}


def test_a_load_reads_row_groups_of_its_files_only(spark, scratch):
    path = os.path.join(scratch, "feed")
    _feed(spark, [(1, "a", 1, "1"), (2, "b", 2, "2")]).write.parquet(path)
    feed = spark.read.parquet(path)
    files = spark.createDataFrame([("a", _t(1), "UTF-8", "h", None), ("b", _t(2), "UTF-8", "h", None)], FILES_SCHEMA)
    plan = lines_of_files(feed, files.select("SourceFile"), "a", "b")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(SourceFile,a)" in plan and "LessThanOrEqual(SourceFile,b)" in plan
    root = os.path.join(scratch, "load")
    loader = IncrementalSilver(spark, root)
    assert loader.read().count() == 0
    assert loader.run(feed, files, max_files=1) == 1
    assert [r.RecordId for r in loader.read().collect()] == [1]
    assert loader.run(feed, files) == 1
    assert sorted(r.RecordId for r in loader.read().collect()) == [1, 2]
