"""Feed merge: batch, restartable batch and stream all give the same table."""

import pytest
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.plans.feed import FeedUpsert, merge_feed, replay_growth
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.streaming.feed_stream import run_feed_stream

from oracle import  rows_of_spark


def _rows(df):
    return rows_of_spark(df.select(*schemas.CRASH_COLUMNS))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_restarted_upsert_equals_single_pass(spark, root):
    crashes, pages = landed.crashes(spark, root), landed.feed_pages(spark, root)
    whole = _rows(merge_feed(crashes, pages))
    state = run_dir(spark, "test_upsert")
    first = FeedUpsert(spark, state).run(crashes, pages, pages_per_batch=1, max_batches=1)
    assert first is not None
    resumed = FeedUpsert(spark, state).run(crashes, pages, pages_per_batch=2)
    assert _rows(resumed) == whole
    again = FeedUpsert(spark, state).run(crashes, pages, pages_per_batch=2)
    assert _rows(again) == whole


def test_stream_restart_resumes_without_double_apply(spark, root):
    crashes, pages = landed.crashes(spark, root), landed.feed_pages(spark, root)
    whole = _rows(merge_feed(crashes, pages))
    folder = run_dir(spark, "test_stream")
    landing, state = f"{folder}/landing", f"{folder}/state"
    ids = sorted(r[0] for r in pages.select("page_id").collect())
    half = ids[: len(ids) // 2]
    for pid in half:
        pages.where(F.col("page_id") == pid).coalesce(1).write.mode("append").parquet(landing)
    run_feed_stream(spark, crashes, landing, state)
    for pid in ids[len(ids) // 2:]:
        pages.where(F.col("page_id") == pid).coalesce(1).write.mode("append").parquet(landing)
    processor = run_feed_stream(spark, crashes, landing, state)
    assert _rows(processor.table()) == whole
    processor = run_feed_stream(spark, crashes, landing, state)
    assert _rows(processor.table()) == whole
    counts = {r["crash_date_YM"]: r["n_crashes"] for r in processor.monthly_counts().collect()}
    from roadlog.plans.cleaning import count_by_month
    from roadlog.functions import parse_date
    expect = {r["crash_date_YM"]: r["n_crashes"] for r in count_by_month(
        merge_feed(crashes, pages).withColumn("crash_date", parse_date("crash_date"))).collect()}
    assert counts == expect


def test_replay_law(spark, root):
    out = replay_growth(landed.crashes(spark, root).select("collision_id", "_page"))
    rows = sorted(out.collect(), key=lambda r: r["_page"])
    after = [r["keys_after"] for r in rows]
    assert after == sorted(after)
    distinct = landed.crashes(spark, root).select("collision_id").distinct().count()
    assert after[-1] == distinct


def test_seen_log_does_not_depend_on_batches(spark, root):
    crashes, pages = landed.crashes(spark, root), landed.feed_pages(spark, root)
    logs = []
    for per_batch in (None, 1):
        upsert = FeedUpsert(spark, run_dir(spark, "test_seen_log"))
        upsert.run(crashes, pages, pages_per_batch=per_batch)
        logs.append(rows_of_spark(upsert.seen_log()))
    assert logs[0] == logs[1] and logs[0]


def test_batch_done_again_after_a_stop_changes_nothing(spark, root):
    """A run stopped after a batch is written, but before that is noted."""
    crashes, pages = landed.crashes(spark, root), landed.feed_pages(spark, root)
    upsert = FeedUpsert(spark, run_dir(spark, "test_stopped_merge"))
    upsert.run(crashes, pages, pages_per_batch=1, max_batches=1)
    last = upsert.progress.last_page()
    upsert.apply(pages.where(F.col("page_id") > last), 10 ** 6)
    assert upsert.progress.last_page() == last
    assert _rows(upsert.run(crashes, pages)) == _rows(merge_feed(crashes, pages))
    log = upsert.seen_log()
    assert log.count() == log.select("_page", "_seq").distinct().count() > 0


def test_stream_batch_done_again_applies_once(spark):
    import os
    from roadlog.streaming.feed_stream import FeedStreamProcessor
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    crashes, pages = landed.crashes(spark, root), landed.feed_pages(spark, root)
    processor = FeedStreamProcessor(spark, run_dir(spark, "test_stream_replay"))
    processor.initialise(crashes)
    processor(pages, 0)
    once = rows_of_spark(processor.monthly_counts()), rows_of_spark(processor.duplicate_log())
    processor(pages, 0)
    assert (rows_of_spark(processor.monthly_counts()), rows_of_spark(processor.duplicate_log())) == once
    assert _rows(processor.table()) == _rows(merge_feed(crashes, pages)) and once[1]
