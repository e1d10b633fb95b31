"""Streams give the batch result when rows come in deliveries and the job is stopped at the worst moments."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pressgauge.queries import incremental, preparation, words
from pressgauge.queries.inputs import Inputs
from pressgauge.sources import store as store_module
from pressgauge.sources.store import Release
from pressgauge.sources.tables import stream_table
from pressgauge.streaming import engagement, ingest, runner, text
from tests import awkward_data
from tests.helpers import (
    to_arrow_table,
    make_article,
    assert_same_rows,
    run_reference_sql,
    word_lists,
)

# For each query: the table it streams, how its job starts, and how the job's result is read.
JOBS = {
    incremental.stream_source_engagement: (
        "news_articles",
        lambda stream, _lists, store: engagement.track_source_means(stream, store),
        engagement.source_means,
    ),
    incremental.stream_latest_engagement: (
        "article_refreshes",
        lambda stream, _lists, store: engagement.track_growth(stream, store),
        engagement.article_growth,
    ),
    incremental.stream_article_polarity: (
        "news_articles",
        text.track_polarity,
        lambda store: store.read("article_polarity"),
    ),
    incremental.stream_daily_emotions: (
        "news_articles",
        text.track_daily_emotions,
        lambda store: store.read("daily_emotions"),
    ),
    incremental.stream_top_title_bigrams: (
        "news_articles",
        lambda stream, lists, store: text.track_top_bigrams(
            stream, lists.stop_words, store
        ),
        lambda store: store.read("top_bigrams"),
    ),
}


def deliver(folder, table, rows):
    path = folder / f"{table}.parquet"
    path.mkdir(exist_ok=True)
    # A stream ignores hidden files, so it cannot see this one half written.
    pq.write_table(rows, path / ".arriving")
    (path / ".arriving").rename(path / f"{len(list(path.iterdir()))}.parquet")


def inject_failure_after_write(monkeypatch, run):
    """Let a batch write its first table, then fail it before the release is complete."""
    write = Release._write

    def write_then_stop(*arguments):
        write(*arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "_write", write_then_stop)
        run()


def delete_checkpoint_commit(store, batch_id):
    """Leave the checkpoint as if the job had stopped between completing a release and telling Spark."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(store.folder, "stream-checkpoint", "commits", name).unlink()


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_stream_survives_stops_before_and_after_a_release(
    spark, awkward_dir, tmp_path, store, monkeypatch, query
):
    table, start, read = JOBS[query]
    rows = awkward_data.tables()[table]
    lists = Inputs(spark, awkward_dir).all_lists

    def run():
        start(
            stream_table(spark, str(tmp_path), table), lists, store
        ).awaitTermination()

    deliver(tmp_path, table, rows.slice(0, 60))
    inject_failure_after_write(monkeypatch, run)
    deliver(tmp_path, table, rows.slice(60, 60))
    run()
    delete_checkpoint_commit(store, 1)
    deliver(tmp_path, table, rows.slice(120))
    run()
    assert_same_rows(
        read(store), [row.values() for row in run_reference_sql(query, awkward_dir)]
    )


def test_both_routed_tables_get_a_stopped_batch_once(
    spark, awkward_dir, tmp_path, store, monkeypatch
):
    def run():
        ingest.route_articles(
            stream_table(spark, str(tmp_path), "news_articles"), store
        ).awaitTermination()

    rows = awkward_data.tables()["news_articles"]
    deliver(tmp_path, "news_articles", rows)
    inject_failure_after_write(monkeypatch, run)
    run()
    delete_checkpoint_commit(store, 0)
    run()
    clean = {
        row["news_id"]
        for row in run_reference_sql(preparation.clean_articles, awkward_dir)
    }
    assert sorted(row.news_id for row in store.read("clean").collect()) == sorted(clean)
    assert store.read("quarantine").count() == len(rows) - len(clean)


def test_a_pair_that_never_led_a_batch_can_still_take_the_lead(spark, tmp_path, store):
    stop_words = word_lists(spark).stop_words
    for titles in (["a a"] * 3 + ["slow burn"] * 2, ["b b"] * 3 + ["slow burn"] * 2):
        deliver(
            tmp_path,
            "news_articles",
            to_arrow_table(
                [make_article(n, title=title) for n, title in enumerate(titles)]
            ),
        )
        stream = stream_table(spark, str(tmp_path), "news_articles")
        text.track_top_bigrams(stream, stop_words, store, k=1).awaitTermination()
    assert_same_rows(store.read("top_bigrams"), [("slow burn", 4)])


def test_pairs_are_ranked_with_a_stop_list_of_any_length(
    spark, awkward_dir, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    rows = awkward_data.tables()["news_articles"]
    stop_words = word_lists(
        spark, [*awkward_data.STOP_WORDS, *(f"stop{n}" for n in range(25_000))]
    ).stop_words

    def run():
        stream = stream_table(spark, str(tmp_path), "news_articles")
        text.track_top_bigrams(stream, stop_words, store).awaitTermination()

    for first in range(0, len(rows), 110):
        deliver(tmp_path, "news_articles", rows.slice(first, 110))
        if first == 110:
            inject_failure_after_write(monkeypatch, run)
        run()
    expected = [
        (row["ngram"], row["n"])
        for row in run_reference_sql(words.top_title_bigrams, awkward_dir)
    ]
    assert_same_rows(store.read("top_bigrams"), expected)


def test_a_stream_takes_its_own_junk_publishers(spark, tmp_path, store):
    deliver(
        tmp_path,
        "news_articles",
        to_arrow_table(
            [make_article(1, source_name="Spam"), make_article(2, source_name="460.0")]
        ),
    )
    stream = stream_table(spark, str(tmp_path), "news_articles")
    ingest.route_articles(stream, store, junk_sources=["Spam"]).awaitTermination()
    assert_same_rows(
        ingest.read_routed_articles(store).select("news_id", "status"),
        [(1, "bad_source"), (2, "clean")],
    )


def test_a_running_stream_keeps_its_table_current_and_compact(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(runner, "MOST_APPENDS", 2)
    (tmp_path / "news_articles.parquet").mkdir()
    query = engagement.track_source_means(
        stream_table(spark, str(tmp_path), "news_articles"), store, every="0 seconds"
    )
    try:
        for n, source in enumerate("ABBB"):
            deliver(
                tmp_path,
                "news_articles",
                to_arrow_table([make_article(n, (n, 0, 0, 0), source_name=source)]),
            )
            query.processAllAvailable()
            assert (
                sum(row.n for row in engagement.source_means(store).collect()) == n + 1
            )
    finally:
        query.stop()
    assert_same_rows(
        engagement.source_means(store), [("A", 1, 0, 0, 0), ("B", 3, 2, 0, 0)]
    )
    assert len(store.parts("source_means")) <= 2
