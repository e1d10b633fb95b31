"""Jobs that write the article tables used as input to the analyses."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
)

from pressgauge.defaults import JUNK_SOURCES
from pressgauge.functions.aggregates import null_count
from pressgauge.operators.reshape import to_struct_array
from pressgauge.plans import articles
from pressgauge.session import (
    resolve_hadoop_path,
    new_scratch_path,
    stage,
    temporary_tables,
)
from pressgauge.sources.store import TableStore
from pressgauge.sources.tables import read_table

log = logging.getLogger(__name__)

_WORD_LISTS = ("stop_words", "emotion_lexicon", "polarity_lexicon")


def prepare_data_folder(export: DataFrame, word_lists_dir: str | None = None) -> str:
    """Write the export and any word lists in ``word_lists_dir`` to a new shared scratch directory and return its path.

    The export's row index is used as ``news_id``. If any index is null or duplicated, as happens when several exports
    are read together, all articles are assigned new ids and a warning is logged.
    """
    spark = export.sparkSession
    data_dir = new_scratch_path(spark, "data")
    with temporary_tables(spark):
        raw = stage(export, "export")
        n_rows, n_ids = raw.agg(F.count("*"), count_distinct("news_id")).first()
        if n_ids < n_rows:
            log.warning(
                "%d records have only %d different row indexes, so the articles get fresh ids",
                n_rows,
                n_ids,
            )
            raw = raw.withColumn("news_id", monotonically_increasing_id())
        raw.write.parquet(f"{data_dir}/news_articles.parquet")
    for name in _WORD_LISTS if word_lists_dir else ():
        file_system, path = resolve_hadoop_path(
            spark, f"{word_lists_dir}/{name}.parquet"
        )
        if file_system.exists(path):
            read_table(spark, word_lists_dir, name).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
    return data_dir


def quarantine_malformed(
    raw: DataFrame, store: TableStore, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Split raw articles into the ``valid`` and ``quarantine`` tables, and return the quarantined rows."""
    with store.release() as txn:
        tables = txn.replace_all(
            {
                "valid": lambda: articles.valid_articles(raw, junk_sources),
                "quarantine": lambda: articles.malformed_articles(raw, junk_sources),
            }
        )
    return tables["quarantine"]


def store_clean(
    raw: DataFrame, store: TableStore, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Write and return the ``clean`` table. Log dropped-row counts per rule and write them to ``dropped_rows``."""
    status = articles.cleaning_status(junk_sources)
    drop_counts = Observation()
    rules = (articles.BAD_SOURCE, articles.NO_COUNTERS)
    observed = raw.observe(
        drop_counts, *(count_if(status == rule).alias(rule) for rule in rules)
    )
    with store.release() as txn:
        clean = txn.replace("clean", articles.clean_articles(observed, junk_sources))
        log.info("rows dropped by each cleaning rule: %s", drop_counts.get)
        txn.replace(
            "dropped_rows",
            _counts_to_dataframe(store, drop_counts.get, "rule", "n_dropped"),
        )
    return clean


def store_labelled(
    clean: DataFrame, store: TableStore, threshold: float = 0
) -> DataFrame:
    """Write and return the ``labelled`` table. Log null counts per column and write them to ``labelled_nulls``."""
    df = articles.labelled_articles(clean, threshold)
    null_counts = Observation()
    observed = df.observe(
        null_counts, *(null_count(col(name)).alias(name) for name in df.columns)
    )
    with store.release() as txn:
        labelled = txn.replace("labelled", observed)
        log.info("nulls in each column of the labelled articles: %s", null_counts.get)
        txn.replace(
            "labelled_nulls",
            _counts_to_dataframe(store, null_counts.get, "column_name", "n_null"),
        )
    return labelled


def _counts_to_dataframe(
    store: TableStore, counts: Mapping[str, int], key_column: str, count_column: str
) -> DataFrame:
    rows = to_struct_array(
        {key_column: name, count_column: lit(count).cast("long")}
        for name, count in counts.items()
    )
    return store.spark.range(1, numPartitions=1).select(inline(rows))
