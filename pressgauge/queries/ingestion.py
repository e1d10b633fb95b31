"""Queries that read from the raw CSV export."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pressgauge.functions.labels import recode
from pressgauge.jobs import reports
from pressgauge.operators.profiling import null_profile
from pressgauge.queries.inputs import Inputs, create_store
from pressgauge.session import new_scratch_path
from pressgauge.sources.csv_export import (
    LANDING_LINE_SEPARATOR,
    find_schema_violations,
    write_landing_files,
    read_export,
    read_inferred,
)
from pressgauge.sources.tables import read_table

_DEFAULT_SETTINGS = reports.Settings(line_break=LANDING_LINE_SEPARATOR)

# Stricter settings for the same export: also reject the sports feed, and raise the interest threshold to 13.
_CUSTOM_SETTINGS = replace(
    _DEFAULT_SETTINGS,
    junk_sources=("460.0", "Zelvikar Sport"),
    excluded_sources=("Kestravel Wire",),
    blocked_bigrams=("varnholt ledger", "ambrisk business"),
    interest_threshold=13,
    confidence=0.95,
)


def article_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the gzipped CSV export into a typed article table, preserving malformed records."""
    typed_df = read_export(
        spark, _prepare_landing_dir(spark, data_dir), LANDING_LINE_SEPARATOR
    )
    with create_store(spark, "ingested").release() as release:
        return release.replace("articles", typed_df)


def csv_parse_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record and field in the CSV export that violates the article schema."""
    return find_schema_violations(read_table(spark, data_dir, "article_csv"))


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full engagement analysis from CSV files, write its tables and return its summary metrics."""
    word_lists = Inputs(spark, data_dir).all_lists
    store = create_store(spark, "engagement-report")
    return reports.engagement_report(
        _prepare_landing_dir(spark, data_dir), word_lists, store, _DEFAULT_SETTINGS
    )


def report_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detailed engagement report with custom source filters, blocklist, interest threshold and confidence level."""
    word_lists = Inputs(spark, data_dir).all_lists
    store = create_store(spark, "own-report")
    return reports.engagement_report(
        _prepare_landing_dir(spark, data_dir),
        word_lists,
        store,
        _CUSTOM_SETTINGS,
        detailed=True,
    )


def title_and_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full title and text analysis from CSV files, write its tables and return its summary metrics."""
    word_lists = Inputs(spark, data_dir).all_lists
    store = create_store(spark, "text-report")
    return reports.title_and_text_report(
        _prepare_landing_dir(spark, data_dir), word_lists, store, _DEFAULT_SETTINGS
    )


def inferred_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV column's inferred type and null count to detect data quality issues."""
    if read_table(spark, data_dir, "article_csv").isEmpty():
        return spark.createDataFrame(
            [], "column_name string, n_null bigint, data_type string"
        )
    inferred_df = read_inferred(spark, _prepare_landing_dir(spark, data_dir))
    return null_profile(inferred_df).withColumn(
        "data_type", recode("column_name", dict(inferred_df.dtypes))
    )


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "export")
    write_landing_files(read_table(spark, data_dir, "article_csv"), landing_dir)
    return landing_dir
