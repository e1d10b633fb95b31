"""Command-line interface to list or run queries, explain articles, and run reports on tables or CSV files."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pressgauge.jobs.preparation import prepare_data_folder
from pressgauge.jobs.reports import Settings, engagement_report, title_and_text_report
from pressgauge.plans.polarity import explain_articles
from pressgauge.queries.catalog import all_queries
from pressgauge.session import build_session
from pressgauge.sources.csv_export import read_export
from pressgauge.sources.store import TableStore
from pressgauge.sources.tables import read_table
from pressgauge.sources.word_lists import read_word_lists

REPORTS = {
    "engagement": engagement_report,
    "engagement-detailed": partial(engagement_report, detailed=True),
    "title-and-text": title_and_text_report,
}
LINE_BREAKS = {"lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pressgauge").setLevel(logging.INFO)
    try:
        options.command(options)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        sys.exit(f"pressgauge: {error}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pressgauge",
        description="Engagement and text analytics for news articles.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser(
        "list", help="list the queries and what each is for"
    ).set_defaults(command=_list)

    run = subparsers.add_parser(
        "run", help="run one query on a data folder or a CSV export"
    )
    run.add_argument("query", type=_validate_query_name)
    run.set_defaults(command=_run_query)

    explain = subparsers.add_parser(
        "explain",
        help="list the polar words of chosen articles, or say why they have none",
    )
    explain.add_argument("ids", type=int, nargs="*", metavar="news_id")
    explain.add_argument(
        "--ids-from", help="Parquet table with a column news_id of further articles"
    )
    explain.set_defaults(command=_run_explain)

    for command in (run, explain):
        input_group = command.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--data", help="folder of input tables")
        input_group.add_argument(
            "--csv", help="CSV file of articles or folder of them, plain or gzip"
        )
        command.add_argument(
            "--word-lists",
            help="with --csv: folder with the word lists that the analysis needs",
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        command.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )

    report = subparsers.add_parser("report", help="run a whole analysis on CSV exports")
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--csv", required=True, help="CSV file or folder of them, plain or gzip"
    )
    report.add_argument(
        "--word-lists",
        required=True,
        help="folder with the stop words and the two lexicons",
    )
    report.add_argument(
        "--output",
        required=True,
        help="folder that gets a new release of the report's tables",
    )
    for command in (explain, report):
        _add_name_list_option(
            command, "junk_sources", "publishers that are set aside as broken records"
        )
    _add_name_list_option(
        report,
        "excluded_sources",
        "publishers whose best top and other articles are not compared",
    )
    _add_name_list_option(
        report,
        "record_sources",
        "publishers whose article is stored if it has the most reactions of all",
    )
    _add_name_list_option(
        report,
        "blocked_bigrams",
        "lower-case word pairs that are left out of the title ranking",
    )
    defaults = Settings()
    report.add_argument(
        "--interest-threshold",
        type=float,
        default=defaults.interest_threshold,
        help="total above which people engaged",
    )
    report.add_argument(
        "--confidence",
        type=_parse_fraction,
        default=defaults.confidence,
        help="level of the intervals",
    )
    rankings = {
        "title_words": "title words",
        "title_bigrams": "word pairs",
        "sentiment_words": "words per sentiment",
    }
    for setting, label in rankings.items():
        report.add_argument(
            _option_flag(setting),
            type=_count,
            default=getattr(defaults, setting),
            help=f"{label} to rank",
        )
    for command in (run, explain, report):
        command.add_argument(
            "--line-break",
            choices=LINE_BREAKS,
            help="what ends records; keeps quoted line breaks",
        )
        command.add_argument(
            "--max-fields",
            type=_count,
            default=defaults.max_fields,
            help="most fields of a CSV record",
        )
    report.set_defaults(command=_run_report)
    return parser


def _add_name_list_option(
    command: argparse.ArgumentParser, setting: str, help_text: str
) -> None:
    command.add_argument(
        _option_flag(setting),
        nargs="*",
        metavar="NAME",
        default=getattr(Settings(), setting),
        help=help_text,
    )


def _option_flag(setting: str) -> str:
    return f"--{setting.replace('_', '-')}"


def _count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is less than 1")
    return int(text)


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} does not lie between 0 and 1")
    return float(text)


def _validate_query_name(name: str) -> str:
    if name not in all_queries():
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; see 'pressgauge list'"
        )
    return name


def _list(_options: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name:36}{inspect.getdoc(query)}\n"
            for name, query in all_queries().items()
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    _write_or_show(
        all_queries()[options.query](spark, _resolve_data_folder(spark, options)),
        options,
    )


def _resolve_data_folder(spark: SparkSession, options: argparse.Namespace) -> str:
    if options.csv:
        export = read_export(
            spark, options.csv, LINE_BREAKS.get(options.line_break), options.max_fields
        )
        return prepare_data_folder(export, options.word_lists)
    if options.word_lists:
        sys.exit("pressgauge: --word-lists goes with --csv; a data folder has its own")
    return options.data


def _run_explain(options: argparse.Namespace) -> None:
    if not options.ids and not options.ids_from:
        sys.exit(
            "pressgauge: name at least one news_id, or a table of them with --ids-from"
        )
    spark = build_session(options.master)
    ids = spark.createDataFrame([(news_id,) for news_id in options.ids], "news_id long")
    if options.ids_from:
        ids = ids.union(spark.read.parquet(options.ids_from).select("news_id"))
    data_dir = _resolve_data_folder(spark, options)
    raw = read_table(spark, data_dir, "news_articles")
    word_lists = read_word_lists(spark, data_dir, emotion=False)
    _write_or_show(
        explain_articles(raw, ids, word_lists, options.junk_sources).orderBy(
            "news_id", "pos", "sentiment"
        ),
        options,
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _run_report(options: argparse.Namespace) -> None:
    settings_kwargs = {
        field.name: getattr(options, field.name) for field in fields(Settings)
    }
    settings = Settings(
        **settings_kwargs | {"line_break": LINE_BREAKS.get(options.line_break)}
    )
    spark = build_session(options.master)
    store = TableStore(spark, options.output)
    REPORTS[options.name](
        options.csv, read_word_lists(spark, options.word_lists), store, settings
    )
    print(
        f"The report's figures are in {store.parts('figures')[-1]}, beside its other tables."
    )
