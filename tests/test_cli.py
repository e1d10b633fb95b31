import gzip

import pyarrow as pa
import pytest

from pressgauge import cli
from pressgauge.sources.store import TableStore
from tests.awkward_data import HEADER, tables, write_tables
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)


def test_list_describes_the_queries(capsys):
    cli.main(["list"])
    assert "Rank publishers by their mean" in capsys.readouterr().out


def test_run_shows_or_writes_a_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["run", "interest_split", "--data", awkward_dir])
    assert "interested" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "interest_split",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_run_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "nonsense", "--data", "anywhere"])
    assert "no query 'nonsense'" in capsys.readouterr().err


def test_run_exits_with_error_on_missing_input_or_existing_output(
    awkward_dir, tmp_path
):
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["run", "interest_split", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(
            ["run", "interest_split", "--data", awkward_dir, "--output", str(tmp_path)]
        )


def test_report_reads_a_single_gzip_file(spark, awkward_dir, tmp_path):
    export_path = tmp_path / "articles.csv.gz"
    output_dir = str(tmp_path / "report")
    export_path.write_bytes(
        gzip.compress(
            f"{HEADER}\n0,,Wire,,Good news,,,,,All good,1.0,6.0,0,0,0\n".encode()
        )
    )
    cli.main(
        [
            "report",
            "title-and-text",
            "--csv",
            str(export_path),
            "--word-lists",
            awkward_dir,
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(TableStore(spark, output_dir).read("top_title_bigrams")) == [
        ("good news", 1, 180.0)
    ]


def test_report_applies_cli_options(spark, awkward_dir, tmp_path):
    # Synthetic articles as (publisher, title, top_article flag, reaction count).
    rows = [
        ("Wire", "Good news daily", 1, 10),
        ("Wire", "Good news", 1, 20),
        ("Wire", "Grim day", 0, 1),
    ]
    rows += [("460.0", "Grim day", 0, 3), ("Spam", "Buy now", 0, 500)]
    records = [
        f"0,,{source},,{title},,,,,good,{is_top},{reactions},0,0,0"
        for source, title, is_top, reactions in rows
    ]
    (tmp_path / "articles.csv").write_text("\n".join([HEADER, *records]))
    path_args = [
        "--csv",
        str(tmp_path / "articles.csv"),
        "--word-lists",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    options = [
        "--junk-sources",
        "Spam",
        "--excluded-sources",
        "460.0",
        "--record-sources",
        "Wire",
    ]
    options += [
        "--blocked-bigrams",
        "good news",
        "--interest-threshold",
        "2",
        "--confidence",
        "0.5",
    ]
    cli.main(
        ["report", "engagement-detailed", *path_args, *options, "--line-break", "lf"]
    )

    store = TableStore(spark, str(tmp_path / "out"))
    figures = group_by_key(
        (section, row) for section, *row in collect_rows(store.read("figures"))
    )
    assert_same_rows(
        figures["articles_per_source"],
        [("Wire", "n", 3.0), ("460.0", "n", 1.0), ("Spam", "n", 1.0)],
    )
    assert_same_rows(figures["interest_split"], [("Yes", "n", 3.0), ("No", "n", 1.0)])
    assert_same_rows(
        figures["top_title_bigrams"], [("news daily", "n", 1.0), ("grim day", "n", 1.0)]
    )
    expected_gaps = [
        ("Wire", "Reaction", 19.0),
        ("Wire", "Share", 0.0),
        ("Wire", "Comment", 0.0),
    ]
    assert_same_rows(figures["max_engagement_gap"], expected_gaps)
    expected_summary = {
        "min": 1.0,
        "q1": 2.5,
        "median": 6.5,
        "mean": 8.5,
        "q3": 12.5,
        "max": 20.0,
    }
    assert_same_rows(
        figures["total_engagement_summary"],
        [(None, *entry) for entry in expected_summary.items()],
    )
    # The means differ by 13 with a standard error of 26 ** 0.5; the critical t value at 50% confidence is about 1.
    t_test = {
        measure: value
        for metric, measure, value in figures["top_article_significance"]
        if "reaction" in metric
    }
    assert (t_test["ci_low"], t_test["ci_high"]) == pytest.approx(
        (13 - 26**0.5, 13 + 26**0.5), abs=0.3
    )
    assert [
        store.read(name).count()
        for name in ("most_reacted_article", "emotion_radar_table")
    ] == [1, 8]
    assert collect_rows(store.read("quarantine").select("source_name")) == [("Spam",)]


def test_explain_looks_up_articles_by_id(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "explain",
            "1",
            "1",
            "77777",
            "-70",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    explanation_df = spark.read.parquet(str(tmp_path / "out")).select(
        "news_id", "status", "diff", "pos", "word"
    )
    nulls = (None, None, None)
    expected = [
        (1, "scored", 1, 1, "good"),
        (77777, "unknown", *nulls),
        (-70, "no_content", *nulls),
    ]
    assert_same_rows(explanation_df, expected)


def test_run_and_explain_accept_csv_input(spark, awkward_dir, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{HEADER}\n7,,Wire,,,,,,,good good,1,6,0,0,0\n9,,Post,,,,,,,none,0,0,0,0,0\n"
    )

    def run_cli(*command):
        cli.main(
            [
                *command,
                "--csv",
                str(tmp_path / "in.csv"),
                "--output",
                str(tmp_path / command[1]),
            ]
        )
        return spark.read.parquet(str(tmp_path / command[1]))

    assert_same_rows(run_cli("run", "interest_split"), [("Yes", 1), ("No", 1)])
    assert collect_rows(
        run_cli("run", "article_polarity", "--word-lists", awkward_dir).select(
            "news_id", "diff"
        )
    ) == [(7, 2)]
    assert collect_rows(
        run_cli("explain", "9", "--word-lists", awkward_dir).select("status")
    ) == [("no_polar_words",)]
    with pytest.raises(SystemExit, match="stop_words"):
        run_cli("run", "top_title_words")


def test_ids_are_reassigned_when_row_indexes_collide_across_exports(
    spark, awkward_dir, tmp_path, caplog
):
    (tmp_path / "in").mkdir()
    for name in ("march", "april"):
        (tmp_path / "in" / f"{name}.csv").write_text(
            f"{HEADER}\n0,,Wire,,,,,,,good,1,6,0,0,0\n"
        )
    path_args = [
        "--csv",
        str(tmp_path / "in"),
        "--word-lists",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["run", "polarity_range", *path_args])
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, 1)]
        and "fresh ids" in caplog.text
    )


def test_report_respects_top_n_term_limits(spark, tmp_path):
    titles = ["red fox runs far", "red fox runs", "red fox", "red"]
    records = [f"0,,Wire,,{title},,,,,good good fine,1,5,0,0,0" for title in titles]
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *records]))
    lexicon = pa.table({"word": ["good", "fine"], "sentiment": ["positive"] * 2})
    word_lists_dir = write_tables(tmp_path, {**tables(), "polarity_lexicon": lexicon})
    path_args = [
        "--csv",
        str(tmp_path / "in.csv"),
        "--word-lists",
        word_lists_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(
        [
            "report",
            "title-and-text",
            *path_args,
            "--title-words=3",
            "--title-bigrams=2",
            "--sentiment-words=1",
        ]
    )
    figures = group_by_key(
        row[:2]
        for row in collect_rows(
            TableStore(spark, str(tmp_path / "out")).read("figures")
        )
    )
    assert set(figures["top_title_words"]) == {"red", "fox", "runs"}
    assert set(figures["top_title_bigrams"]) == {"red fox", "fox runs"}
    assert figures["top_sentiment_words"] == ["good"]
