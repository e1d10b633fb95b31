"""A small edge-case dataset. All rows, including the malformed records, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pressgauge.sources.schema import ARTICLE_SCHEMA, SNAPSHOT_SCHEMA
from tests.helpers import to_arrow_table, make_article

HEADER = ",".join(["", *ARTICLE_SCHEMA.names[1:]])

SOURCES = [
    "Daily",
    "daily",
    "Daily ",
    "",
    "The Old Hall",
    "Écho",
    "𝒜 Post",
    "ﬂ Post",
    "Orvane News Network",
]
SOURCES += ["Zelvikar Sport", "460.0", "13.0", None] + ["Wire"] * 6

VOCABULARY = [
    "good",
    "GOOD",
    "bad",
    "grim",
    "mixed",
    "Trusty",
    "the",
    "of",
    "it's",
    "it’s",
    "old",
    "hall",
    "Café",
]
VOCABULARY += [
    "cafe\u0301",
    "2024",
    "3.5",
    "1,200",
    "q3",
    "٣٤",
    "U.R.S.",
    "re-use",
    "岚汐",
    "🔥",
    "_",
    "\r\n",
    "\\",
]
VOCABULARY += ['"', "Varnholt Ledger", "brellin quay gazette", "awe", "meh", "very"]

STOP_WORDS = [
    "the",
    "The",
    "of",
    "it's",
    "very",
    "old ",
    "",
    None,
    "back\\slash",
    "${x}",
]
EMOTIONS = [
    ("good", "joy"),
    ("Good", "JOY"),
    ("good", "positive"),
    ("bad", "fear"),
    ("bad", "negative"),
]
EMOTIONS += [
    ("trusty", "Trust"),
    ("very", "anger"),
    ("awe", "wonder"),
    ("grim ", "fear"),
    (None, "joy"),
    ("meh", None),
]
POLARITIES = [
    ("good", "positive"),
    ("good", "Positive"),
    ("bad", "negative"),
    ("grim", "negative"),
    ("meh", "neutral"),
]
POLARITIES += [
    ("mixed", "positive"),
    ("mixed", "negative"),
    ("very", "positive"),
    (None, "negative"),
    ("hall", None),
]


def make_random_article(rng, news_id):
    def random_text(max_words):
        if rng.random() < 0.2:
            return rng.choice([None, None, "", "  ", "NA", "...", "the"])
        return " ".join(rng.choices(VOCABULARY, k=rng.randint(1, max_words)))

    source = rng.choice(SOURCES)
    counts = (
        [int(rng.paretovariate(0.6)) - 1 for _ in range(4)]
        if rng.random() < 0.75
        else [0] * 4
    )
    if rng.random() < 0.05:
        counts = [None] * 4
    elif source in ("daily", "Écho") and rng.random() < 0.2:
        counts[rng.randrange(4)] = rng.choice([None, -7])
    return make_article(
        news_id,
        counts,
        source_id=rng.choice([None, "a", "b"]),
        source_name=source,
        author=rng.choice([None, "", "Ann", "ann", "Ann and Bo"]),
        title=random_text(6),
        description=random_text(8),
        content=random_text(25),
        url=rng.choice([None, f"https://news.example/{news_id}"]),
        published_at=rng.choice(
            [None, *[datetime(2024, 3, 4) + timedelta(hours=rng.randrange(600))] * 9]
        ),
        top_article=rng.choice([0, 0, 0, 0, 1, 1, 2, None]),
    )


def articles():
    rng = random.Random(1)
    ids = [-(2**63), -65, -64, -1, *range(0, 900, 3), 2**40, 2**63 - 1]
    rows = [make_random_article(rng, news_id) for news_id in ids]
    rows += [
        # This local time falls in the DST gap of the test session's time zone.
        make_article(
            -70,
            source_name="Alone",
            published_at=datetime(2024, 3, 10, 2, 30, 0, 250000),
        ),
        make_article(
            1,
            (10**9, 1, 1, 1),
            source_name="Orvane News Network",
            content="x" * 50_000 + " good",
        ),
        make_article(2, (10**9, 0, 0, 0), source_name="Wire", content="grim " * 40),
        *(
            make_article(
                1000 + n,
                (3, 0, 3, 0),
                source_name="Flat",
                top_article=n % 2,
                content="mixed",
            )
            for n in range(6)
        ),
        make_article(
            4, source_name="The Old Hall", title="Old, the hall - The Old Hall"
        ),
        make_article(5, source_name="The Old Hall", title="Bold hall and old hallway"),
        make_article(1010, (None, 1, None, 1), source_name="Patchy", top_article=None),
    ]
    rng.shuffle(rows)
    return rows


def make_snapshots():
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 4, 1) + timedelta(minutes=minute) for minute in range(150)
    ]
    rows = [
        {
            **make_random_article(rng, rng.choice([0, rng.randrange(90)])),
            "collected_at": ts,
        }
        for ts in timestamps
    ]
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


def to_csv_record(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_records():
    rng = random.Random(3)
    numbers = [
        "6.0",
        "-6",
        " 6.00\t",
        "007",
        "+6",
        "6.",
        "3.5",
        "1.2K",
        "1e3",
        "1,200",
        "6\n",
        "٣",
        "NA",
        " NA ",
    ]
    numbers += [
        "2147483648",
        "9007199254740993.0",
        "-9223372036854775808",
        "9223372036854775808",
    ]
    timestamps = [
        "2024-03-10T02:30:00Z",
        " 2024-03-04T01:00:00+05:30",
        "2024-03-04T23:00:00-00:45",
        "3 hours ago",
    ]
    timestamps += [
        "2024-02-30T00:00:00Z",
        "2024-03-04T24:00:00Z",
        "2024-03-04T10:00:60Z",
        "2024-03-04T10:00:00",
    ]
    timestamps += [
        "2024-03-04 10:00:00Z",
        "2024-03-04T10:00:00+25:00",
        "2024-03-04T10:00:00.5Z",
        "0000-01-01T00:00:00Z",
    ]
    texts = [
        '"',
        '""',
        'a""b',
        '"a"',
        '",',
        ',"',
        'a\\"',
        "\\",
        "a\rb",
        "\r\n",
        "a\n\nb",
        " \ta\t ",
        "\xa0a",
    ]
    texts += ["#a", "\0", "a\n,source_id,b", '" "', 'a" ,b', "\uffff", "a\r"]
    records = ["", " ", "7", "#1,x", ",,Wire", "1,a,Wire" + ",1" * 20, '"a,b","c\n,d"']
    for index in range(220):
        row = make_random_article(rng, rng.choice([index, index, index, 5, None]))
        row["published_at"] = timestamps[index % len(timestamps)]
        if index % 3 == 0:
            row[rng.choice(["news_id", *ARTICLE_SCHEMA.names[10:]])] = numbers[
                index // 3 % len(numbers)
            ]
            row[rng.choice(["author", "description"])] = texts[index // 3 % len(texts)]
        records.append(
            to_csv_record(row.values(), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        )
    files = {
        "a.csv": [HEADER, *records[:100], *records[50:55]],
        "no header.csv": records[100:150],
        "odd/name=%.csv": [*records[150:200], HEADER, *records[200:]],
        "_empty.csv": [HEADER],
    }
    file_records = [
        (name, record) for name, contents in files.items() for record in contents
    ]
    return [
        {"record_id": n, "file_name": name, "record_text": record}
        for n, (name, record) in enumerate(file_records)
    ]


def tables():
    def make_lexicon(entries):
        return pa.table(list(zip(*entries)), ["word", "sentiment"])

    return {
        "news_articles": to_arrow_table(articles()),
        "article_refreshes": to_arrow_table(make_snapshots(), SNAPSHOT_SCHEMA),
        "article_csv": pa.Table.from_pylist(make_csv_records()),
        "stop_words": pa.table({"word": STOP_WORDS}),
        "emotion_lexicon": make_lexicon(EMOTIONS),
        "polarity_lexicon": make_lexicon(POLARITIES),
    }


def write_tables(data_dir, tables_by_name, files=1):
    """Write each table as a directory of Parquet files and return the data directory's path."""
    for name, table in tables_by_name.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        rows_per_file = -(-len(table) // files)
        for part in range(files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)
