"""Small forum dataset with dirty data and skew: one group and one author have a third of the rows.

All names and texts, including the malformed ones, are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forumlex.schema import INPUT_COLUMNS, RANKING_COLUMNS

WORDS = list(
    map("".join, product("bdklmprstv", "aeiou", "lnr", ["do", "ka", "mi", "tu"]))
)

EDGE_CASE_SUBREDDITS = [
    *(
        None,
        "",
        " \t",
        " garden\n",
        "Garden",
        "garden\xa0",
        "\xa0",
        "café",
        "#tag",
        "null",
    ),
    *(
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        'mixed\\"',
        "\U0001f600",
        "￮",
    ),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \n",
        "[deleted]",
        " [removed]\t",
        "[Deleted]",
        "so it is",
        "about these",
    ),
    *(
        "http",
        "nonhttpfoo barrel",
        "HTTPS://Example.org/abcdef\x0bvertical",
        "httpx\xa0hidden",
    ),
    *(
        "wouldn't under_score déjàvu2words",
        "İSTANBUL TAKSİM KELVIN",
        "слово 言葉 plain",
    ),
    *(
        'a "quoted", phrase \\',
        "first line\r\nsecond line",
        "\x00nullbyte\x1f",
        "spammy " * 400,
    ),
]
EDGE_CASE_SCORES = [
    *(
        None,
        "",
        "3.0",
        " 3 ",
        "-.5",
        "1.",
        "3e1",
        "3d",
        "2.5F",
        "0x1p3",
        "0x10",
        "hidden",
        "3,000",
    ),
    *("nan", "inf", "-0", "3\n", "+4"),
]
NON_FINITE_SCORES = ["NaN", "Infinity", "-Infinity"]
EDGE_CASE_YEARS = [
    *(None, "", "+2019", "02019", " 2019", "2019\n", "2019.0", "n/a", "2147483648"),
    *("1970", "0", "-1"),
]
EDGE_CASE_AUTHORS = [None, "", " ", " user1\t", "User1"]

MALFORMED_LINES = [
    *(
        "",
        " \t",
        "garden,short record",
        "garden,surplus fields,1,2020,x,y",
        ",,,",
        '"","",1,2020',
    ),
    *(
        'garden,"doubled ""inner"", quotes",2,2020',
        'garden,"escaped \\"inner\\" quotes",3,2020',
    ),
    *(
        'garden,"opens here',
        "middle, line",
        'closes here",4,2020',
        'garden,stray"quote,5,2020',
    ),
    *('garden,"trailing slash\\\\",6,2020', 'garden,"after"junk,7,2020'),
    "subreddit,body,score,year",
]
HEADERS = {
    "plain.csv": "subreddit,body,score,year",
    "reordered.csv": 'id,"year",score,body,subreddit,body',
    "no_score.csv": "subreddit,body,Score,year",
    "broken_header.csv": 'subreddit,bo"dy",score,year',
}


def _texts(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


_COMMENT_FIELDS = [
    ("comment_id", pa.int64()),
    *_texts(*INPUT_COLUMNS, "author"),
    ("created_at", pa.timestamp("us")),
    ("fetched_at", pa.timestamp("us")),
]
SCHEMAS = {
    "forum_comments": pa.schema(_COMMENT_FIELDS),
    "comment_updates": pa.schema([*_COMMENT_FIELDS, ("delivered_on", pa.date32())]),
    "dump_lines": pa.schema(
        [*_texts("file_name"), ("line_no", pa.int64()), *_texts("line")]
    ),
    "saved_run_a": pa.schema(_texts(*RANKING_COLUMNS)),
    "saved_run_b": pa.schema(_texts(*RANKING_COLUMNS)),
    "word_lists": pa.schema(_texts("list_name", "word")),
    "documents": pa.schema([("doc_id", pa.int64()), *_texts("text", "lang", "source")]),
}


def generate_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table."""
    rng = random.Random(7)
    comments = _generate_comments(rng)
    entries = [
        None,
        "",
        f" {WORDS[1].upper()}\t",
        *WORDS[1:4],
        WORDS[45],
        "so",
        "a b",
        "unheard",
    ]
    languages = ["en", " en", "EN", "de", "", None]
    return {
        "forum_comments": comments,
        "comment_updates": _generate_updates(rng, comments),
        "dump_lines": _generate_dump_lines(rng),
        "saved_run_a": _generate_saved_run(rng),
        "saved_run_b": _generate_saved_run(rng),
        "word_lists": [
            {"list_name": name, "word": word}
            for name, word in product(["stop", "watch", None], entries)
        ],
        "documents": [
            {
                "doc_id": n,
                "text": row["body"],
                "lang": rng.choice(languages),
                "source": row["year"],
            }
            for n, row in enumerate(comments[:300])
        ],
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write the rows to a Parquet file using the schema of table ``name``."""
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def _generate_text(rng: random.Random, topic: int) -> str:
    words = [
        *WORDS[:4],
        *WORDS[40 * topic + 40 : 40 * topic + 80],
        "the",
        "really",
        "cat",
    ]
    weights = [1 / (rank + 2) for rank in range(len(words))]
    return " ".join(
        [*rng.choices(words, weights, k=rng.randint(0, 11)), rng.choice(WORDS)]
    )


def _generate_comment(rng: random.Random, comment_id: int) -> dict:
    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    community = 0 if comment_id % 3 == 0 else rng.randrange(1, 14)
    year = rng.choice([2017, 2019, 2020, 2021]) if community else 2020
    created_at = datetime(year, 1, 1) + timedelta(hours=12 * rng.randrange(200))
    delay = timedelta(
        days=rng.choice([-1, 0, 1, 7, 7, 400]), microseconds=rng.randrange(2)
    )
    scores = NON_FINITE_SCORES if community == 13 else EDGE_CASE_SCORES
    return {
        "comment_id": comment_id,
        "subreddit": maybe_edge_case(
            EDGE_CASE_SUBREDDITS, f"club{community}" if community else "garden"
        ),
        "body": maybe_edge_case(
            EDGE_CASE_BODIES,
            _generate_text(rng, (community + (created_at.month == 3)) % 4),
        ),
        "score": maybe_edge_case(scores, str(rng.randint(-5, 20))),
        "year": maybe_edge_case(EDGE_CASE_YEARS, str(year)),
        "author": maybe_edge_case(
            EDGE_CASE_AUTHORS, f"user{rng.randrange(40)}" if community else "bot"
        ),
        "created_at": maybe_edge_case([None], created_at),
        "fetched_at": created_at + delay,
    }


def _generate_comments(rng: random.Random) -> list[dict]:
    rows = [_generate_comment(rng, comment_id) for comment_id in range(-10, 1200)]
    refetched = [
        {**row, "score": "99", "fetched_at": row["fetched_at"] + timedelta(days=2)}
        for row in rng.sample(rows, 30)
    ]
    rows += [*refetched, *rng.sample(rows, 30), *[rows[10]] * 40]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random, comments: list[dict]) -> list[dict]:
    """Generate three batches of inserts and of updates with older, equal or newer fetch times."""
    existing = list({row["comment_id"]: row for row in comments[:400]}.values())
    rows = []
    for batch_date in (date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)):
        batch = [
            _generate_comment(rng, comment_id)
            for comment_id in rng.sample(range(5000, 5100), 40)
        ]
        for original in rng.sample(existing, 120):
            column = rng.choice([*INPUT_COLUMNS, "author"])
            fetched_at = original["fetched_at"] + timedelta(
                days=rng.choice([-1, 0, 1, 2])
            )
            batch.append(
                {
                    **original,
                    column: _generate_comment(rng, 1)[column],
                    "fetched_at": fetched_at,
                }
            )
        rows += [{**row, "delivered_on": batch_date} for row in batch + batch[::9]]
    return rows


def _generate_dump_lines(rng: random.Random) -> list[dict]:
    files = {"blank.csv": ["", " "], "header_only.csv": [HEADERS["plain.csv"]]}
    for name, header in HEADERS.items():
        columns = header.replace('"', "").lower().split(",")
        records = [
            {
                "id": "7",
                "subreddit": "garden",
                "body": _generate_text(rng, 1),
                "score": "2",
                "year": "2020",
            }
            for _ in range(40)
        ]
        valid_lines = [",".join(row[column] for column in columns) for row in records]
        shuffled = rng.sample(valid_lines + MALFORMED_LINES, 40)
        files[name] = [
            "",
            header,
            *valid_lines,
            *MALFORMED_LINES,
            *shuffled,
            'garden,"breaks off',
        ]
    rows = [
        {"file_name": name, "line_no": 1 + index * 2, "line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_saved_run(rng: random.Random) -> list[dict]:
    corrupt_values = [
        None,
        "",
        "0",
        "3",
        "03",
        "1.0",
        "NaN",
        "0.2500000000001",
        " padded",
        "Upper",
    ]
    rows = [dict(zip(RANKING_COLUMNS, RANKING_COLUMNS))]
    for subreddit, rank in product([*EDGE_CASE_SUBREDDITS, *WORDS[:40]], range(1, 6)):
        count = 30 - 5 * min(rank, 4)
        values = [
            "2015",
            subreddit,
            "9",
            "0.25",
            WORDS[rank],
            count,
            "100",
            count / 100,
            rank,
        ]
        row = {
            name: value and str(value) for name, value in zip(RANKING_COLUMNS, values)
        }
        if rng.random() < 0.25:
            row[rng.choice(RANKING_COLUMNS)] = rng.choice(corrupt_values)
        rows += [row] * rng.choices([0, 1, 2], [1, 30, 1])[0]
    return rows
