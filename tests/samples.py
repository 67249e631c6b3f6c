"""Small input tables for tests. All titles, people and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.plans.inputs import EXAMPLE_TITLE
from reelkin.sources.tables import SCHEMAS

NAN = float("nan")
START = datetime(2024, 3, 30, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SMALL_CATALOG = [
    (30, "Alpha", "Adventure|Comedy|Thriller", 0),
    (20, 'Bravo, "The"', "Comedy|Thriller", 1),
    (10, "Charlie", "Adventure|Comedy|Thriller", 2),
    (40, "Delta", "Action|Adventure|Comedy|Thriller", 3),
    (50, "Echo", "Sci-Fi", 4),
    (60, "Foxtrot", "Action|Sci-Fi", 5),
    (70, "Golf", "(no genres listed)", 6),
    (5, "Alpha", "Drama", 7),
    (80, "Kilo", "-", 8),
    (90, "India", None, 9),
    (100, None, "Comedy", 10),
    (110, "Kilo", "Comedy|comedy|Film-Noir", 11),
]

EDGE_CASE_TITLES = [
    None,
    "",
    "NA",
    " padded (1999) ",
    'a "quoted", one',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    'nul\0"',
    "時代劇 (2001)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "-",
    " - ",
    "X",
    "(no genres listed)",
    "Drama|drama|DRAMA",
    "title|ｓｆ|𠮷劇",
    "War, Western",
    "a_b 3D",
]
_GENRES = [
    "Action",
    "Comedy",
    "Crime",
    "Drama",
    "Film-Noir",
    "Horror",
    "Romance",
    "Sci-Fi",
    "Comédie",
]

_MISTYPED_TITLES = [
    "Unknown",
    "film 7",
    "ilm 8 (1990)",
    "Film 9 (1890)",
    "Fillm 100",
    "Quovrel Gambix",
    "Film 5 (1991) ",
    "?",
]
_MOVIE_LINES = [
    "1,Plain (1990),Drama",
    '2,"Comma, The",NA',
    '3,"Unclosed,Drama',
    "",
    "4,Short",
    "5,a,b,c",
    "x,Bad id,War",
]
_RATING_LINES = [
    "1,2,4.0,100",
    '"1","3","5","100"',
    '1,4,"3,5",100',
    "1,5,,1e3",
    "1,2",
    "-7,2,.5,99999999999999999999",
]


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_table(data_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Append the rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    """Write all input tables, splitting rows round-robin across ``files`` part files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(files):
            write_table(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def generate_keyword_lists(rng: random.Random, count: int) -> list[str]:
    """Generate large-vocabulary keyword lists with topics, a hot keyword, exact and near duplicates, and chained overlaps."""
    keyword_lists = []
    for _ in range(count):
        topic = rng.randrange(count // 12)
        keywords = [f"t{topic}w{rng.randrange(16)}" for _ in range(rng.randint(1, 7))]
        keyword_lists.append(
            keywords
            + rng.sample(_GENRES[:4], rng.choice([0, 0, 1, 2]))
            + ["hot"] * (rng.random() < 1 / 3)
        )
    keyword_lists += [keyword_lists[0]] * 3 + [
        [f"part{n}" for n in range(start, start + 5)] for start in range(12)
    ]
    keyword_lists += [["hot", *_GENRES[:3], f"own{n}"] for n in range(24)]
    rng.shuffle(keyword_lists)
    return ["|".join(keywords) for keywords in keyword_lists]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties and hot keys covering about a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def sample_genres() -> str | None:
        return sample_skewed(
            "Drama",
            [
                rng.choice(EDGE_CASE_GENRES),
                *["|".join(rng.choices(_GENRES, k=n)) for n in (1, 2, 3, 5)],
            ],
        )

    def sample_timestamp() -> datetime:
        return START + timedelta(minutes=45 * rng.randrange(70))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def build_csv_lines(header: str, body: list[str]) -> list[tuple]:
        lines_by_file = {
            4: [header, *body],
            7: ["\N{BYTE ORDER MARK}" + header, *body[:2]],
            8: [header],
            9: ['"broken', *body],
            10: ["", *body],
        }
        return [
            (file_id, line_number, line)
            for file_id, lines in lines_by_file.items()
            for line_number, line in enumerate(lines, 1)
        ]

    titles = (
        EDGE_CASE_TITLES * 2
        + [f"Film {n} ({1990 + n % 4})" for n in range(110)]
        + [EXAMPLE_TITLE] * 60
    )
    movie_ids = [-5, 2**40, *rng.sample(range(1000), len(titles) - 2)]
    row_numbers = rng.sample(range(-50, 900), len(titles))
    referenced_ids = [*movie_ids[:135], 5001, 5002, 5003]
    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 2 + [
        None,
        NAN,
        0.0,
        -0.0,
        3.3,
        7.0,
        float("inf"),
    ]
    keywords = generate_keyword_lists(rng, 150) + EDGE_CASE_GENRES + [" - "]
    words = ["the", "of", "und", "der", "été", "x", "42", *[f"w{n}" for n in range(30)]]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(16)]
    change_types = ["upsert"] * 5 + ["delete", "delete", "DELETE", None]
    tables = {
        "movies": [
            (movie_ids[n], title, sample_genres(), row_numbers[n])
            for n, title in enumerate(titles)
        ],
        "festival_movies": [
            (3 * n, f"Short {n % 195}" if n else None, text, 900 - 2 * n, n or None)
            for n, text in enumerate(keywords)
        ],
        "movie_changes": add_duplicates(
            [
                (
                    n,
                    sample_skewed(movie_ids[25], referenced_ids),
                    rng.choice(change_types),
                    rng.choice(titles),
                    sample_genres(),
                    sample_timestamp(),
                )
                for n in range(150)
            ]
        ),
        "ratings": add_duplicates(
            [
                (
                    sample_skewed(1, range(2, 40)),
                    sample_skewed(movie_ids[25], referenced_ids),
                    rng.choice(rating_values),
                    rng.randint(-3, 9),
                )
                for _ in range(900)
            ]
        )
        + [
            (77, movie_id, 4.0, 2**63 - 1)
            for movie_id in movie_ids[:120] + movie_ids[125:]
        ],
        "title_requests": add_duplicates(
            [
                (
                    n,
                    sample_skewed(1, [None, 2, 3, 4]),
                    rng.choice(titles + _MISTYPED_TITLES * 3),
                    sample_timestamp(),
                )
                for n in range(300)
            ]
        ),
        "supplied_scores": [
            (
                sample_skewed(movie_ids[25], referenced_ids[15:40]),
                rng.choice(referenced_ids),
                rng.choice([1.0, 0.5, 0.0, -0.0, -2.0, None, NAN]),
            )
            for _ in range(400)
        ],
        "relevance_tallies": [
            (n, rng.choice(EDGE_CASE_TITLES), *counts)
            for n, counts in enumerate(
                [
                    (1, 7),
                    (3, 5),
                    (19, 0),
                    (0, 4),
                    (0, 0),
                    (None, 1),
                    (2, -1),
                    (1, 199),
                    (2**62, 2**62),
                ]
            )
        ],
        "viewer_survey": [
            (
                n,
                sample_skewed(None, range(90)),
                sample_skewed(0, [None, -5, 40_000, 10**9]),
                sample_skewed("School", [None, "", "school "]),
                "Single",
                sample_skewed("Yes", ["No", None]),
            )
            for n in range(60)
        ],
        "documents": list(
            enumerate(
                [
                    *texts,
                    texts[0],
                    texts[0] + " " + texts[0],
                    None,
                    "",
                    "?!",
                    "unrelated words",
                ],
                7,
            )
        ),
        "movie_csv_lines": build_csv_lines("movieId,title,genres", _MOVIE_LINES),
        "rating_csv_lines": build_csv_lines(
            "userId,movieId,rating,timestamp", _RATING_LINES
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def create_single_movie_tables() -> dict[str, list[tuple]]:
    """Return minimal input tables with one movie per catalog. The festival movie has no terms."""
    return {
        "movies": [(1, EXAMPLE_TITLE, "Drama", 1)],
        "festival_movies": [(2, "Wordless", "?", 1, None)],
        "ratings": [(1, 1, 4.5, 10)],
        "title_requests": [(1, 1, EXAMPLE_TITLE, START)],
        "documents": [(1, None)],
    }
