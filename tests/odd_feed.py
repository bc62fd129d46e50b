"""A small test feed of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

from matinee.schema import FILM_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS

TITLES = [
    *(
        None,
        "",
        " ",
        "  ",
        "a",
        "aa",
        "aab",
        "ab",
        "b",
        "Night",
        "NIGHT",
        " night ",
        "Nights",
        "Might",
        "Nigt",
    ),
    *("Café", "Café", "CAFÉ", "Ночь", "НОЧЬ", "Ноч", "Moon 🌙", "Moon 🌕", "Moon ～"),
    *(
        "The  Long Way",
        "The Long Way",
        "The Long Way",
        'Say "When"',
        "One, Two",
        "Back\\slash",
        "#1",
    ),
]
GENRES = [
    None,
    "",
    " ",
    "drama",
    "Drama ",
    "Comedy",
    "Drama, Comedy",
    "Acción",
    "Acción",
    *["Drama"] * 9,
]
DIRECTORS = [
    None,
    "",
    " ",
    "Ana",
    "ANA",
    "Bo Li",
    "Bo Li",
    "Bo  Li",
    "Cy, Jr.",
    "Юн",
    *["Uncredited"] * 5,
]
YEARS = [
    *(
        None,
        "",
        "unknown",
        "NaN",
        "1999-2000",
        "1999.7",
        " 2000 ",
        "2e3",
        "-1",
        "-15",
        "0",
        "99",
        "9999",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        *map(str, [*range(1996, 2004), *range(2012, 2024)] * 2),
    ),
]
DATES = [
    *(
        None,
        "",
        "TBA",
        "2001",
        "2001-3",
        "2001-3-5",
        " 1999-12-17 ",
        "2000-02-29",
        "2001-02-29",
        "2001-13-01",
    ),
    *(
        "2001-06-30T23:30:00-05:00",
        "2001-09-01 noon",
        "2001-09 x",
        "20010315",
        "12001-01-01",
        "2001/03/15",
    ),
    *(
        "15-03-2001",
        " 31-12-1999 ",
        "31-02-2001",
        "5-3-2001",
        "03/15/2001",
        "15/03/2001",
        "2013-07-04",
        "2014-11-11",
    ),
]
MONEY = [
    *(
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "-",
        "$1,000",
        "1.5M",
        "0",
        "-0",
        "-40",
        "+50",
        " 200 ",
        "1.50E+03",
        ".5",
        "29",
    ),
    *map(
        str,
        [
            8,
            15,
            16,
            25,
            30,
            32,
            64,
            100,
            100,
            100,
            200,
            256,
            400,
            1000,
            4096,
            3_000_000_000,
        ]
        * 2,
    ),
]
SCORES = [
    None,
    "",
    "N/A",
    "NaN",
    "7,5",
    "7.5/10",
    "85%",
    "-1",
    "0",
    "10",
    "75",
    "101",
    *["2.5", "6", "7.5", "9"] * 4,
]
SYNOPSES = [
    *[None] * 12,
    "",
    " ",
    'He said, "go"',
    "two\nlines",
    "old\r\nline end",
    "ends in \\",
    "word, " * 5000,
]

_VALUE_POOLS = {
    "title": TITLES,
    "genre": GENRES,
    "director": DIRECTORS,
    "release_year": YEARS,
    "release_date": DATES,
    **dict.fromkeys(MONEY_COLUMNS, MONEY),
    **dict.fromkeys(["imdb_rating", "rotten_tomatoes_score", "rating"], SCORES),
    "synopsis": SYNOPSES,
    "year": YEARS,
    "votes": [None, "", "N/A", "12,345", "7"],
    "other": ["1", "2", None],
}
_START = datetime(2025, 1, 1)

# Each entry is (source, CSV dialect, header, value pool name for each column).
_FILE_SPECS = [
    ("movies", "backslash", ",".join(FILM_COLUMNS), FILM_COLUMNS),
    ("movies", "doubled", ",".join(reversed(FILM_COLUMNS)).upper(), FILM_COLUMNS[::-1]),
    (
        "movies",
        "backslash",
        ' Title ,"Genre",Row Id,"Notes, misc."',
        ["title", "genre", "other", "other"],
    ),
    (
        "movies",
        "doubled",
        "Title,Genre,ReleaseYear,US Box Office",
        ["title", "genre", "year", "us_box_office"],
    ),
    ("movies", "backslash", "Title,Genre,title ", ["title", "genre", "title"]),
    ("movies", "backslash", "Title,Release Year", ["title", "year"]),
    ("movies", "backslash", None, ["title", "genre"]),
    ("movies", "doubled", "Title,Genre", []),
    ("movies", "backslash", None, []),
    ("ratings", "backslash", "Title,Rating,Year,Votes", RATING_COLUMNS),
    ("ratings", "doubled", "votes,title,notes", ["votes", "title", "synopsis"]),
    ("ratings", "backslash", "Rating,Year", ["rating", "year"]),
    ("ratings", "tabs", "Title,Rating", ["title", "rating"]),
    (
        "movies",
        "tabs",
        "Title,Genre,Global Box Office",
        ["title", "genre", "global_box_office"],
    ),
    ("posters", "backslash", "Title,Width", ["title", "other"]),
]


def tables():
    """Generate the five feed tables as lists of dicts. The output is deterministic."""
    rng = random.Random(7)
    movies = [_generate_row(rng, FILM_COLUMNS) for _ in range(900)]
    movies += [
        {**_generate_row(rng, FILM_COLUMNS), "title": "Night", "release_year": "2000"}
        for _ in range(150)
    ]
    movies += rng.choices(movies, k=80) + [
        dict.fromkeys(FILM_COLUMNS),
        dict.fromkeys(FILM_COLUMNS, ""),
    ]
    ratings = [_generate_row(rng, RATING_COLUMNS) for _ in range(500)]
    files, lines = _generate_deliveries(rng)
    return {
        "movies": movies,
        "ratings": ratings + rng.choices(ratings, k=50),
        "movie_updates": _generate_updates(rng, movies),
        "landing_files": files,
        "landing_lines": lines,
    }


def _generate_row(rng, columns):
    return {name: rng.choice(_VALUE_POOLS[name]) for name in columns}


def _generate_updates(rng, movies):
    records = [_generate_row(rng, FILM_COLUMNS) for _ in range(100)]
    records += [
        {**film, **_generate_row(rng, [rng.choice(FILM_COLUMNS)])}
        for film in rng.choices(movies, k=150)
    ]
    records += rng.choices(records, k=150)
    export_times = [
        None,
        _START + timedelta(microseconds=1),
        *(_START + timedelta(hours=12 * n) for n in range(6)),
    ]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.5, 0, 60, 86_400, 86_400.000001, 900_000.7)
    ]
    updates = []
    for update_id, record in zip(rng.sample(range(-50, 5000), len(records)), records):
        exported_at = rng.choice(export_times)
        arrived_at = (exported_at or _START) + rng.choice(delays)
        updates.append(
            {
                "update_id": update_id,
                "exported_at": exported_at,
                "arrived_at": arrived_at,
                **record,
            }
        )
    return updates


def _generate_deliveries(rng):
    files, lines = [], [{"file_id": 99, "line_text": "a line of an unlisted file"}]
    for file_id, (source, dialect, header, columns) in enumerate(_FILE_SPECS):
        name = f"{source} [{file_id}] 100%.csv"
        metadata = {
            "source_name": source,
            "file_name": name,
            "dialect": dialect,
            "header_line": header,
        }
        files.append({"file_id": file_id, "arrived_at": _START, **metadata})
        if columns:
            lines += [
                {"file_id": file_id, "line_text": text}
                for text in _generate_csv_lines(rng, dialect, header, columns)
            ]
    lines = [{**line, "line_id": 2**60 + 3 * index} for index, line in enumerate(lines)]
    rng.shuffle(lines)
    return files, lines


def _generate_csv_lines(rng, dialect, header, columns):
    records = [
        ",".join(
            _format_csv_field(rng.choice(_VALUE_POOLS[name]), dialect)
            for name in columns
        )
        for _ in range(60)
    ]
    records += rng.choices(records, k=10)
    records += [
        "",
        "   ",
        ",",
        "Short,Drama",
        "Short,Drama,",
        records[0] + ",surplus",
        header or "",
    ]
    records.append(
        '"Cut, short' if dialect == "backslash" else '"Far\n\n  \n""apart""",Drama'
    )
    rng.shuffle(records)
    return "\n".join([*records, 'Last,"never closed', "the end"]).split("\n")


def _format_csv_field(value, dialect):
    if value is None:
        return ""
    value = value.replace("\r", "")
    if dialect == "backslash":
        value = value.replace("\n", " ").replace("\\", "/")
    if value and not set(value) & set(',"\n'):
        return value
    return '"' + value.replace('"', '\\"' if dialect == "backslash" else '""') + '"'
