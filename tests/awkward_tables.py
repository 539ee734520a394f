"""A small synthetic dataset covering the edge cases of each column type."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from prefspark import schema

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

USER_IDS = [LONG_MIN, -7, 0, *range(1, 45), LONG_MAX]
MOVIE_IDS = [LONG_MIN, -3, 0, *range(1, 70), 2**53 + 1, LONG_MAX]

# Deliberately malformed lines, by input file.
EDGE_CASE_LINES = {
    "rating_lines": [
        b"",
        b"\r",
        b"\r\r",
        b" ",
        b"\t\t\t",
        b"\t\t\t\t",
        b"7",
        b"007\t+5\t 3 \t-0",
        b"NA\tnull\t#N/A N/A\t<NA>",
        b"1\t2\t3.0\t4",
        b"1\t2\t2147483648\t4",
        b"9223372036854775808\t2\t3\t4",
        b"-9223372036854775808\t2\t3\t4\r",
        b'"1"\t"2"\t""\t"NA"',
        b'"1\t2\t3\t4',
        b"1 2 3 4",
        b"1\t2\t3\t4\r\r",
        b"1\t2\t3\t4\x85",
        b"1\r2\t3\t4\t5",
        b"\xa07\t1\t1\t1",
        b"\x0b7\x0c1",
        b"\x1c7\t1",
        b"\x00\t1\t1\t1",
        b"1\t2\t NA\t4",
        b"1\t+\t-\t4",
        b"\xb2\t1\t1\t1",
        b"0" * 3000 + b"1\t1\t1\t1",
        b"user_id\titem_id\trating\trated_ts",
    ],
    "movie_lines": [
        b'3|"A | B ""C"""|NA||x|0|1',
        b'4|"Open|x|y',
        b'5|"Shut"early|x',
        b'6|In"side|"|',
        b'7|""""|""|"|"',
        b"8|back\\slash\\|\xe9\xff\x85| |",
        b"|No id",
        b"9" + b"|" * 23,
        b"9" + b"|" * 24,
        b"10|t|d|v|u|yes",
        b'11|"' + b'""|' * 4000 + b'"',
        b'12|"a"b"',
        b'13| "a|b"',
        b"900|New|||||2|-1",
        b"900|Newer||||0|1",
    ],
    "user_lines": [
        b"1|30|M|none|00123",
        b"1|31|M |None|00123\r",
        b"2||||",
        b"3",
        b'4|"40"|"F"|"a|b"|"NA"',
        b"5|forty|F|x|1",
        b"6|1|2|3|4|5",
        b"|20|M|x|1",
        b"901|-1|f|caf\xe9|K1A 0B1",
        b'902|"',
        b"903|2147483647|M|x|1",
    ],
}


def write(output_dir: Path, max_rows: int | None = None, seed: int = 1) -> str:
    """Write the eight tables as Parquet files, with their rows in random order."""
    rng = random.Random(seed)
    for name, (arrow_schema, rows) in _generate_tables(rng).items():
        rng.shuffle(rows)
        records = [dict(zip(arrow_schema.names, row)) for row in rows[:max_rows]]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, tuple[pa.Schema, list[tuple]]]:
    users = [_random_user(rng, key) for key in USER_IDS]
    movies = [_random_movie(rng, key) for key in MOVIE_IDS]
    history = (
        [_random_rating(rng) for _ in range(4000)]
        + [(1, 1, 5, 1_700_000_000)] * 700
        + [(None,) * 4] * 30
    )
    history += [
        (777, 1, None, 5),
        (2, 888, None, 5),
        (778, 999, 4, 5),
        (779, 889, INT_MAX, 6),
        (779, 889, INT_MAX, 7),
    ]
    events = [
        (key, *_random_rating(rng), _random_arrival_time(rng))
        for key in _places(rng, 700)
    ]
    line_schema = pa.schema({"line_no": pa.int64(), "raw_line": pa.binary()})
    raw_lines = {
        "rating_lines": [_encode_line(_random_rating(rng), "\t") for _ in range(600)],
        "movie_lines": [
            _encode_line(row, "|")
            for row in movies[::2] + [_random_movie(rng, key) for key in MOVIE_IDS[::3]]
        ],
        "user_lines": [
            _encode_line(row, "|")
            for row in users[::2] + [_random_user(rng, key) for key in USER_IDS[::3]]
        ],
    }
    tables = {
        "users": (to_arrow_schema(schema.USERS), users),
        "movies": (to_arrow_schema(schema.MOVIES), movies),
        "ratings": (
            to_arrow_schema(schema.RATINGS).insert(0, pa.field("line_no", pa.int64())),
            [
                (line_no, *row)
                for line_no, row in zip(
                    _places(rng, len(history)), rng.sample(history, len(history))
                )
            ],
        ),
        "rating_feed": (
            to_arrow_schema(schema.RATING_FEED),
            events + rng.choices(events, k=60) + events[:1] * 350,
        ),
        "candidate_pairs": (
            pa.schema({"user_id": pa.int64(), "item_id": pa.int64()}),
            [_random_rating(rng)[:2] for _ in range(2500)]
            + [(777, 1), (2, 888), (5555, 5555)],
        ),
    }
    for name, lines in raw_lines.items():
        all_lines = lines + EDGE_CASE_LINES[name]
        file_lines = [b"\xef\xbb\xbf1", *rng.sample(all_lines, len(all_lines))]
        tables[name] = (
            line_schema,
            list(zip(_places(rng, len(file_lines)), file_lines)),
        )
    return tables


def _places(rng: random.Random, count: int) -> list[int]:
    """Return sorted unique IDs with both int64 bounds, a contiguous range from 2^62, and large gaps."""
    ids = {LONG_MIN, LONG_MAX, *range(2**62, 2**62 + count // 2)}
    while len(ids) < count:
        ids.add(rng.randint(-(10 ** rng.randint(1, 18)), 10 ** rng.randint(1, 18)))
    return sorted(ids)


def _maybe_edge_case(rng: random.Random, value, *edge_cases, share: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < share else value


def _random_rating(rng: random.Random) -> tuple:
    user_id = _maybe_edge_case(
        rng, rng.choice([1, *rng.choices(USER_IDS, k=2)]), None, 5000, 5001
    )
    movie_id = _maybe_edge_case(
        rng, rng.choice([1, *rng.choices(MOVIE_IDS, k=3)]), None, 6000, 6001
    )
    stars = min(
        max(
            round(
                2.2
                + (user_id or 0) % 3 / 2
                + (movie_id or 0) % 4 / 2
                + rng.gauss(0, 0.7)
            ),
            1,
        ),
        5,
    )
    rating = _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, stars, None, None, -1, 0, 6, 55),
        INT_MIN,
        INT_MAX,
        share=0.001,
    )
    ts = rng.choice(
        [
            1_700_000_000,
            1_700_000_000 + rng.randrange(50),
            1_712_000_000 + rng.randrange(2_000_000),
        ]
    )
    return (
        user_id,
        movie_id,
        rating,
        _maybe_edge_case(
            rng, ts, None, 0, -1, -86_401, 1000 * ts, LONG_MIN, LONG_MIN + 1, LONG_MAX
        ),
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    arrival_time = datetime(2024, 4, 1) + timedelta(seconds=rng.uniform(0, 2_000_000))
    edge_cases = [
        datetime(1969, 12, 31, 23, 59, 59, 500),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 9),
    ]
    return _maybe_edge_case(rng, arrival_time, *edge_cases)


def _random_user(rng: random.Random, user_id: int) -> tuple:
    return (
        user_id,
        _maybe_edge_case(
            rng, rng.randint(8, 80), None, -1, 0, INT_MIN, INT_MAX, share=0.2
        ),
        _maybe_edge_case(rng, rng.choice("MF"), None, "", "m", "M ", "X", share=0.2),
        _maybe_edge_case(
            rng,
            rng.choice(["none", "clerk", "drama"]),
            None,
            "",
            " ",
            "CLERK",
            share=0.2,
        ),
        _maybe_edge_case(rng, f"{rng.randrange(3000):05}", None, ""),
    )


def _random_movie(rng: random.Random, movie_id: int) -> tuple:
    flags = [
        _maybe_edge_case(
            rng, int(rng.random() < 0.5 / (1 + i)), None, 2, -1, share=0.02
        )
        for i in range(18)
    ]
    title = _maybe_edge_case(rng, f"Film é {movie_id % 50}", None, "", share=0.1)
    return (
        movie_id,
        title,
        "31-Feb-1999",
        None,
        "x",
        *_maybe_edge_case(rng, [*flags, 0], [None] * 19, [0] * 19, share=0.2),
    )


def _encode_line(row: tuple, separator: str) -> bytes:
    return separator.join("" if value is None else str(value) for value in row).encode(
        "latin-1"
    )
