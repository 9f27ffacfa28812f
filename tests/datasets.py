"""Two small synthetic test datasets: one with edge cases, one with learnable user preferences."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

N_TASTE_GROUPS = 4
LARGE_ID = 2**40 + 7
FEED_START = 1_710_028_800

# Synthetic CSV lines, deliberately corrupted for the tests.
MALFORMED_LINES = [
    "",
    "    ",
    "userId,movieId,rating,timestamp",
    ",,,",
    ",",
    "1",
    "1,2,3.5",
    "1,2,3.5,4,",
    "1,2,3.5,4,extra,fields",
    ' +1 , 002 ," .5", -4 ',
    '"1","2","4.","5"',
    '""1"","2,"3",4"',
    '"1,2",3,4',
    '",2,3,4',
    "1;2;3.5;4",
    "1,2,3,5,4",
    "1,12.0,NaN,2019-03-07",
    "1,2,1e3,4",
    "1,2,4f,0x10",
    "1,2,.,4",
    "1,2,1.2.3,4",
    "1,2,４.５,４",
    "1,\t2,3.5\t,4",
    "#1,2,3,4",
    "1\\,2,3,4",
    "9223372036854775807,-9223372036854775808,-0.5,9223372036854775808",
    "1,2,3.0,4," + "word " * 2000,
]


def reference_uniform_hash(salt: str, key: int, seed: int = 1004) -> float:
    """Compute the library's deterministic hash to [0, 1) with an independent implementation."""
    return int(hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def _edge_case_ratings(
    rng: random.Random, users: list, items: list, n_rows: int
) -> list[tuple]:
    """Generate ratings with nulls, invalid values, a hot user and item, and a heavily duplicated row."""

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.02 else value

    def sample_skewed_id(ids: list, hot_fraction: float, pool_limit: int) -> int:
        return (
            ids[0]
            if rng.random() < hot_fraction
            else rng.choice(ids[: rng.randrange(1, pool_limit)])
        )

    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 5 + [
        -1.0,
        0.0,
        3.25,
        10.0,
    ]
    rows = [
        (
            maybe_null(sample_skewed_id(users, 1 / 3, 99)),
            maybe_null(sample_skewed_id(items, 0.2, 170)),
            maybe_null(rng.choice(rating_values)),
            maybe_null(rng.randrange(-2, 40)),
        )
        for _ in range(n_rows)
    ]
    return (
        rows
        + rng.sample(rows, n_rows // 20)
        + [(users[1], items[1], 4.0, 7)] * (n_rows // 4)
    )


def _edge_case_factors(rng: random.Random, ids: list) -> list[tuple]:
    """Generate factors with a constant dimension, many exact duplicates and one zero vector."""
    pool = [
        ([rng.gauss(0, 0.6) for _ in range(19)] + [0.0], rng.gauss(0, 1))
        for _ in range(len(ids))
    ]
    pool[-1] = ([0.0] * 20, 0.0)
    return [
        (key, *pool[0 if index % 3 == 1 else index]) for index, key in enumerate(ids)
    ]


def _edge_case_feed(rng: random.Random, users: list, items: list) -> list[tuple]:
    """Generate out-of-order events spanning a DST transition, with clock skew and duplicates."""
    events = []
    for event_id, (user, item, rating, ts) in enumerate(
        _edge_case_ratings(rng, users, items, 2400)
    ):
        logged_offset = timedelta(
            seconds=97 * event_id, microseconds=rng.choice([0, 999_999])
        )
        lag = rng.choice([0, 3599, 3600, 3601, -86400, 10 * 86400])
        if ts is not None and ts % 2 == 0:
            ts = FEED_START + 97 * event_id - lag
        events.append(
            (event_id, user, item, rating, ts, datetime(2024, 3, 10) + logged_offset)
        )
    events += rng.sample(events, 300)
    rng.shuffle(events)
    return events


def _edge_case_runs(rng: random.Random) -> list[tuple]:
    """Generate grid search runs with irregular axes, null and ragged matrices, ties and duplicates."""

    def make_matrix() -> list | None:
        def make_row() -> list | None:
            cells = [
                rng.choice([None, 0.125, 0.25, rng.random()])
                for _ in range(rng.randrange(6))
            ]
            return rng.choice([cells, cells, cells, None])

        return (
            None
            if rng.random() < 0.15
            else [make_row() for _ in range(rng.randrange(6))]
        )

    runs = [
        (
            run_id,
            rng.choice(["als", "als", "warp", "ALS", ""]),
            rng.choice(["small", "small ", "große"]),
            rng.choice([None, datetime(2023, 1, 1), datetime(2023, 6, 1)]),
            rng.sample([5, 10, 20, 50, 7], rng.randrange(5)),
            rng.sample([0.0, 1e-6, 1e-3, 0.1], rng.randrange(5)),
            *(make_matrix() for _ in range(4)),
        )
        for run_id in range(80)
    ]
    return runs + rng.sample(runs, 15)


def write_edge_case_dataset(folder: Path) -> str:
    """Write all tables, covering the edge cases that their schemas allow."""
    rng = random.Random(7)
    sampled = [
        user
        for user in range(-50, 900)
        if reference_uniform_hash("sample", user) < 0.05
    ]
    users = sorted(sampled, key=lambda user: -reference_uniform_hash("split", user))[:3]
    users += (
        [LARGE_ID, 0]
        + [user for user in sampled if user not in users]
        + [*range(1000, 1040)]
    )
    items = [5, LARGE_ID, -3, 0, *range(10, 500, 3)]

    def drop_null_user_or_rating(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if row[0] is not None and row[2] is not None]

    # The first user has rated nearly the whole catalog, and the second has rated all of it.
    train = drop_null_user_or_rating(
        _edge_case_ratings(rng, users[:40], items[:150], 2500)
    )
    train += [(users[0], item, 3.0, 1) for item in items[:140]]
    train += [(users[1], item, 2.5, 1) for item in items[:155]]
    heldout = [
        (*row, rng.choice(["validation", "test"]) if row[0] in users[:3] else split)
        for split, split_users in (("validation", users[:25]), ("test", users[25:50]))
        for row in drop_null_user_or_rating(
            _edge_case_ratings(rng, split_users, items[::-1], 700)
        )
    ]
    served = [
        (user, pos, rng.choice(items + [999]), rng.choice([None, 0.5]))
        for user in users[:45] + [5000]
        for pos in rng.sample(range(1, 140), rng.choice([3, 100, 130]))
    ] + [(users[46], 101, items[-1], 1.0)]
    valid_lines = [
        f"{rng.randrange(9)},{rng.choice(items)},3.5,{ts}" for ts in range(60)
    ]
    lines_by_file = {
        "a.csv": [
            "userId,movieId,rating,timestamp",
            *valid_lines,
            *MALFORMED_LINES,
            *valid_lines[:5],
        ],
        "A.csv": ["1,2,3,4", *MALFORMED_LINES],
        "only a header/é.csv": ["userId,movieId,rating,timestamp"],
    }
    genres = [
        None,
        "",
        "|",
        "Saga",
        " saga |SAGA|",
        "Vérité|Farce",
        "Farce||Caper",
        "Ärger|Zoo",
    ]
    tags = [None, "", "  ", "Slow", " slow", "épique", "long " * 300]
    return write_tables(
        folder,
        ratings=_edge_case_ratings(rng, users, items, 9000)
        + [(77_777, None, None, None)],
        train_ratings=train,
        heldout_ratings=heldout,
        rating_feed=_edge_case_feed(
            rng, users[::-1][:20] + [6000] + users, items + [7000]
        ),
        rating_lines=[
            (file_name, line_no, line)
            for file_name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        user_factors=_edge_case_factors(rng, users[:44] + [8000]),
        item_factors=_edge_case_factors(rng, items[:20] + items[25:155]),
        served_lists=served,
        movies=[
            (item, None, rng.choice(genres)) for item in items[:3] + items[8:] + [9000]
        ],
        movie_tags=[
            (None, rng.choice(items + [None]), rng.choice(tags), 0) for _ in range(400)
        ],
        grid_runs=_edge_case_runs(rng),
    )


def write_planted_dataset(folder: Path) -> str:
    """Write a dataset with users and items assigned to four taste groups by id modulo 4.

    Users mostly rate items in their own group, and rate those items highly.
    """
    rng = random.Random(11)
    users = [*range(199), LARGE_ID]
    items = [*range(239), LARGE_ID]
    ratings = [
        (user, item, rng.choice([4.0, 4.5, 5.0] if same_group else [0.5, 1.0, 2.0]), 1)
        for user in users
        for item in items
        for same_group in [user % N_TASTE_GROUPS == item % N_TASTE_GROUPS]
        if rng.random() < (0.8 if same_group else 0.1)
    ]
    heldout_mask = [user % 3 > 0 and rng.random() < 0.3 for user, *_ in ratings]
    train = [row for row, is_heldout in zip(ratings, heldout_mask) if not is_heldout]
    heldout = [row for row, is_heldout in zip(ratings, heldout_mask) if is_heldout]
    heldout += [(1, None, 5.0, 1), (1, 999, 5.0, 1), (999, 1, 5.0, 1)]
    centroids = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(N_TASTE_GROUPS)]

    def make_factors(ids: list) -> list[tuple]:
        return [
            (key, [rng.gauss(mu, 0.4) for mu in centroids[key % N_TASTE_GROUPS]], 0.0)
            for key in ids
        ]

    return write_tables(
        folder,
        ratings=ratings,
        train_ratings=train
        + train[:300]
        + [(3, None, 4.0, None), (123_456, None, 4.0, 1)],
        heldout_ratings=[
            (*row, "validation" if row[0] % 3 == 1 else "test") for row in heldout
        ],
        user_factors=make_factors(users),
        item_factors=make_factors(items),
        movies=[(item, None, f"Genre {item % 2}") for item in items]
        + [(500, None, None)],
        movie_tags=[(1, item, f" Tag {item % N_TASTE_GROUPS}", 1) for item in items],
    )
