"""A small, fully synthetic test dataset covering edge cases."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "follow_edges": {"follower_id": ID, "user_id": ID},
    "edge_lines": {"line_no": ID, "line_text": TEXT},
    "follow_events": {
        "event_id": ID,
        "follower_id": ID,
        "user_id": ID,
        "event_kind": TEXT,
        "event_time": TIME,
        "logged_at": TIME,
    },
    "account_labels": {"user_id": ID, "is_spam": pa.bool_()},
    "watch_list": {"user_id": ID, "topic": TEXT},
    "page_links": {"from_page": ID, "to_page": ID},
    "start_ranks": {"page_id": ID, "start_rank": pa.float64()},
    "text_lines": {"line_no": ID, "line_text": TEXT},
}

HUB_ID = 7
IDS = [*range(-2, 28), 19_999, 20_000, 50_000, 200_000, 2**32 + 1, 2**63 - 1, -(2**63)]
# Daylight saving time starts in North America during the following night.
START_TIME = datetime(2024, 3, 9, 12, tzinfo=UTC)

# Deliberately malformed edge lines.
EDGE_CASE_LINES = [
    *[
        "",
        " ",
        ",",
        ",,,",
        "7",
        "1,",
        ",2",
        "1,,2",
        "1,2,3",
        "1,2,3,4",
        "1,2,,",
        "1;2",
        "1\t2",
        "3,4\t5",
    ],
    *[
        " 1,2",
        "1, 2",
        "1,2 ",
        '"1","2"',
        '2,"3"',
        '1,a"b',
        "1,a\\",
        "1,(x)",
        "1,#2",
        "+1,+2",
        "01,002",
        "-0,3",
    ],
    *[
        "1,2.0",
        "1,2e1",
        "1,NULL",
        "1,null",
        "1,9223372036854775808",
        "1,٢",
        "@müller,2",
        "1,2 ",
    ],
    *[
        '"1" ,2',
        '3,"4',
        '"5,6"',
        '7,"8" ',
        ' "9",1',
        '1,2,"x',
        '""1,2',
        "follower_id,user_id",
    ],
    *["5,6" + ",1" * 30_000, '"5",6' + ",1" * 3000],
]
# Posts with deliberately irregular whitespace, casing, punctuation and Unicode.
POSTS = [
    *[
        "",
        " ",
        "   ",
        "ka",
        "ka ",
        " ka",
        "mo  ka",
        "Ka",
        "ka\t",
        "mo ka",
        "ka,",
        "(ka)",
        '"ka"',
        "ka,7)",
    ],
    *["café", "café", "мир \U0001f600", "mo\u0085", "ka mo " * 2000 + "end"],
]


def rows() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    edges = _edges(rng, 150)
    lines = [
        f"{src},{dst}" for src, dst in edges[::2] + _edges(rng, 60)
    ] + EDGE_CASE_LINES * 2
    rng.shuffle(lines)
    return {
        "follow_edges": [*edges, (None, 1), (1, None), (None, None), (900, None)],
        "edge_lines": [(3 * i, line) for i, line in enumerate(lines)],
        "follow_events": _generate_events(rng, edges),
        "account_labels": [
            (rng.choice(IDS), rng.choice([True, False, None])) for _ in range(40)
        ],
        "watch_list": [
            (HUB_ID, "news"),
            (HUB_ID, "news"),
            (0, "news"),
            (0, "News"),
            (None, "news"),
            (999, "absent"),
        ],
        "page_links": _links(rng),
        "start_ranks": _generate_ranks(rng),
        "text_lines": list(enumerate(POSTS * 2)),
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _edges(rng: random.Random, count: int) -> list[tuple[int, int]]:
    random_edges = [(rng.choice(IDS), rng.choice(IDS)) for _ in range(count)]
    hub_edges = [(node_id, HUB_ID) for node_id in IDS] + [
        (HUB_ID, node_id) for node_id in IDS[::2]
    ]
    duplicate_edges = [(1, 2)] * 30 + [
        (2, 3),
        (3, 1),
        (4, 4),
        (4, 4),
        (4, 5),
        (5, 4),
        (5, 4),
    ]
    peripheral_edges = [(100, 100), (101, 102), (3, 103)]
    return random_edges + hub_edges + duplicate_edges + peripheral_edges


def _generate_events(rng: random.Random, edges: list[tuple[int, int]]) -> list[tuple]:
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    actions = []
    for _ in range(200):
        src, dst = (
            rng.choice(edges)
            if rng.random() < 0.5
            else (rng.choice(IDS), rng.choice(IDS[:12]))
        )
        kind = rng.choice(
            ["follow"] * 6 + ["unfollow"] * 3 + ["FOLLOW", "unfollow ", "mute", None]
        )
        delay = rng.choice([second, second, -second, day, day + second, 3 * day])
        actions.append(
            (src, dst, kind, START_TIME + rng.randrange(72) * timedelta(hours=1), delay)
        )
    # A burst with gaps of exactly ten minutes, split into two sessions until a late event merges them.
    actions += [
        (
            60,
            300 + i,
            "follow",
            START_TIME + 600 * i * second,
            4 * day if i == 11 else second,
        )
        for i in range(23)
    ]
    actions += [
        (61, 300 + i, "follow", START_TIME + 601 * i * second, second)
        for i in range(12)
    ]
    actions += [
        (400 + i % 12, 62, "follow", START_TIME + 1800 * i * second, second)
        for i in range(16)
    ]
    actions += [
        (70, 71, "follow", START_TIME, 2 * day),
        (70, 71, "unfollow", START_TIME, second),
    ]
    actions += [
        (71, 70, "follow", START_TIME + offset, second)
        for offset in (0 * day, 1.5 * second, day, day + second)
    ]
    actions += [
        (101, 102, "unfollow", START_TIME, second),
        (None, 1, "follow", START_TIME, second),
    ]
    actions += [(72, 73, "follow", datetime(1969, 12, 31, 23, tzinfo=UTC), second)]
    event_ids = rng.sample(range(10_000), len(actions))
    events = [
        (event_id, src, dst, kind, ts, ts + delay)
        for event_id, (src, dst, kind, ts, delay) in zip(event_ids, actions)
    ]
    return [*events, *events[::7], (10_001, 1, 2, "follow", None, START_TIME)]


def _links(rng: random.Random) -> list[tuple]:
    site_links = [(rng.randrange(1, 15), rng.randrange(0, 18)) for _ in range(50)] + [
        (1, page) for page in range(30)
    ]
    chain_links = [(page, page + 1) for page in range(40, 45)] + [
        (45, 0),
        (50, 51),
        (51, 50),
        (52, 52),
        (-3, 40),
    ]
    return [*site_links, *chain_links, (0, 5), (0, 99), (None, 1), (98, None)]


def _generate_ranks(rng: random.Random) -> list[tuple]:
    valid_ranks = [(page, rng.random() / 50) for page in range(8, 50)]
    invalid_ranks = [
        (1, None),
        (2, -1.0),
        (3, math.nan),
        (4, math.inf),
        (4, 0.25),
        (None, 0.5),
        (0, 0.0),
        (0, 0.5),
    ]
    return [
        *valid_ranks,
        *invalid_ranks,
        (5, 1e-6),
        (5, 1e-6),
        (6, 0.1),
        (6, 0.2),
        (7, 0.0),
        (7, -0.0),
    ]
