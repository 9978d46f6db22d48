"""Generate small input tables by sampling from pools of edge-case values.

All data is synthetic, including the account ids and the deliberately malformed payloads and CSV
records. The pools are small, so ties, duplicates and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timezone

from tests.builders import day, make_event
from webmart.schema import EVENT_NAMES, FILE_COLUMNS

# U+FF5E sorts before U+1F33F by code point, but after it in UTF-16. Visitor "a-" with session id
# 1 and visitor "a" with session id -1 produce the same session key.
VISITORS = ["terminal"] * 8 + [
    None,
    "",
    " ann",
    "ann",
    "Ann",
    "a",
    "a-",
    "～",
    "🌿",
    *"bcdefgh",
]
NAMES = [
    *EVENT_NAMES * 3,
    *["page_view"] * 14,
    None,
    "",
    "Purchase",
    "page_view ",
    "búsqueda",
]
TRAFFIC = [
    (None, None, None),
    ("", "", ""),
    (" ", None, ""),
    ("(direct)", "email", None),
    ("finder", "cpc", "spring sale"),
    ("finder", "CPC", "spring sale"),
    ("finder", "organic", None),
    ("～", "ppc", "été"),
    ("🌿", "social", "été"),
    ("a-b", "paid", "d"),
    ("a", "b-paid", "d"),
]
PAGES = [
    *["https://shop.example/"] * 3,
    *(
        f"https://shop.example/goods/{name}"
        for name in ("1", "2", "3", "～", "🌿", "a b", "Z")
    ),
    "http://help.example",
    "https://shop.example//",
    "/relative",
    "",
]
SUFFIXES = [
    *[""] * 6,
    "?utm_source=finder&utm_medium=cpc&utm_campaign=spring+sale",
    "?utm_campaign=%C3%A9t%C3%A9&utm_campaign=second#top",
    "?utm_source&utm_source=late&xutm_medium=no&utm_medium=a=b",
    "?utm_source=&next=/?utm_medium=inner",
    "#part?utm_source=hidden",
]
VALUES = [
    12.5,
    12.5,
    80,
    -3.25,
    0,
    "19.75",
    " 4.5 ",
    "1e2",
    "12d",
    "0x10",
    "3,50",
    "",
    True,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    '[{"page_location": "/in-array"}]',
    '{"page_location": "/cut", "value": 1',
    '{"page_location": "/junk"} junk',
    '{"page_location": "/one"}{"page_location": "/two"}',
    '{"page_location": "/one"},{"page_location": "/two"}',
    '{"page_location": "/line\nbreak"}',
    "{'page_location': '/single'}",
]
PLACES = [
    "Norland",
    "Norland",
    None,
    "",
    " pad ",
    'São "X", Isles',
    "a\r\nb",
    "\\N",
    "end\\",
]
# Event gaps and start days cover both sides of the 1-minute, 30-minute, 1-day and 30-day limits.
EVENT_GAPS_SECONDS = [
    0,
    0,
    1e-6,
    1,
    7,
    59.999999,
    60,
    899,
    1800,
    1800.000001,
    86_400,
    86_400.000001,
]
START_DAYS = [0, 0, 1, 6, 7, 21, 30, 30, 31, 37, 45, 60, 61, -25_000]


def _generate_payload(rng: random.Random, user: str | None) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = {
        "page_location": rng.choice(PAGES) + rng.choice(SUFFIXES),
        "page_title": rng.choice(["Shop", "～", "🌿", 'a "b" \\ c', "", 404, None]),
        "value": rng.choice(VALUES),
        "currency": rng.choice(["USD", "usd ", " EUR", "", " ", None]),
        "lines": rng.choice([[{"value": 1}], {"value": 2}, False, "1"]),
        'odd "key" \\ é': 1,
        "Value": 999,
        "account_id": rng.choice([user] * 20 + ["", None] * 20 + ["b", 7]),
    }
    sampled_keys = rng.sample(sorted(fields), k=rng.choice([5, 7, 8, 8]))
    return json.dumps(
        {key: fields[key] for key in sampled_keys}, ensure_ascii=rng.random() < 0.5
    )


def _generate_session(rng: random.Random) -> list[dict]:
    user = rng.choice(VISITORS)
    traffic = rng.choice(TRAFFIC)
    start_day = rng.choice(START_DAYS)
    session_id = rng.choice(
        [None, 1, -1, *range(10 * start_day + 2, 10 * start_day + 10)]
    )
    seconds = start_day * 86_400 + rng.choice([0, 0, 1e-6, 870, 86_399])
    is_burst = rng.random() < 0.03
    events = []
    for _ in range(40 if is_burst else rng.randint(1, 8)):
        partition_day = max(0, int(seconds // 86_400) + rng.choice([0] * 8 + [-1, 2]))
        events.append(
            make_event(
                None if rng.random() < 0.05 else seconds,
                rng.choice(NAMES),
                user,
                session_id,
                rng.choice([traffic] * 5 + [rng.choice(TRAFFIC)]),
                session_engaged=rng.choice([0, 0, 0, 1, None, None]),
                device_category=rng.choice(["mobile"] * 5 + ["", None]),
                browser=rng.choice(["Fox"] * 9 + [None]),
                country=rng.choice(PLACES[:3] * 4 + PLACES),
                event_params=_generate_payload(rng, user),
                event_date=day(partition_day),
            )
        )
        seconds += rng.choice([0, 1, 2] if is_burst else EVENT_GAPS_SECONDS)
    return events


def _events(rng: random.Random, sessions: int) -> list[dict]:
    events = [row for _ in range(sessions) for row in _generate_session(rng)]
    duplicates = [
        {**row, **rng.choice([{}, {"event_params": "{}"}, {"event_date": day(31)}])}
        for row in rng.sample(events, k=len(events) // 10)
    ]
    return rng.sample(events + duplicates, k=len(events) + len(duplicates))


def _generate_load_tables(
    rng: random.Random, history: list[dict]
) -> dict[str, list[dict]]:
    # Each entry is (run id, day offset, start hour, landed, has rows).
    schedule = [
        (9, 30, 1, True, True),
        (2, 30, 2, True, True),
        (3, 0, 2, True, True),
        (4, 7, 3, True, False),
        (5, 21, 3, False, True),
        (7, 70, 4, True, True),
        (6, 70, 4, True, False),
        (1, 1, 5, True, True),
        (8, 1, 6, False, False),
    ]
    runs, rows = [], [{**history[0], "run_id": 404}]
    for run_id, day_offset, hour, landed, has_rows in schedule:
        started_at = datetime(2025, 6, 1, hour, tzinfo=timezone.utc)
        runs.append(
            dict(
                run_id=run_id,
                run_date=day(day_offset),
                started_at=started_at,
                landed=landed,
            )
        )
        if has_rows:
            partition_rows = [
                row for row in history if row["event_date"] == day(day_offset)
            ]
            sampled_rows = [row for row in partition_rows if rng.random() < 0.8]
            batch = sampled_rows + rng.sample(history, k=4) + _events(rng, 3)
            batch.append(
                make_event(0, traffic=("new", "referral", f"of day {day_offset}"))
            )
            rows += [{**row, "run_id": run_id} for row in batch]
    return {"load_runs": runs, "landing_events": rows}


def _generate_tracker_hits(rng: random.Random, history: list[dict]) -> list[dict]:
    hits = [
        {
            **row,
            "hit_id": hit_id,
            "hit_date": row["event_date"],
            "day_seconds": rng.choice([None, -5, 0, 899, 900, 90_000]),
            "base_url": rng.choice(["https://shop.example"] * 3 + ["", None]),
            "page_path": rng.choice(
                ["", "/", "///", "/a//b/", "/ x /", '/"q"\\é🌿\n', None]
            ),
            "amount": rng.choice([12.3449, -0.126, 7.0, 1e7, None]),
            "currency": rng.choice(["USD", "", None]),
        }
        for hit_id, row in enumerate(history[:250])
    ]
    return hits + rng.choices(hits, k=60)


def _generate_dump_lines(rng: random.Random) -> list[dict]:
    numbers = ["7"] * 30 + [
        "",
        '""',
        '"-0"',
        "007",
        "-9223372036854775808",
        "9223372036854775808",
    ]
    numbers += ["+1", " 1", "1.0", "٣", "-", "1\n"]
    texts = ["plain"] * 80
    texts += ["", '""', '"a,b"', '"a""b"', '""""', '"a\r\nb"', " x ", "a\\", "é"] * 9
    texts += ['a"b', '"open', '"a"b', ' "a"', "x,y"]

    def generate_record() -> str:
        dtypes = FILE_COLUMNS.values()
        return ",".join(
            rng.choice(numbers if dtype == "bigint" else texts) for dtype in dtypes
        )

    lines = [None, "", " ", ",".join(FILE_COLUMNS), "," * 12, "," * 11, "," * 13]
    lines += [
        "," * 12 + '"' + 'long ""field"", ' * 5_000 + '"',
        *(generate_record() for _ in range(200)),
    ]
    return [
        {"line_id": line_id, "dump_date": day(line_id % 3), "line_text": line}
        for line_id, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = _events(rng, sessions=160)
    arms = [
        (5, "button", "wide", 1),
        (2, "button", "control", 3),
        (1, "button", "off", 0),
        (7, "größe", "rare", 1),
        (8, "größe", "huge", 2**62),
        (9, "größe", "huge", 2**62),
        (3, "retired", "control", None),
        (4, "single", "control", 10),
        (6, "single", "negative", -1),
    ]
    return {
        "raw_events": history,
        **_generate_load_tables(rng, history),
        "tracker_hits": _generate_tracker_hits(rng, history),
        "dump_lines": _generate_dump_lines(rng),
        "split_arms": [
            dict(zip(("arm_id", "split_name", "arm_name", "weight"), a)) for a in arms
        ],
    }
