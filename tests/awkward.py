"""Small input tables that cover many edge cases.

All data here is synthetic, including the malformed JSON and the error pages.
"""

import json
import random
from datetime import timedelta

from tests.builders import entry, item, page, play, snapshot, utc

ARTISTS = [
    "Ann",
    "ann",
    " Ann",
    "Ann, Bo",
    "Bo",
    "",
    "Zo\u00eb",
    "Zoe\u0308",
    "\uff22o",
    "\U0001f319",
    "\uffee",
    'Say "hi"',
    "back\\slash",
    "two\nlines",
    "two \t lines",
    "100% %s",
    "null",
    "Cy",
    "Di",
    "Ed",
]
TITLES = [
    "Intro",
    "intro",
    "",
    "Intro - Ann",
    "Duet",
    '"album": null',
    "x" * 1200,
    "Echo ",
]
ALBUMS = ["Hits", "hits", "", "Solo", "Ann"]

LISTENERS = [
    (1, None, 4, 3),
    (2, "America/New_York", 0, 0),
    (3, "Asia/Kathmandu", 2_000_000_000, 51),
    (4, "europe/london", 7, 50),
    (5, "+01:00", None, None),
    (6, "Australia/Lord_Howe", 1, 1),
    (20, " UTC", -1, -1),
    (21, "BST", None, None),
    (22, "EST", None, None),
    (23, "", None, None),
    (24, "ROC", None, None),
]
COUNTERS = [(1, 1_234_567), (2, None), (3, 0), (6, 5), (30, 12)]

# Gaps between plays in seconds, including boundary values around the session timeout.
GAP_SECONDS = [
    1,
    1.5,
    20,
    200,
    200,
    900,
    1799.999999,
    1800,
    1800.000001,
    7200,
    86_400,
    86_400,
    700_000,
]
# Start times near a week boundary, a year boundary, DST transitions, the as-of date and the Unix epoch.
START_TIMES = [
    "2024-01-03 23:20",
    "2023-12-29 22:00",
    "2024-03-10 02:10",
    "2024-03-31 00:30",
    "2024-07-25 12:00",
    "2024-08-20 09:00",
    "2024-09-20 18:00",
    "2024-10-21 08:00",
    "2024-10-24 23:00",
    "1969-12-31 23:30",
]
BAD_UTC_TIMESTAMPS = [
    None,
    "",
    "2024-10-27T01:30:00+01:00",
    "2024-10-27 01:30:00",
    "2024-10-27T01:30:00.1234567Z",
    "2024-02-30T00:00:00Z",
    "2024-10-27T24:00:00Z",
    "2024-10-27T23:59:60Z",
    "2024-10-27T01:30:00Z\n",
    " 2024-10-27T01:30:00Z",
    "2024-10-27T01:30:00.Z",
    "0000-01-01T00:00:00Z",
    "24-10-27T01:30:00Z",
]
BAD_LOCAL_TIMESTAMPS = [
    None,
    "",
    "31/02/2024 - 10:00:00",
    "01/07/2024 - 24:00:00",
    "01/07/2024 - 23:59:60",
    "01/07/24 - 09:00:00",
    "2024-07-01 09:00:00",
    "01/07/2024 - 09:00:00 ",
    "01/07/2024 - 09:00:00\n",
    "01/07/2024 -  9:00:00",
]
BAD_ARTIST_LISTS = [
    "null",
    " null ",
    '["Ann", null]',
    "Ann",
    '"Ann"',
    "[1]",
    '[["Ann"]]',
    '["Ann"] x',
    "['Ann']",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    plays = _generate_plays(rng)
    documents = {
        listener: _generate_snapshots(rng, plays, listener)
        for listener in (1, 2, 4, 6, 31)
    }
    malformed = _malformed_payloads("tracks", entry("01/07/2024 - 09:00:00"))
    files = [(listener, versions[0]) for listener, versions in documents.items()]
    without_entries = ["{}", '{"tracks": null, "total_plays": 3}']
    bad_versions = [*malformed[:3], *without_entries]
    backups = [
        (listener, text)
        for listener, versions in documents.items()
        for text in [*versions, *bad_versions]
    ]
    rng.shuffle(backups)
    return {
        "plays": plays,
        "listeners": LISTENERS,
        "play_counters": COUNTERS,
        "poll_pages": _pages(rng, plays),
        "snapshot_files": files
        + list(enumerate([*malformed, *without_entries], start=40)),
        "snapshot_backups": [
            (n**3, listener, utc("2024-10-01"), text)
            for n, (listener, text) in enumerate(backups)
        ],
        "track_exports": _exports(rng, plays),
    }


def _random_names(rng: random.Random) -> tuple:
    artists = rng.choices(
        ARTISTS,
        weights=range(len(ARTISTS), 0, -1),
        k=rng.choice([0, 1, 1, 1, 1, 1, 2, 3]),
    )
    label_collisions = [
        ("Duet", ["Ann", "Bo"]),
        ("Duet", ["Ann, Bo"]),
        ("Duet", ["Bo", "Ann"]),
        ("", []),
        ("", [""]),
    ]
    song = (
        rng.choice(label_collisions)
        if rng.random() < 0.3
        else (rng.choice(TITLES), artists)
    )
    return (*song, rng.choice(ALBUMS))


def _generate_plays(rng: random.Random) -> list[tuple]:
    events = []
    for listener, num_plays in {1: 25, 2: 8, 3: 4, 4: 3, 6: 2, -7: 3}.items():
        for start in START_TIMES:
            ts, names = utc(start), _random_names(rng)
            for _ in range(num_plays):
                ts += timedelta(seconds=rng.choice(GAP_SECONDS))
                names = names if rng.random() < 0.35 else _random_names(rng)
                events.append(
                    (listener, ts, *names, rng.choice(["UTC", "UTC", "Europe/London"]))
                )
    # A burst and a repeated song spanning weeks, a listener with no artists, and plays stored in two time zones.
    events += [
        (
            2,
            utc("2024-05-01 23:50") + timedelta(seconds=15 * n),
            *_random_names(rng),
            "UTC",
        )
        for n in range(80)
    ]
    events += [
        (8, utc("2024-05-01") + timedelta(days=3 * n), "Blank", [], "", "UTC")
        for n in range(12)
    ]
    events += [(*row[:-1], "Asia/Tokyo") for row in rng.sample(events, 40)]
    # Listeners that share 12, 10 and only 9 events with listener 1.
    for listener, shared_events in {
        9: events[:12],
        10: events[5:15],
        11: events[20:29],
    }.items():
        events += [(listener, *row[1:-1], "UTC") for row in shared_events]
    rng.shuffle(events)
    lags = [None, -0.5, 0, 60, 86_400, 86_400.9, 86_401, 5_000_000]
    rows = [
        play((n - 50) ** 5, *row, lag=rng.choice(lags)) for n, row in enumerate(events)
    ]
    return list({(row[1], row[5]): row for row in rows}.values())


def _malformed_payloads(field: str, element: dict) -> list[str | None]:
    valid = json.dumps({field: [element]})
    return [
        None,
        "",
        valid[:-1],
        valid[:-2],
        valid + " x",
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "17",
        '"text"',
        "<html>busy</html>",
    ]


def _random_item(rng: random.Random, plays: list[tuple]) -> dict | None:
    ts = utc("2024-10-27 00:29:58") + timedelta(
        hours=rng.choice([0, 1, 20, -4000]), seconds=rng.randrange(8) / 2
    )
    if rng.random() < 0.2:
        ts = rng.choice(plays)[6]
    unpadded = f"{ts.year}-{ts.month}-{ts.day}T{ts.hour}:{ts.minute}:{ts.second}"
    valid = item(
        rng.choice([f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z", f"{unpadded}Z", f"{unpadded}.5Z"]),
        *_random_names(rng),
    )
    bad_fields = [
        {"name": None},
        {"album": {}},
        {"album": None},
        {"artists": None},
        {"artists": [None]},
        {"artists": [{}]},
    ]
    invalid = [None, {}, {**valid, "track": None}, item(rng.choice(BAD_UTC_TIMESTAMPS))]
    return (
        valid
        if rng.random() < 0.8
        else rng.choice(
            [*invalid, {**valid, "track": valid["track"] | rng.choice(bad_fields)}]
        )
    )


def _pages(rng: random.Random, plays: list[tuple]) -> list[tuple]:
    valid = item("2024-10-26T10:00:00Z")
    edge_cases = [
        "{}",
        '{"items": null}',
        '{"error": {"status": 429}}',
        json.dumps({"error": {}, "items": [valid]}),
    ]
    edge_cases += [
        f"\n {json.dumps({'error': None, 'items': [valid]}, indent=2)}\n",
        [item(text) for text in BAD_UTC_TIMESTAMPS],
    ]
    payloads = [
        [_random_item(rng, plays) for _ in range(rng.randrange(7))] for _ in range(70)
    ]
    payloads += edge_cases + _malformed_payloads("items", valid)
    rng.shuffle(payloads)
    polls = [
        (rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 22, 32]), payload) for payload in payloads
    ]
    # Full pages that do not overlap any known plays.
    polls += [
        (1, [item(f"2025-0{month}-01T00:00:0{n}.25Z") for n in range(3)])
        for month in (3, 4)
    ]
    fetch_times, rows = {}, []
    for n, (listener, payload) in enumerate(polls):
        step = timedelta(
            seconds=rng.choice([0, 1800, 1800, 1920, 1920.000001, 5000, -2500])
        )
        fetch_times[listener] = (
            fetch_times.get(listener, utc("2024-10-26 22:00")) + step
        )
        rows.append(page(n**2 - 9, listener, payload, fetch_times[listener]))
    return rows + rng.sample(rows, 12)


def _random_local_time_string(
    rng: random.Random, plays: list[tuple], listener: int
) -> str | None:
    stored_times = [row[5] for row in plays if row[1] == listener][:6]
    edge_cases = [
        "2024-03-31 01:30:00",
        "2024-03-10 02:30:00",
        "2024-10-27 01:30:00",
        "2024-02-07 06:03:08",
        "1500-01-02",
    ]
    ts = rng.choice(stored_times + [utc(text) for text in edge_cases])
    formatted = [
        f"{ts:%d/%m/%Y - %H:%M:%S}",
        f"{ts.day}/{ts.month}/{ts.year} - {ts.hour}:{ts.minute}:{ts.second}",
    ]
    return rng.choice(formatted if rng.random() < 0.8 else BAD_LOCAL_TIMESTAMPS)


def _generate_snapshots(
    rng: random.Random, plays: list[tuple], listener: int
) -> list[str]:
    def generate_entry() -> dict | None:
        valid = entry(
            _random_local_time_string(rng, plays, listener), *_random_names(rng)
        )
        field = rng.choice(list(valid))
        partial = {name: value for name, value in valid.items() if name != field}
        invalid = [
            None,
            partial,
            partial,
            valid | {field: None},
            valid | {field: None},
            valid | {"artists": [None, "Bo"]},
        ]
        return valid if rng.random() < 0.6 else rng.choice(invalid)

    return [
        snapshot([generate_entry() for _ in range(size)], rng.choice([None, 3, 900]))
        for size in (30, 9, 0, 12)
    ]


def _exports(rng: random.Random, plays: list[tuple]) -> list[tuple]:
    rows = []
    for listener in (1, 2, 33):
        for row_id in range(60):
            song, artists, album = _random_names(rng)
            artists_json = (
                json.dumps(artists)
                if rng.random() < 0.7
                else rng.choice(BAD_ARTIST_LISTS)
            )
            date_parts = rng.choice(
                [("2024-02-07", 6, "Wednesday"), ("2024-2-7", 1, "wednesday")]
            )
            played_at = _random_local_time_string(rng, plays, listener) or ""
            rows.append(
                (
                    listener,
                    row_id,
                    song,
                    artists_json,
                    album,
                    played_at,
                    *date_parts,
                    None,
                )
            )
    return rows + rng.sample(rows, 15)
