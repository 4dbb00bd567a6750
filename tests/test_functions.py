"""Tests that column functions match Python's parsing, timezone conversion and rounding."""

import json
from datetime import datetime, timezone
from zoneinfo import ZoneInfo, available_timezones

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.functions import names, numbers, payloads, times, zones
from tests.awkward import BAD_UTC_TIMESTAMPS, BAD_LOCAL_TIMESTAMPS
from tests.builders import make_df, utc, wall
from tests.comparison import rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate(expression, schema: str, values: list) -> list:
    """Evaluate the expression for each value or tuple of values and return the results in input order."""
    indexed_rows = [
        (n, *(value if isinstance(value, tuple) else [value]))
        for n, value in enumerate(values)
    ]
    return [
        result
        for _, result in rows(
            make_df(f"n INT, {schema}", indexed_rows).select("n", expression)
        )
    ]


def test_malformed_timestamps_parse_to_null():
    assert set(
        evaluate(times.parse_utc_timestamp(F.col("x")), "x STRING", BAD_UTC_TIMESTAMPS)
    ) == {None}
    assert set(
        evaluate(
            times.parse_local_timestamp(F.col("x")), "x STRING", BAD_LOCAL_TIMESTAMPS
        )
    ) == {None}


def test_parse_utc_timestamp_accepts_unpadded_fields_and_short_fractions():
    parsed = evaluate(
        times.parse_utc_timestamp(F.col("x")),
        "x STRING",
        ["2024-3-1T2:3:4Z", "2024-11-03T06:30:00.5Z"],
    )
    assert parsed == [utc("2024-03-01 02:03:04"), utc("2024-11-03 06:30:00.500")]


@few_examples
@given(
    st.lists(
        st.datetimes().map(lambda ts: ts.replace(microsecond=0)),
        min_size=30,
        max_size=30,
    )
)
def test_local_timestamp_format_and_parse_round_trip(timestamps):
    timestamps = [*timestamps, wall("2024-03-10 02:30"), wall("2024-03-31 01:30")]
    formatted = evaluate(
        times.format_local_timestamp(F.col("x")), "x TIMESTAMP_NTZ", timestamps
    )
    assert formatted == [
        f"{ts:%d/%m}/{ts.year:04d} - {ts:%H:%M:%S}" for ts in timestamps
    ]
    assert (
        evaluate(times.parse_local_timestamp(F.col("x")), "x STRING", formatted)
        == timestamps
    )


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1972, 1, 1), datetime(2024, 12, 31)),
        min_size=30,
        max_size=30,
    )
)
def test_to_local_ntz_matches_zoneinfo(timestamps):
    instants = [ts.replace(tzinfo=timezone.utc) for ts in timestamps]
    instants += [
        utc("2024-10-27 00:59:59.999999"),
        utc("2024-11-03 05:30"),
        utc("2024-11-03 06:30"),
    ]
    cases = [
        (ts, zone)
        for ts in instants
        for zone in ("Europe/London", "Asia/Kathmandu", "Australia/Lord_Howe")
    ]
    local_times = evaluate(
        times.to_local_ntz(F.col("at"), F.col("zone")),
        "at TIMESTAMP, zone STRING",
        cases,
    )
    assert local_times == [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)
        for ts, zone in cases
    ]


def test_seconds_between_floors_positive_and_negative_durations():
    noon = utc("2024-01-01 12:00")
    cases = [
        (noon, utc("2024-01-01 12:00:01.999999")),
        (noon, utc("2024-01-01 11:59:59.999999")),
    ]
    assert evaluate(
        times.seconds_between(F.col("a"), F.col("b")), "a TIMESTAMP, b TIMESTAMP", cases
    ) == [1, -1]


def test_resolve_zone_id_supports_legacy_and_short_iana_names():
    zone_names = sorted(
        name for name in available_timezones() - {"localtime"} if "/" not in name
    )
    noon = utc("2024-07-01 12:00")
    local_times = evaluate(
        times.to_local_ntz(F.lit(noon), zones.resolve_zone_id("name")),
        "name STRING",
        zone_names,
    )
    assert local_times == [
        noon.astimezone(ZoneInfo(name)).replace(tzinfo=None) for name in zone_names
    ]


def test_resolve_zone_id_rejects_non_iana_names_even_if_spark_accepts_them():
    invalid_names = [
        "+01:00",
        "UTC+1",
        "Z",
        "BST",
        "PST",
        "SystemV/EST5",
        "utc",
        " UTC",
        "",
        "London",
        None,
    ]
    assert set(
        evaluate(zones.resolve_zone_id("name"), "name STRING", invalid_names)
    ) == {None}


def test_parse_object_accepts_only_a_single_complete_json_object():
    valid_json = '{"items": [{"name": "a]}"}, null], "more": {"x": [1, 2.5e3, true]}}'
    # Synthetic corruption: every truncation, plus various kinds of leading and trailing text.
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (
            " \n",
            ",",
            "]",
            "}",
            " x",
            valid_json,
            f",{valid_json}",
            ",null",
        )
    ]
    texts += [
        f"[{valid_json}]",
        f"null,{valid_json}",
        "{'items': []}",
        '{"items": [], "x": NaN}',
        '""',
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    parsed = payloads.parse_object(F.col("x"), "items: ARRAY<STRUCT<name: STRING>>")
    assert evaluate(parsed.isNotNull(), "x STRING", texts) == [
        is_json_object(text) for text in texts
    ]


def test_parse_string_list_is_strict_and_does_not_truncate():
    long_list = ['é"\\' * 20_000, None] + ["x"] * 20_000
    texts = [
        "[]",
        ' [ "a" , null ] ',
        json.dumps(long_list),
        "[1]",
        '["a",]',
        '["a"]]',
        '["\\q"]',
        "null",
        "{}",
    ]
    decoded = evaluate(payloads.parse_string_list(F.col("x")), "x STRING", texts)
    assert decoded == [[], ["a", None], long_list, None, None, None, None, None, None]


def test_average_per_day_matches_python_float_rounding():
    cases = [
        (plays, days)
        for plays in [*range(150), 123_456_785]
        for days in (1, 4, 8, 20, 40, 100)
    ]
    averages = evaluate(
        numbers.average_per_day(F.col("p"), F.col("d")),
        "p BIGINT, d BIGINT",
        [*cases, (0, 0)],
    )
    assert averages == [float(f"{plays / days:.1f}") for plays, days in cases] + [0.0]


@pytest.mark.parametrize(
    "titles",
    [
        [
            "echo",
            "Echo (Live)",
            "ECHO - 2011 Remaster",
            "Echo [Demo] - Radio Edit",
            "Echo (feat. Bo)",
            " Ｅcho\t",
        ],
        ["echo (b)", "Echo (b) (Acoustic)"],
        ["echo - part two", "Echo - Part Two - Live at the Hall"],
        ["alive (oliver)", "Alive (Oliver)"],
        ["(live)", "(Live)"],
        [
            "act ii - long live the king",
            "Act II - Long Live the King (Remastered 2011)",
        ],
        [
            "stay - with me",
            "Stay - With Me - with Bo",
            "Stay - With Me (with Bo) [Cy's Remix]",
        ],
    ],
)
def test_only_version_suffixes_are_stripped_from_titles(titles):
    base_title = names.strip_version_suffix(
        names.normalize_name(F.col("x")), F.lit(["ann", "bo"])
    )
    assert set(evaluate(base_title, "x STRING", titles)) == {titles[0]}


def test_parse_object_rejects_spoofed_end_marker():
    # Synthetic payloads that try to spoof the end-of-payload marker.
    spoofed_payloads = ['{},{"__end_of_payload__":true}] junk', '{},{"end":true}]']
    assert evaluate(
        payloads.parse_object(F.col("x"), "n: INT").isNull(),
        "x STRING",
        spoofed_payloads,
    ) == [True, True]


def test_local_to_instant_ignores_dst_gap_in_session_timezone():
    instants = evaluate(
        times.local_to_instant(F.col("x"), F.lit("UTC")),
        "x TIMESTAMP_NTZ",
        [wall("2024-03-10 02:30")],
    )
    assert instants == [utc("2024-03-10 02:30")]
