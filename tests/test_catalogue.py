"""Tests for matching artist name variants and song versions."""

import re
import unicodedata
from collections import defaultdict

from playtrail.operators.catalogue import match_song_versions, top_works
from playtrail.queries import repertoire
from tests.builders import play, make_plays_df
from tests.comparison import rows, fetch_sql_rows


def test_name_variants_match_reference_grouping(spark, data_dir):
    groups = defaultdict(dict)
    for artist, play_count in fetch_sql_rows(
        data_dir,
        "SELECT a, count(*) FROM (SELECT unnest(artists) a FROM plays) GROUP BY a",
    ):
        normalised_name = re.sub(
            r"[ \t\r\n]+", " ", unicodedata.normalize("NFKC", artist).lower()
        ).strip(" ")
        groups[normalised_name][artist] = play_count
    expected = [
        (
            artist,
            normalised_name,
            play_count,
            sum(group.values()),
            max(sorted(group), key=group.get),
        )
        for normalised_name, group in groups.items()
        for artist, play_count in group.items()
        if len(group) > 1
    ]
    assert rows(repertoire.name_variants(spark, data_dir)) == sorted(expected)


def test_groups_song_versions_and_separates_unrelated_songs_with_same_title():
    works = [
        [
            ("Echo", ["Ann"]),
            ("Echo - Live", ["Ann"]),
            ("Echo - Live", ["Ann"]),
            ("ECHO (Remastered)", ["ann "]),
            ("Echo - Radio Edit", ["Ann", "Guest"]),
            ("Echo [Demo]", ["Bo", "Ann"]),
            ("Echo (Acoustic)", ["Bo"]),
        ],
        [("Echo", ["Cy", "Guest"])],
        [("Echo (b)", ["Ann"])],
        [("Echo, Pt. 2", ["Ann"])],
        [("Echo", []), ("Echo - Live", [])],
        [("", [""])],
    ]
    songs = [song for work in works for song in work]
    plays_df = make_plays_df(
        play(n, n, "2024-01-01", *song) for n, song in enumerate(songs)
    )
    expected = [
        (
            *song,
            work.count(song),
            *work[0],
            len({str(version) for version in work}),
            len(work),
        )
        for work in works
        for i, song in enumerate(work)
        if work.index(song) == i
    ]
    assert rows(match_song_versions(plays_df)) == sorted(expected)
    assert rows(top_works(plays_df, 2)) == [
        (1, "Echo - Ann", 7, 6),
        (2, "Echo - ", 2, 2),
    ]


def test_every_song_belongs_to_exactly_one_work(spark, data_dir):
    matched_rows = rows(repertoire.match_song_versions(spark, data_dir))
    songs = fetch_sql_rows(
        data_dir,
        "SELECT song_name, artists, count(*) FROM plays GROUP BY ALL ORDER BY ALL",
    )
    assert [row[:3] for row in matched_rows] == songs
    canonical_rows = [row for row in matched_rows if row[:2] == row[3:5]]
    assert (
        sum(row[5] for row in canonical_rows),
        sum(row[6] for row in canonical_rows),
    ) == (len(songs), sum(row[2] for row in songs))
