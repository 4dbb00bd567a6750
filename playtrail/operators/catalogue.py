"""Artist, album and song statistics, and detection of ambiguous names and name variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.functions.names import (
    strip_version_suffix,
    normalize_name,
    lead_artist,
    song_label,
)
from playtrail.operators.charts import count_artist_plays
from playtrail.operators.components import connected_components
from playtrail.operators.groups import explode_pairs
from playtrail.operators.joins import skew_join
from playtrail.operators.ranking import top_k
from playtrail.schemas import GLOBAL_KEY, SONG_KEY
from playtrail.session import materialize


def artist_profiles(plays: DataFrame) -> DataFrame:
    """Return each artist's play counts, listener counts, catalogue size, and first and last play dates."""
    artist = F.col("artist")
    credit_count = F.size("artists") - F.size(F.array_remove("artists", artist))
    catalogue_stats = (
        _count_plays(plays, [*SONG_KEY, "album"])
        .withColumn("artist", F.explode(F.array_distinct("artists")))
        .groupBy("artist")
        .agg(
            F.sum(credit_count * F.col("plays")).alias("credits"),
            F.sum("plays").alias("plays"),
            F.sum(
                F.when(
                    artist == lead_artist(F.col("artists")), F.col("plays")
                ).otherwise(0)
            ).alias("lead_plays"),
            F.count_distinct(*SONG_KEY).alias("songs"),
            F.count_distinct("album").alias("albums"),
        )
    )
    listener_stats = (
        plays.withColumn("artist", F.explode("artists"))
        .groupBy("artist", "listener_id")
        .agg(
            F.min("played_at_date").alias("first"),
            F.max("played_at_date").alias("last"),
        )
        .groupBy("artist")
        .agg(
            F.count("*").alias("listeners"),
            F.count_if(F.col("last") > F.col("first")).alias("returning_listeners"),
            F.min("first").alias("first_played"),
            F.max("last").alias("last_played"),
        )
    )
    return catalogue_stats.join(listener_stats, "artist").select(
        "artist",
        "credits",
        "plays",
        "lead_plays",
        "listeners",
        "returning_listeners",
        "songs",
        "albums",
        "first_played",
        "last_played",
    )


def artist_collaborations(plays: DataFrame) -> DataFrame:
    """Count plays, songs and listeners for each pair of artists credited together.

    Pairs are generated only within a song's credits, and only after repeated plays have been aggregated.
    """
    multi_artist_plays = plays.filter(F.size("artists") > 1)
    pair_cols = ["artist_a", "artist_b"]
    song_counts = _count_plays(multi_artist_plays, SONG_KEY).select(
        _sorted_distinct_artists().alias("lineup"), "plays"
    )
    lineup_listeners = multi_artist_plays.select(
        _sorted_distinct_artists().alias("lineup"), "listener_id"
    ).distinct()
    songs_by_pair = explode_pairs(song_counts, "lineup", *pair_cols).groupBy(*pair_cols)
    listeners_by_pair = explode_pairs(lineup_listeners, "lineup", *pair_cols).groupBy(
        *pair_cols
    )
    return songs_by_pair.agg(
        F.sum("plays").alias("plays"), F.count("*").alias("songs")
    ).join(
        listeners_by_pair.agg(F.count_distinct("listener_id").alias("listeners")),
        pair_cols,
    )


def collaboration_groups(plays: DataFrame) -> DataFrame:
    """Return each artist's number of direct ``partners`` and connected component in the collaboration graph."""
    lineups = materialize(
        plays.select("artists")
        .distinct()
        .select(_sorted_distinct_artists().alias("lineup"))
    )
    members = lineups.select("lineup", F.explode("lineup").alias("artist"))
    # Linking each artist to the first in the line-up gives the same components as linking all pairs.
    groups = connected_components(members.select("artist", F.col("lineup")[0])).toDF(
        "artist", "group_name"
    )
    partner_counts = (
        members.select("artist", F.explode("lineup").alias("partner"))
        .groupBy("artist")
        .agg((F.count_distinct("partner") - 1).alias("partners"))
    )
    group_sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return partner_counts.join(
        skew_join(groups, group_sizes, "group_name"), "artist", "left"
    ).select(
        "artist",
        F.coalesce("group_name", "artist").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "partners",
    )


def name_variants(plays: DataFrame) -> DataFrame:
    """Find artist names that differ only in case, whitespace or Unicode normalization form."""
    spellings = materialize(
        count_artist_plays(plays, GLOBAL_KEY).withColumn(
            "folded", normalize_name(F.col("artist"))
        )
    )
    variant_groups = (
        spellings.groupBy("folded")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("plays").alias("group_plays"),
            F.min_by("artist", F.struct(-F.col("plays"), "artist")).alias(
                "main_spelling"
            ),
        )
        .filter(F.col("spellings") > 1)
    )
    return skew_join(spellings, variant_groups, "folded").select(
        "artist", "folded", "plays", "group_plays", "main_spelling"
    )


def shared_album_names(plays: DataFrame) -> DataFrame:
    """Find album names used by multiple lead artists, with one row per album name and lead artist."""
    releases = (
        _count_plays(plays.filter(F.size("artists") > 0), ["album", *SONG_KEY])
        .groupBy("album", lead_artist(F.col("artists")).alias("lead_artist"))
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("songs"))
    )
    shared_albums = (
        releases.groupBy("album")
        .agg(F.count("*").alias("lead_artists"), F.sum("plays").alias("album_plays"))
        .filter(F.col("lead_artists") > 1)
    )
    play_share = F.col("plays") / F.col("album_plays")
    return skew_join(releases, shared_albums, "album").select(
        *releases.columns, "lead_artists", play_share.alias("album_share")
    )


def match_song_versions(plays: DataFrame) -> DataFrame:
    """Map each song to the canonical version of its work, with the work's version and play counts.

    Songs are versions of the same work if their normalized titles match after stripping suffixes such
    as "live", and the lead artist of one is credited on the other. Matching is transitive. Songs with
    the same title but unrelated artists, or only a featured artist in common, are not matched. The
    canonical version is the most played one, preferring versions without a suffix.
    """
    song_credits = materialize(
        _count_plays(plays, SONG_KEY)
        .select("*", F.posexplode_outer("artists").alias("credit_pos", "artist"))
        .withColumns(
            {
                "folded_title": normalize_name(F.col("song_name")),
                "artist": normalize_name(F.col("artist")),
            }
        )
        .withColumn(
            "credits", F.split(normalize_name(F.array_join("artists", "\0")), " ?\0 ?")
        )
        .withColumn(
            "title", strip_version_suffix(F.col("folded_title"), F.col("credits"))
        )
        .drop("credits")
        .withColumn("claim", F.to_json(F.struct("title", "artist")))
    )
    is_lead = F.col("credit_pos").isNull() | (F.col("credit_pos") == 0)
    lead_credits = song_credits.filter(is_lead)
    matched_features = song_credits.filter(~is_lead).join(
        lead_credits.select("claim"), "claim", "left_semi"
    )
    links = lead_credits.join(
        matched_features.select(*SONG_KEY, F.col("claim").alias("other")),
        list(SONG_KEY),
    ).select("claim", "other")
    versions = lead_credits.join(
        connected_components(links).toDF("claim", "work"), "claim", "left"
    ).withColumn("work", F.coalesce("work", "claim"))
    sort_key = F.struct(
        F.col("title") != F.col("folded_title"), -F.col("plays"), *SONG_KEY
    )
    works = versions.groupBy("work").agg(
        F.min(sort_key).alias("main"),
        F.count("*").alias("versions"),
        F.sum("plays").alias("work_plays"),
    )
    return skew_join(versions, works, "work").select(
        *SONG_KEY,
        "plays",
        F.col("main.song_name").alias("main_song_name"),
        F.col("main.artists").alias("main_artists"),
        "versions",
        "work_plays",
    )


def top_works(plays: DataFrame, n: int | None = TOP_N) -> DataFrame:
    """Return the top ``n`` songs, aggregating all versions of a work under its canonical version."""
    works = match_song_versions(plays).filter(
        "song_name = main_song_name AND artists = main_artists"
    )
    label = song_label(F.col("song_name"), F.col("artists")).alias("song")
    ranked = top_k(works, GLOBAL_KEY, [F.desc("work_plays"), *SONG_KEY], n)
    return ranked.select(
        "chart_rank", label, F.col("work_plays").alias("plays"), "versions"
    )


def _count_plays(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    return plays.groupBy(*by).agg(F.count("*").alias("plays"))


def _sorted_distinct_artists() -> Column:
    """Return the ``artists`` array deduplicated and sorted in ascending order."""
    return F.sort_array(F.array_distinct("artists"))
