"""Next-song prediction from transition counts across all listening histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.defaults import TOP_N
from playtrail.functions.names import lead_artist
from playtrail.operators.joins import lookup_join, skew_join
from playtrail.operators.ranking import top_k
from playtrail.operators.sequences import slice_by_time, with_previous
from playtrail.schemas import LISTENER_KEY, SONG_KEY, TIME_ORDER
from playtrail.session import run_concurrently, materialize

# Weight of each signal used to predict the next song: the previous song, its lead artist, and the listener.
_SIGNAL_WEIGHTS = {"after_song": 0.55, "after_artist": 0.3, "own": 0.15}
_SIGNAL_KEY = ["clue", "given"]


def recommend_next_songs(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` songs each listener is most likely to play after their latest play in ``plays``.

    A song's score is the maximum over signals of the signal's weight times the song's conditional probability,
    so only the top ``n`` songs of each of the three signals need to be considered. The most played songs
    backfill any remaining slots. Songs are keyed by hash internally to reduce shuffle size.
    """
    hashed_plays = plays.withColumns(
        {
            "pick": F.xxhash64(*SONG_KEY),
            "lead": F.xxhash64(lead_artist(F.col("artists"))),
        }
    )
    songs, events = run_concurrently(
        plays.sparkSession,
        lambda: materialize(hashed_plays.groupBy("pick", *SONG_KEY).count()),
        lambda: materialize(
            hashed_plays.select("listener_id", *TIME_ORDER, "pick", "lead")
        ),
    )
    events = events.withColumn(
        "clues",
        F.expr("struct(pick AS after_song, lead AS after_artist, listener_id AS own)"),
    )
    examples = with_previous(
        slice_by_time(events), LISTENER_KEY, TIME_ORDER, "clues", "before"
    )
    transition_counts, latest_signals = run_concurrently(
        plays.sparkSession,
        lambda: materialize(
            _unpivot_signals(examples, "pick", "before")
            .groupBy(*_SIGNAL_KEY, "pick")
            .count()
        ),
        lambda: materialize(
            events.groupBy("listener_id").agg(
                F.max_by("clues", F.struct(*TIME_ORDER)).alias("clues")
            )
        ),
    )

    most_played = F.lit(
        [song.pick for song in songs.orderBy(F.desc("count"), *SONG_KEY).take(n)]
    ).cast("array<bigint>")
    scored = (
        skew_join(
            _unpivot_signals(latest_signals, "listener_id", "clues"),
            _top_songs_per_signal(transition_counts, n),
            _SIGNAL_KEY,
        )
        .select("listener_id", "pick", "score")
        .union(latest_signals.select("listener_id", F.explode(most_played), F.lit(0.0)))
        .groupBy("listener_id", "pick")
        .agg(F.max("score").alias("score"))
        .join(songs, "pick")
    )
    recommendations = top_k(
        scored,
        LISTENER_KEY,
        [F.desc("score"), F.desc("count"), *SONG_KEY],
        n,
        rank="pick_rank",
    )
    return recommendations.select("listener_id", "pick_rank", *SONG_KEY)


def predict_next_song(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Hold out each listener's last play, predict it from the remaining plays, and flag matches in ``is_hit``."""
    last_ids = materialize(
        plays.groupBy("listener_id").agg(
            F.max(F.struct(*TIME_ORDER))["play_id"].alias("play_id")
        )
    )
    train_df, test_df = (
        lookup_join(plays, last_ids.select("play_id"), "play_id", how)
        for how in ("left_anti", "left_semi")
    )
    held_out = test_df.select("listener_id", F.struct(*SONG_KEY).alias("held_out"))
    is_hit = F.struct(*SONG_KEY) == F.col("held_out")
    return (
        recommend_next_songs(train_df, n)
        .join(held_out, "listener_id")
        .withColumn("is_hit", is_hit)
        .drop("held_out")
    )


def _unpivot_signals(df: DataFrame, id_col: str, signals_col: str) -> DataFrame:
    return (
        df.select(id_col, f"{signals_col}.*")
        .unpivot(id_col, list(_SIGNAL_WEIGHTS), *_SIGNAL_KEY)
        .dropna()
    )


def _top_songs_per_signal(counts: DataFrame, n: int) -> DataFrame:
    """Score the top ``n`` songs per signal value. Adding 1 to the denominator down-weights rare values."""
    totals = counts.groupBy(*_SIGNAL_KEY).agg(F.sum("count").alias("total"))
    weight = F.create_map(
        *(F.lit(part) for entry in _SIGNAL_WEIGHTS.items() for part in entry)
    )[F.col("clue")]
    top_songs = top_k(counts, _SIGNAL_KEY, [F.desc("count"), "pick"], n).join(
        totals, _SIGNAL_KEY
    )
    return top_songs.select(
        *_SIGNAL_KEY,
        "pick",
        (weight * F.col("count") / (F.col("total") + 1)).alias("score"),
    )
