"""Detect listener ids that belong to the same account and merge their plays.

An *event* is a (UTC timestamp, song) pair. Two listeners are linked if they share enough events, and an
account is a connected component of those links. A self-join on event would be quadratic in the number
of duplicate ids per account. So each listener is first compared only with the minimum id of each event,
which resolves simple duplicates; a second, exact pass covers only the events that still span accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import to_local_ntz
from playtrail.operators.components import connected_components
from playtrail.operators.joins import explode_salts, lookup_join, assign_salt, skew_join
from playtrail.operators.ranking import top_k
from playtrail.operators.selection import Selection
from playtrail.operators.settings import with_settings
from playtrail.schemas import LISTENER_KEY, SONG_KEY
from playtrail.session import materialize, get_shuffle_partitions

MIN_SHARED_EVENTS = 10
LANE_LISTENERS = 1000


def find_linked_accounts(
    plays: DataFrame, min_events: int = MIN_SHARED_EVENTS
) -> DataFrame:
    """Return a materialized mapping from each linked ``listener_id`` to ``account_id``, the account's minimum id."""
    shared_events = materialize(_shared_event_candidates(_select_play_events(plays)))
    accounts = _accounts_from_links(
        _build_links(
            skew_join(
                shared_events, _min_listener_per_key(shared_events, "event"), "event"
            ),
            min_events,
        )
    )
    unresolved = materialize(_unresolved_events(shared_events, accounts, min_events))
    return (
        accounts
        if unresolved.isEmpty()
        else _accounts_from_links(
            accounts.union(_find_cross_account_links(unresolved, min_events))
        )
    )


def linked_listeners(
    plays: DataFrame, min_events: int = MIN_SHARED_EVENTS
) -> DataFrame:
    """Return each linked listener's account, with the account's listener count and distinct event count."""
    accounts = find_linked_accounts(plays, min_events)
    account_sizes = accounts.groupBy("account_id").agg(
        F.count("*").alias("account_size")
    )
    event_counts = (
        lookup_join(_select_play_events(plays), accounts, "listener_id")
        .groupBy("account_id")
        .agg(F.count_distinct("event").alias("account_events"))
    )
    enriched = skew_join(
        accounts, account_sizes.join(event_counts, "account_id"), "account_id"
    )
    return enriched.select(
        "listener_id", "account_id", "account_size", "account_events"
    )


def classify_merged_plays(
    plays: DataFrame, accounts: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Return each play of a retired id with its ``account_id``, local time in the account's zone and ``outcome``.

    The account's own plays take precedence, followed by the others in ``play_id`` order. A play is a ``duplicate`` if
    a preceding play has the same event, and a ``collision`` if a preceding retained play has the same local time.
    Otherwise it is ``moved``. If the account's time zone is unknown, the stored local time is kept.
    """
    linked_plays = lookup_join(plays, accounts, "listener_id").withColumn(
        "owner_id", F.col("listener_id")
    )
    with_zone = with_settings(
        linked_plays.withColumn("listener_id", F.col("account_id")), listeners, "zone"
    )
    is_retired = F.col("owner_id") != F.col("account_id")
    local_time = F.coalesce(
        F.when(is_retired, to_local_ntz(F.col("played_at_utc"), F.col("zone"))),
        "played_at_local",
    )
    account_plays = materialize(
        with_zone.withColumns({"played_at_local": local_time, "is_retired": is_retired})
    )

    def first_retired_play_ids(df: DataFrame, *key: str) -> DataFrame:
        """Return the minimum retired ``play_id`` per key, excluding keys present in the account's own plays."""
        min_play_id = F.min("play_id").alias("play_id")
        all_retired = F.every("is_retired").alias("is_free")
        return (
            df.groupBy("account_id", *key)
            .agg(min_play_id, all_retired)
            .filter("is_free")
            .select("play_id")
        )

    retired_plays = account_plays.filter("is_retired")
    deduplicated = materialize(
        retired_plays.join(
            first_retired_play_ids(account_plays, "played_at_utc", *SONG_KEY),
            "play_id",
            "left_semi",
        )
    )
    moved_ids = first_retired_play_ids(
        deduplicated.unionByName(account_plays.filter("NOT is_retired")),
        "played_at_local",
    )
    checks_passed = (
        deduplicated.select("play_id").union(moved_ids).groupBy("play_id").count()
    )
    outcome = F.get(
        F.lit(["duplicate", "collision", "moved"]),
        F.coalesce("count", F.lit(0)).cast("int"),
    )
    classified = retired_plays.join(checks_passed, "play_id", "left").withColumn(
        "listener_id", F.col("owner_id")
    )
    return classified.select(*plays.columns, "account_id", outcome.alias("outcome"))


def _select_play_events(plays: DataFrame) -> DataFrame:
    return plays.select(
        "listener_id", F.struct("played_at_utc", *SONG_KEY).alias("event")
    )


def _accounts_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("listener_id", "account_id")


def _min_listener_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("listener_id").alias("partner"))


def _shared_event_candidates(events: DataFrame) -> DataFrame:
    """Return the distinct rows whose event hash occurs for more than one listener."""
    hashed = events.withColumn("hash", F.xxhash64("event"))
    shared_hashes = (
        hashed.groupBy("hash")
        .agg((F.min("listener_id") < F.max("listener_id")).alias("shared"))
        .filter("shared")
    )
    return (
        Selection.of(materialize(shared_hashes.select("hash")))
        .narrow(hashed)
        .drop("hash")
        .distinct()
    )


def _build_links(co_occurrences: DataFrame, min_events: int) -> DataFrame:
    return (
        co_occurrences.groupBy("listener_id", "partner")
        .count()
        .filter(F.col("count") >= min_events)
        .drop("count")
    )


def _unresolved_events(
    shared_events: DataFrame, accounts: DataFrame, min_events: int
) -> DataFrame:
    """Return the rows of cross-account events, for listeners with at least ``min_events`` such events."""
    with_account = skew_join(shared_events, accounts, "listener_id", "left").withColumn(
        "account_id", F.coalesce("account_id", "listener_id")
    )
    cross_account_events = (
        with_account.groupBy("event", "account_id")
        .count()
        .groupBy("event")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(F.struct("count", "account_id")).alias("largest"),
        )
        .filter("largest.count < crowd")
    )
    cross_account_rows = skew_join(with_account, cross_account_events, "event")
    eligible_listeners = (
        cross_account_rows.groupBy("listener_id")
        .count()
        .filter(F.col("count") >= min_events)
    )
    return skew_join(cross_account_rows, eligible_listeners, "listener_id", "left_semi")


def _find_cross_account_links(unsettled: DataFrame, min_events: int) -> DataFrame:
    """Return enough links to connect all accounts whose listeners are linked.

    Listeners with identical event sets have the same partners, so only the minimum id of each set
    is used for candidate generation.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "event")) for seed in range(2))
    digests = unsettled.groupBy("listener_id").agg(F.array(*hashes).alias("digest"))
    representatives = materialize(
        skew_join(digests, _min_listener_per_key(digests, "digest"), "digest").drop(
            "digest"
        )
    )
    representative_events = skew_join(
        unsettled,
        representatives.filter("listener_id = partner"),
        "listener_id",
        "left_semi",
    )
    candidate_pairs = _candidates(representative_events, min_events).unionByName(
        representatives.filter("listener_id != partner")
    )

    partner_events = unsettled.selectExpr("listener_id AS partner", "event")
    co_occurrences = skew_join(unsettled, candidate_pairs, "listener_id").join(
        partner_events, ["partner", "event"], "left_semi"
    )
    return _build_links(co_occurrences, min_events)


def _candidates(unsettled: DataFrame, min_events: int) -> DataFrame:
    """Generate candidate pairs of listeners from different accounts.

    Uses prefix filtering: the rarest event that two linked listeners share cannot be among either one's
    ``min_events - 1`` most frequent events, so those are skipped. Members of an event's largest account
    are not compared with each other. The remaining join is salted to spread hot events across tasks.
    """
    most_frequent = top_k(
        unsettled, LISTENER_KEY, [F.desc("crowd"), "event"], min_events - 1
    )
    prefix_events = unsettled.join(most_frequent, ["listener_id", "event"], "left_anti")
    num_partitions = get_shuffle_partitions(unsettled.sparkSession)
    num_salts = F.least(F.ceil(F.col("crowd") / LANE_LISTENERS), F.lit(num_partitions))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.select(
            "event", salt.alias("lane"), "listener_id", "account_id"
        ).repartition(num_partitions, "event", "lane")

    replicated = repartition_with_salt(
        prefix_events.filter("account_id != largest.account_id"),
        explode_salts(num_salts),
    )
    salted = repartition_with_salt(
        prefix_events, assign_salt(num_salts, "listener_id")
    ).toDF("event", "lane", "partner", "partner_account")
    return (
        replicated.join(salted, ["event", "lane"])
        .filter("account_id != partner_account")
        .selectExpr(
            "greatest(listener_id, partner) AS listener_id",
            "least(listener_id, partner) AS partner",
        )
        .distinct()
    )
