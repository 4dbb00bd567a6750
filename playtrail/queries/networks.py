"""Graph and similarity queries over artists and listeners."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.models import flow
from playtrail.operators import accounts, related, similar
from playtrail.operators.sessions import count_artist_transitions
from playtrail.sources.tables import Tables


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten artists with the most similar audience."""
    return related.related_artists(Tables(spark, data_dir).plays)


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank on the artist transition graph."""
    return flow.compute_artist_pagerank(
        count_artist_transitions(Tables(spark, data_dir).plays)
    )


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the artist transition graph, as a proxy for genres."""
    return flow.detect_artist_communities(
        count_artist_transitions(Tables(spark, data_dir).plays)
    )


def artist_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build low-dimensional artist embeddings, in which artists played together have similar vectors."""
    return flow.build_artist_embeddings(
        count_artist_transitions(Tables(spark, data_dir).plays)
    )


def linked_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener ids that track the same account and therefore duplicate its plays."""
    return accounts.linked_listeners(Tables(spark, data_dir).plays)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners with similar artist sets, without an all-pairs comparison."""
    return similar.similar_listeners(Tables(spark, data_dir).plays)
