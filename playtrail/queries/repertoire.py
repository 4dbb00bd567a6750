"""Catalogue queries over the artists, albums and songs in the history."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import catalogue
from playtrail.sources.tables import Tables


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per artist: plays, audience, catalogue size and active dates."""
    return catalogue.artist_profiles(Tables(spark, data_dir).plays)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of artists credited together, with their shared songs, plays and audience."""
    return catalogue.artist_collaborations(Tables(spark, data_dir).plays)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return catalogue.collaboration_groups(Tables(spark, data_dir).plays)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that differ only in case, whitespace or Unicode form, and so are ranked separately."""
    return catalogue.name_variants(Tables(spark, data_dir).plays)


def shared_album_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find album names shared by multiple lead artists, which the album chart merges into one entry."""
    return catalogue.shared_album_names(Tables(spark, data_dir).plays)


def match_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each song to its canonical version, so that charts can aggregate across versions."""
    return catalogue.match_song_versions(Tables(spark, data_dir).plays)


def top_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs, counting live, remastered and other versions together."""
    return catalogue.top_works(Tables(spark, data_dir).plays)
