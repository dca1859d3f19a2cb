"""Suggestions from the listening log: tracks with the same listeners, and tracks a user may like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.operators.overlaps import most_overlapping
from linemill.plans.listens import TABLE, valid_listens
from linemill.plans.tables import line_table

SUGGESTIONS = 10


def related_tracks(lines: DataFrame, k: int = SUGGESTIONS, min_common: int = 2) -> DataFrame:
    """(track_id, rank, related_track_id, common_listeners, similarity): the ``k`` tracks that share most listeners
    with each track. A listener counts once for a track, however often it was played."""
    best = most_overlapping(valid_listens(lines), "track_id", "user_id", k, min_common)
    return best.select(
        F.col("of").alias("track_id"), "rank", F.col("other").alias("related_track_id"),
        F.col("common").alias("common_listeners"), "similarity",
    )


def recommended_tracks(lines: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """(user_id, rank, track_id, score): the ``k`` unheard tracks that are most related to those a user has heard.

    The score sums the similarities of a track to the heard ones. Scores that agree to six decimals are ties
    and go to the smaller track_id.
    """
    heard = valid_listens(lines).distinct()
    related = related_tracks(lines).select("track_id", F.col("related_track_id").alias("suggested"), "similarity")
    # all rows of a user meet in one shuffle; those of heard tracks only mark what to leave out
    suggested = heard.join(related, "track_id").select("user_id", F.col("suggested").alias("track_id"), "similarity")
    rows = suggested.unionByName(heard.withColumn("similarity", F.lit(None).cast("double"))).repartition("user_id")
    scores = rows.groupBy("user_id", "track_id").agg(F.sum("similarity").alias("score"), F.bool_or(F.col("similarity").isNull()).alias("heard"))
    unheard = scores.where(~F.col("heard"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(F.round("score", 6)), "track_id"))
    return unheard.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "track_id", "score")


def related_tracks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_tracks(line_table(spark, tables_dir, TABLE))


def recommended_tracks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommended_tracks(line_table(spark, tables_dir, TABLE))


# Reference SQL (DuckDB) ----------------------------------------------------

RELATED_TRACKS_SQL = r"""
WITH heard AS (
    SELECT DISTINCT p[1]::INTEGER AS user_id, p[2]::INTEGER AS track_id
    FROM (SELECT string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM listen_lines) WHERE len(p) = 5
), sizes AS (SELECT track_id, count(*) AS n FROM heard GROUP BY track_id),
common AS (
    SELECT a.track_id, b.track_id AS related_track_id, count(*) AS common
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
    SELECT c.*, c.common / sqrt(s.n::DOUBLE * r.n) AS similarity, row_number() OVER (
        PARTITION BY c.track_id ORDER BY c.common * c.common / r.n::DOUBLE DESC, related_track_id) AS rank
    FROM common c JOIN sizes s USING (track_id) JOIN sizes r ON r.track_id = related_track_id
)
SELECT track_id, rank::INTEGER AS rank, related_track_id, common AS common_listeners, similarity FROM ranked WHERE rank <= 10
"""

RECOMMENDED_TRACKS_SQL = rf"""
WITH heard AS (
    SELECT DISTINCT p[1]::INTEGER AS user_id, p[2]::INTEGER AS track_id
    FROM (SELECT string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM listen_lines) WHERE len(p) = 5
), scores AS (
    SELECT user_id, related_track_id AS track_id, sum(similarity) AS score
    FROM heard JOIN ({RELATED_TRACKS_SQL}) USING (track_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, track_id) AS rank
    FROM scores ANTI JOIN heard USING (user_id, track_id)
)
SELECT user_id, rank::INTEGER AS rank, track_id, score FROM ranked WHERE rank <= 10
"""
