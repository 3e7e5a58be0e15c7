"""A forecast of each movie's popularity for the next day, with its error on the last known day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.jobs.load_jobs import fact_history
from starload.plans.load import materialize
from starload.session import run_dir

#: How far a movie's trend is followed, as shares of its usual daily change; 0 repeats the last value.
STRENGTHS = (0.0, 0.25, 0.5, 0.75, 1.0)
#: A trend is not carried on for longer than this after a movie's last snapshot.
MOST_DAYS = 7

log = logging.getLogger(__name__)


def popularity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the last snapshot date and the day after it; the errors on the former are logged."""
    nulls_last = [x for m in ("vote_count", "popularity") for x in (F.col(m).isNull(), -F.col(m).cast("double"))]
    kept = F.min_by(F.struct("popularity"), F.struct("director_id", *nulls_last)).alias("kept")
    history = fact_history(spark, tables_dir).groupBy("movie_id", "snapshot_date").agg(kept)
    base = run_dir(spark, "forecast")
    history = materialize(history.select("movie_id", "snapshot_date", "kept.popularity"), f"{base}/history")
    forecasts = materialize(forecast(history), f"{base}/forecasts")
    log.info("mean absolute errors on the last snapshot date: %s", forecast_errors(forecasts).first())
    return forecasts


def _known(history: DataFrame, day: Column) -> DataFrame:
    """What each movie's snapshots before ``day`` (a column of the history) say: last_value, usual daily change, days since.

    The usual change is the median one, which single jumps do not move.
    """
    before = history.where((F.col("snapshot_date") < day) & F.col("popularity").isNotNull())
    in_turn = Window.partitionBy("target_date", "movie_id").orderBy("snapshot_date")
    days = F.datediff("snapshot_date", F.lag("snapshot_date").over(in_turn))
    steps = before.withColumn("change", (F.col("popularity") - F.lag("popularity").over(in_turn)) / days)
    last = steps.groupBy("target_date", "movie_id").agg(
        F.max_by("popularity", "snapshot_date").alias("last_value"),
        F.coalesce(F.median("change"), F.lit(0.0)).alias("change"),
        F.max("snapshot_date").alias("last_date"),
        F.max(day).alias("day"),
    )
    return last.withColumn("days", F.least(F.datediff("day", "last_date"), F.lit(MOST_DAYS)))


def _at(strength: Column | float) -> Column:
    return F.greatest(F.col("last_value") + strength * F.col("change") * F.col("days"), F.lit(0.0))


def forecast(history: DataFrame) -> DataFrame:
    """target_date, movie_id, last_value, forecast and actual for the last date of the history and the day after it.

    ``history`` has movie_id, snapshot_date and popularity, once per movie and date. A forecast continues the movie's
    usual daily change. How far, is learned for each target date from the dates before it: the strength is taken that
    would have served best on the last of them.
    """
    last = F.max("snapshot_date")
    targets = history.agg(F.explode(F.array(last, F.date_add(last, 1))).alias("target_date")).where("target_date is not null")
    seen = history.join(F.broadcast(targets), F.col("snapshot_date") < F.col("target_date"))
    tests = seen.groupBy("target_date").agg(last.alias("test_date"))  # a row per target date
    seen = seen.join(F.broadcast(tests), "target_date")

    tried = _known(seen, F.col("test_date"))
    outcome = seen.where("snapshot_date = test_date").select("target_date", "movie_id", F.col("popularity").alias("outcome"))
    errors = [F.coalesce(F.avg(F.abs(_at(s) - F.col("outcome"))), F.lit(0.0)).alias(f"e{i}") for i, s in enumerate(STRENGTHS)]
    judged = tried.join(outcome, ["target_date", "movie_id"]).groupBy("target_date").agg(*errors)
    best = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("error"), F.lit(s).alias("strength")) for i, s in enumerate(STRENGTHS)]))["strength"]
    strengths = judged.select("target_date", best.alias("strength"))

    known = _known(seen, F.col("target_date")).join(F.broadcast(strengths), "target_date", "left")
    made = known.select("target_date", "movie_id", "last_value", _at(F.coalesce("strength", F.lit(0.0))).alias("forecast"))
    actual = history.select(F.col("snapshot_date").alias("target_date"), "movie_id", F.col("popularity").alias("actual"))
    return made.join(actual, ["target_date", "movie_id"], "left").select("target_date", "movie_id", "last_value", "forecast", "actual")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: movies with an actual value, and the mean absolute errors of forecast and last_value."""
    off = lambda column: F.avg(F.abs(F.col(column) - F.col("actual")))
    return forecasts.where("actual is not null").agg(F.count(F.lit(1)).alias("movies"), off("forecast").alias("forecast"), off("last_value").alias("last_value"))
