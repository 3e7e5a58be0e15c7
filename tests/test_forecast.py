"""The popularity forecast: better than repeating the last value, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.jobs import forecast_jobs as J

DAY = dt.date(2024, 3, 1)


def table(spark, series):
    rows = [(movie, DAY + dt.timedelta(days=n), value) for movie, values in series.items() for n, value in enumerate(values) if value != "gap"]
    return spark.createDataFrame(rows, "movie_id long, snapshot_date date, popularity double").repartition(3)


def test_trends_are_followed_only_as_far_as_they_held(spark):
    rising = {1: [10.0, 12.0, 14.0, 16.0, 18.0], 2: [5.0, None, 7.0, 8.0, 9.0], 3: [3.0, "gap", "gap", 3.0], 4: ["gap"] * 4 + [1.0], 5: [None] * 5}
    got = {(r.target_date.day, r.movie_id): (r.last_value, r.forecast, r.actual) for r in J.forecast(table(spark, rising)).collect()}
    assert got == {
        (5, 1): (16.0, 18.0, 18.0), (5, 2): (8.0, 9.0, 9.0), (5, 3): (3.0, 3.0, None),
        (6, 1): (18.0, 20.0, None), (6, 2): (9.0, 10.0, None), (6, 3): (3.0, 3.0, None), (6, 4): (1.0, 1.0, None),
    }
    turning = {n: [1.0, 5.0, 9.0, 9.0, 9.0 + n] for n in (1, 2)}  # the trend failed on the day before the target
    assert {r.forecast for r in J.forecast(table(spark, turning)).where(F.col("target_date") == dt.date(2024, 3, 5)).collect()} == {9.0}
    assert J.forecast(table(spark, {})).count() == 0


def test_later_snapshots_do_not_change_a_forecast(spark):
    series = {n: [float(n + d * (n % 3)) for d in range(6)] for n in range(1, 9)}
    changed = {n: [*values[:-1], 1000.0] for n, values in series.items()}
    last = lambda s: {(r.movie_id, r.forecast) for r in J.forecast(table(spark, s)).where(F.col("target_date") == dt.date(2024, 3, 6)).collect()}
    assert last(series) == last(changed)


def test_the_error_is_below_that_of_the_last_value(spark, data_root):
    errors = J.forecast_errors(J.popularity_forecast(spark, f"{data_root}/sf0.1")).first()
    assert errors.movies >= 200 and errors.forecast <= 0.9 * errors.last_value
    print(errors)
