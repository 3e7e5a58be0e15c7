"""Dimension tables bucketed by key: joined without moving stored rows, and read alike by later sessions."""

from __future__ import annotations

import re

from starload.operators.keys import new_rows
from starload.sources.warehouse import Warehouse


def _movies(spark, warehouse, ids):
    schema = warehouse.schema("movie")
    rows = spark.createDataFrame([(i,) for i in ids], "movie_id long")
    return rows.selectExpr(*[f.name if f.name == "movie_id" else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schema.fields])


def test_stored_rows_are_not_shuffled_for_new_keys(spark, tmp_path):
    warehouse = Warehouse(spark, root=str(tmp_path / "it's"), buckets=4)
    warehouse.create_all()
    warehouse.create_all()
    assert warehouse.count("movie") == 0
    warehouse.append("movie", _movies(spark, warehouse, range(100)))
    warehouse.append("movie", _movies(spark, warehouse, [*range(100, 150), None]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = new_rows(_movies(spark, warehouse, [3, 149, 150, 151, None]), warehouse.keys("movie"), ["movie_id"])
        assert sorted(r.movie_id or 0 for r in found.collect()) == [0, 150, 151]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan.split("Initial Plan")[0]
    assert "SortMergeJoin" in final and len(re.findall(r"Exchange hashpartitioning", final)) == 1
    assert "SelectedBucketsCount: 4 out of 4" in final
    # The files hold the rows whether or not a reader knows of the buckets.
    assert Warehouse(spark, root=warehouse.root).count("movie") == 151
