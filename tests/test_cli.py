"""The command line's daily run, on the smallest tables."""

from __future__ import annotations

from starload.__main__ import main
from starload.session import run_dir
from starload.sources.warehouse import Warehouse


def test_daily_run_then_rerun_adds_nothing(spark, sf0001):
    root = f"{run_dir(spark, 'test-cli')}/star"
    main(["daily", "--tables", sf0001, "--warehouse", root, "--date", "2024-03-01"])
    wh = Warehouse(spark, root=root)
    first = {t: wh.count(t) for t in ("movie", "director", "date", "fact")}
    assert first["date"] == 1 and first["fact"] == first["movie"] > 0
    main(["daily", "--tables", sf0001, "--warehouse", root, "--date", "2024-03-01"])
    assert {t: wh.count(t) for t in first} == first
