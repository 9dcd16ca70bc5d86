"""The command-line runner and the catalog of named queries."""

from __future__ import annotations

import inspect

from fleet_analytics.__main__ import main
from fleet_analytics.plans.catalog import named_queries


def test_catalog_holds_every_named_query():
    queries = named_queries()
    assert len(queries) >= 69
    for name, fn in queries.items():
        assert list(inspect.signature(fn).parameters) == ["spark", "folder"], name
        assert fn.__doc__, name


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "popular_vehicles" in out and "stream_daily_revenue" in out


def test_run_and_show(spark, small_dir, capsys):
    assert main(["vehicle_type_length", small_dir, "--show", "3"]) == 0
    assert "name_length" in capsys.readouterr().out
