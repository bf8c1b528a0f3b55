"""Report semantics on four hand-built rows, ranges, ties and empty input."""

from __future__ import annotations

from datetime import date

import pytest

from pageledger.operators.filters import DayRange, exclude_filter, include_filter, resolve_range
from pageledger.operators.reports import breakdown, daily_trend, overview_panels
from pageledger.operators.hierarchy import tree_leaves, tree_nodes
from pageledger.sources.tables import PAGEVIEWS


@pytest.fixture(scope="module")
def four_rows(spark):
    def row(i, d, v, path, ref):
        return (i, d, v, path, ref, None, None, None, None, None, None, None, None)

    rows = [
        row(1, date(2024, 1, 1), 1, "/a/", None),
        row(2, date(2024, 1, 1), 1, "/b/", "g.example"),
        row(3, date(2024, 1, 1), 2, "/a/", "g.example"),
        row(4, date(2024, 1, 3), 1, "/a/", None),
    ]
    return spark.createDataFrame(rows, PAGEVIEWS)


def as_dict(df, key="value"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_pageviews_limit_keeps_total(four_rows):
    got = breakdown(four_rows, ["path"], "pv", 1).collect()
    assert [(r["value"], r["pv"], r["total"]) for r in got] == [("/a/", 3, 4)]


def test_visitors_total_is_distinct(four_rows):
    got = as_dict(breakdown(four_rows, ["path"], "uv", 10))
    assert {k: v["uv"] for k, v in got.items()} == {"/a/": 2, "/b/": 1}
    assert {v["total"] for v in got.values()} == {2}


def test_trend_zero_fills(spark, four_rows):
    span = DayRange(date(2024, 1, 1), date(2024, 1, 3))
    got = [r["uv"] for r in daily_trend(spark, four_rows, span, "uv").collect()]
    assert got == [2, 0, 1]


def test_exclude_keeps_nulls(four_rows):
    kept = exclude_filter(four_rows, [("referrer_domain", "g.example")])
    got = breakdown(kept, ["referrer_domain"], "pv", 10).collect()
    assert [(r["value"], r["pv"], r["total"]) for r in got] == [("(direct)", 2, 2)]


def test_include_two_values_of_one_dimension_is_empty(four_rows):
    kept = include_filter(four_rows, [("path", "/a/"), ("path", "/b/")])
    assert breakdown(kept, ["path"], "pv", 10).count() == 0


def test_include_label_text_matches_nothing(four_rows):
    assert include_filter(four_rows, [("referrer_domain", "(direct)")]).count() == 0
    assert include_filter(four_rows, [("referrer_domain", None)]).count() == 2


def test_unknown_dimension_is_an_error(four_rows):
    with pytest.raises(ValueError):
        include_filter(four_rows, [("colour", "red")])


def test_ranges():
    today = date(2024, 1, 31)
    assert resolve_range(today) == DayRange(date(2024, 1, 25), today)
    assert resolve_range(today, end=date(2024, 1, 10)) == DayRange(date(2024, 1, 4), date(2024, 1, 10))
    assert resolve_range(today, start=date(2024, 1, 20), end=date(2024, 1, 10)) == DayRange(date(2024, 1, 10), date(2024, 1, 10))
    assert resolve_range(today, start=date(2023, 1, 1)) == DayRange(date(2023, 7, 31), today)
    assert resolve_range(today, preset="last28") == DayRange(date(2024, 1, 4), today)


def test_overview_pct(four_rows):
    got = {(r["dimension"], r["value"]): r["pct"] for r in overview_panels(four_rows, ["path"]).collect()}
    assert got == {("path", "/a/"): 100.0, ("path", "/b/"): pytest.approx(100 / 3)}


def test_tree_parent_keeps_cut_children(spark):
    rows = [(i, date(2024, 1, 1), i, "/", None, None, "B", "v1" if i < 5 else "v2", None, None, None, None, None) for i in range(8)]
    rows += [(100, date(2024, 1, 1), 100, "/", None, None, "C", "v9", None, None, None, None, None)]
    pv = spark.createDataFrame(rows, PAGEVIEWS)
    nodes = {(r["depth"], r["k0"], r["k1"]): (r["value"], r["pct"]) for r in tree_nodes(pv, ["browser", "browser_version"], "pv", (1, 1)).collect()}
    assert nodes == {(0, "B", None): (8, 100.0), (1, "B", "v1"): (5, 62.5)}
    leaves = [(r["k0"], r["k1"], r["value"]) for r in tree_leaves(pv, ["browser", "browser_version"], "pv", (1, 1)).collect()]
    assert leaves == [("B", "v1", 5)]


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], PAGEVIEWS)
    assert breakdown(empty, ["path"], "pv", 10).count() == 0
    assert breakdown(empty, ["path"], "uv", 10).count() == 0
