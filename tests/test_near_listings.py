"""Listings of the same unit are found by all their matches, however many lines a building has."""

from __future__ import annotations

import random
from decimal import Decimal

from estatelens.operators.near_listings import near_duplicate_lines
from estatelens.plans import quality_jobs
from tests.oracle import assert_same

COLUMNS = "line_id bigint, agency string, tower string, unit_category string, sale_price string, floor_area_sqft string"


def _groups(rows, tolerance=Decimal("0.01")):
    """Groups by comparing all pairs of ``(line, tower, category, price, area)``."""
    group = {x[0]: x[0] for x in rows}

    def near(x, y):
        return min(x, y) >= (1 - tolerance) * max(x, y)

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for at, a in enumerate(rows):
        for b in rows[:at]:
            if a[1:3] == b[1:3] and near(a[3], b[3]) and near(a[4], b[4]):
                low, high = sorted((root(a[0]), root(b[0])))
                group[high] = low
    roots = [root(x[0]) for x in rows]
    return {(x[0], r, roots.count(r)) for x, r in zip(rows, roots, strict=True) if roots.count(r) > 1}


def _found(spark, rows, **options):
    texts = [(x[0], None, x[1], x[2], str(x[3]), str(x[4])) for x in rows]
    return {tuple(x) for x in near_duplicate_lines(spark.createDataFrame(texts, COLUMNS), **options).collect()}


def test_registered_job_matches_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(quality_jobs.near_duplicate_listings(spark, folder), quality_jobs.NEAR_DUPLICATE_LISTINGS_SQL, folder)


def test_groups_equal_those_of_all_pairs(spark):
    # Made-up prices and areas, sparse enough that many lines just miss each other.
    draw = random.Random(5)
    rows = [
        (n, f"Tower {n % 2}", "Villa", Decimal(draw.randrange(90_000, 110_000)), Decimal(draw.randrange(9_000, 11_000)) / 10) for n in range(600)
    ]
    expected = _groups(rows)
    assert 20 < len({x[1] for x in expected}) and len(expected) < 600
    assert _found(spark, rows) == expected
    wider = Decimal("0.002")
    assert _found(spark, rows, tolerance=wider) == _groups(rows, wider)


def test_limits_chains_and_spellings(spark):
    rows = [
        (1, "Tower 1", "Villa", "990", "1000"),
        (2, " TOWER 1", "villa", "$1,000.00", "990.0"),  # exactly 1% apart from the first on both sides
        (3, "Tower 1", "Villa", "1010", "990"),  # linked by the second only
        (4, "Tower 2", "Villa", "989.99", "1000"),
        (5, "Tower 2", "Villa", "1000", "1000"),  # just more than 1% apart
        (6, "Tower 1", "Office", "990", "1000"),
        (7, None, "Villa", "990", "1000"),
        (8, None, "Villa", "990", "1000"),
        (9, "  ", "Villa", "990", "1000"),
        (10, "  ", "Villa", "990", "1000"),
        (11, "Tower 3", "Villa", "0", "1000"),
        (12, "Tower 3", "Villa", "0", "1000"),
        (13, "Tower 3", "Villa", "on request", None),
        (14, "Tower 4", "Villa", "1e3", "5"),
        (15, "Tower 4", "Villa", "77", "1,204"),
        (16, "Tower 4", "Villa", "77.0", "1204"),
    ]
    assert _found(spark, rows) == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (15, 15, 2), (16, 15, 2)}
    assert _found(spark, []) == set()
