"""Edge cases of the column rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.functions import (
    area_value,
    birth_date,
    clean_label,
    clean_upper,
    money_value,
    score_value,
    transaction_time,
)
from estatelens.operators import cleaning, features


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr("x")).collect()]


def test_title_case_runs(spark):
    got = _one(spark, [" USA ", "walk-in", "o'neil", "2nd st", "  ", "\tsão paulo　", "NA", None], clean_label)
    assert got == ["Usa", "Walk-In", "O'Neil", "2Nd St", "", "São Paulo", None, None]


def test_gender_upper(spark):
    assert _one(spark, [" f ", "unknown", None, "\tMale"], clean_upper) == ["F", "UNKNOWN", None, "MALE"]


def test_money(spark):
    got = _one(spark, [" $1,250.50 ", "-$5", "(5)", "12d", "USD 5", "€5", "$,$", "$ 980500.00", "nan"], money_value)
    assert [None if g is None else float(g) for g in got] == [1250.5, -5.0, None, None, None, None, None, 980500.0, None]


def test_area_and_score(spark):
    assert [None if v is None else float(v) for v in _one(spark, ["850", "1204.5", "1,200", "950 sqft", "0"], area_value)] == [
        850.0,
        1204.5,
        None,
        None,
        0.0,
    ]
    assert _one(spark, ["4", " 3.5", "5d", "0x1p3", "NaN", "unrated", "+2"], score_value) == [4.0, 3.5, None, None, None, None, 2.0]


def test_birth_dates(spark):
    got = _one(
        spark,
        ["1980-03-04", "03/04/1980", "3-4-1980", "1980/3/4", "1980-03-04T00:00:00", "2/30/1980", "1/10/78", "04.03.1980", " 1980-03-04 "],
        birth_date,
    )
    d = dt.date(1980, 3, 4)
    assert got == [d, d, d, d, d, None, None, None, d]


def test_transaction_times(spark):
    got = _one(spark, ["2019-05-31", "2015-09-29 07:21:00", "2/24/2024", "pending", "2/30/2024"], transaction_time)
    assert got == [
        dt.datetime(2019, 5, 31),
        dt.datetime(2015, 9, 29, 7, 21),
        dt.datetime(2024, 2, 24),
        None,
        None,
    ]


def test_first_row_and_median_imputation(spark):
    raw = spark.createDataFrame(
        [(1, "a", "1"), (2, "a", "5"), (3, "b", "4"), (4, "c", None), (5, None, "2"), (6, None, "3")],
        "row_order long, client_id string, satisfaction_score string",
    )
    kept = cleaning.first_row_per_client(raw)
    assert sorted(r["row_order"] for r in kept.collect()) == [1, 3, 4, 5]
    scored = kept.select("row_order", score_value("satisfaction_score").alias("satisfaction_score"))
    got = {r["row_order"]: r["satisfaction_score"] for r in cleaning.impute_score(scored).collect()}
    assert got == {1: 1.0, 3: 4.0, 4: 2.0, 5: 2.0}


def test_age_clip_and_impute(spark):
    df = spark.createDataFrame(
        [(dt.date(1984, 1, 1),), (dt.date(2020, 1, 1),), (dt.date(1900, 1, 1),), (None,)], "dob date"
    )
    aged = df.select(cleaning.clipped_age("dob").alias("age"))
    got = [r["age"] for r in cleaning.impute_age(aged).collect()]
    assert got[1:3] == [18.0, 100.0]
    assert got[0] == pytest.approx(40.0, abs=1e-3)
    assert got[3] == pytest.approx(got[0])


def test_rollup_of_sold_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "X", "100", "10", "Sold", "office"),
            (2, "X", "300", "90", " sold ", "apartment"),
            (3, "X", None, None, "SOLD", "office"),
            (4, "X", "999", "1", "Sold Out", "villa"),
            (None, "X", "50", None, "Sold", None),
        ],
        "listing_id long, client_ref string, sale_price string, floor_area_sqft string, listing_status string, unit_category string",
    )
    r = cleaning.buyer_rollup(lines).first()
    assert (r["num_properties"], r["total_investment"], r["max_sale_price"]) == (3, 450.0, 300.0)
    assert r["avg_sale_price"] == pytest.approx(150.0)
    assert r["avg_floor_area"] == pytest.approx(50.0)
    assert r["unit_categories"] == "Apartment,Office"


def test_scaling_and_one_hot(spark):
    master = spark.createDataFrame(
        [(1.0, "a"), (3.0, "b")], "age double, client_type string"
    )
    for c in features.NUMERIC_FEATURES[1:]:
        master = master.withColumn(c, F.lit(7.0))
    for c in ("region", "referral_channel", "country", "acquisition_purpose", "gender"):
        master = master.withColumn(c, F.lit("v"))
    state = features.FeatureState.from_state_table(features.fit_feature_state(master))
    assert state.means[0] == 2.0 and state.scales[0] == 1.0 and state.scales[1] == 1.0
    probe = master.unionByName(master.limit(1).withColumn("client_type", F.lit("z")))
    rows = [r["features"] for r in features.with_features(probe, state).collect()]
    assert [r[0] for r in rows] == [-1.0, 1.0, -1.0]
    assert [r[10:12] for r in rows] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_mode_ties_go_to_the_smallest_value(spark):
    from estatelens.operators.reports import top_value

    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "v string")
    assert df.agg(top_value("v")).first()[0] == "a"


def test_drilldown_of_an_empty_segment(spark):
    from estatelens.operators import reports

    cols = "segment_name string, age double, total_investment double, satisfaction_score double, is_investor int, loan_applied_flag int, country string, region string, referral_channel string"
    rows = [("Global Investors", 40.0, 100.0, 3.0, 1, 0, "Usa", "Lake Vale", "Website")]
    df = spark.createDataFrame(rows, cols)
    empty = reports.segment_drilldown(reports.in_segment(df, "Luxury Investors"), "Luxury Investors").first()
    assert empty["buyers"] == 0 and empty["avg_age"] is None
    assert (empty["top_country"], empty["top_region"], empty["top_referral"]) == ("N/A", "N/A", "N/A")
    text = reports.segment_drilldown_text(reports.segment_drilldown(reports.in_segment(df, "Luxury Investors"), "Luxury Investors"))
    assert text.count() == 0
    full = reports.segment_drilldown_text(reports.segment_drilldown(reports.in_segment(df, "Global Investors"), "Global Investors")).first()
    assert (full["buyers_text"], full["avg_investment_text"], full["pct_investment_text"]) == ("1", "$100", "100.0%")
