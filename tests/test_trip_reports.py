"""Reports that have no SQL to compare with, and trips made up for the cases that tables rarely hold."""

import random

import numpy as np
import pytest

from cabwise.plans import missing_tips, tract_rank
from cabwise.sources.tables import TRIP_SCHEMA, trips


def _trips(spark, rows):
    names = [field.name for field in TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], TRIP_SCHEMA)


def _exact_scores(flows, places, follow=0.85):
    index = {place: i for i, place in enumerate(places)}
    moves = np.zeros((len(places), len(places)))
    for origin, target, n in flows:
        moves[index[origin], index[target]] += n
    sums = moves.sum(axis=1, keepdims=True)
    moves = np.where(sums > 0, follow * moves / np.maximum(sums, 1) + (1 - follow) / len(places), 1 / len(places))
    system = np.vstack([moves.T - np.eye(len(places)), np.ones(len(places))])
    return dict(zip(places, np.linalg.lstsq(system, np.append(np.zeros(len(places)), 1), rcond=None)[0]))


@pytest.mark.parametrize("flows", [
    [],
    [(0, 0, 3)],
    [(0, 1, 5), (1, 0, 5), (2, 3, 1), (3, 2, 1), (4, 0, 2)],
    [(i, (i * 7 + j) % 20, 1 + i * j % 5) for i in range(18) for j in range(4)],
])
def test_flow_rank_equals_the_solved_equations(spark, flows):
    places = list(range(20))
    got = tract_rank.flow_rank(
        spark.createDataFrame(flows, "origin long, target long, n long"), spark.createDataFrame([(p,) for p in places], "place long")
    ).collect()
    want = _exact_scores(flows, places)
    assert sum(r.score for r in got) == pytest.approx(1)
    assert {r.place: r.score for r in got} == pytest.approx(want, rel=1e-4)


def test_flow_rank_without_places(spark):
    assert tract_rank.flow_rank(spark.createDataFrame([], "origin long, target long, n long"), spark.createDataFrame([], "place long")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filled_tips_are_close_to_known_ones(spark, data_dir, scale, tmp_path):
    rows = missing_tips.fill_missing_tips(spark, f"{data_dir}/{scale}", f"{tmp_path}/filled").toPandas()
    assert len(rows) == trips(spark, f"{data_dir}/{scale}").count()
    assert np.isfinite(rows["expected_tips"]).all() and (rows["expected_tips"] >= 0).all()
    known = rows.dropna(subset="tips")
    assert (known["filled_tips"] == known["tips"]).all()
    assert (rows.loc[rows["tips"].isna(), "filled_tips"] == rows.loc[rows["tips"].isna(), "expected_tips"]).all()
    error, plain = (known["expected_tips"] - known["tips"]).abs().mean(), (known["tips"] - known["tips"].median()).abs().mean()
    assert error <= plain / 2
    written = spark.read.parquet(f"{tmp_path}/filled/trips")
    assert set(TRIP_SCHEMA.fieldNames()) < set(written.columns)
    assert written.where("tips_estimated").count() == rows["tips"].isna().sum()


def test_a_tip_does_not_change_its_own_estimate(spark, tmp_path):
    # Made-up trips without totals, so that estimates come from other trips' tips alone.
    rows = [{"trip_id": f"t{i}", "payment_type": "Card", "fare": 10.0, "tips": 2.0 if i % 3 else float("nan")} for i in range(40)]
    rows += [{"trip_id": "x", "payment_type": None, "fare": None, "tips": None}]
    estimates = []
    for i, tip in enumerate([1.0, 900.0]):
        filled = missing_tips.fill_tips(_trips(spark, [*rows, {"trip_id": "own", "payment_type": "Card", "fare": 10.0, "tips": tip}]), f"{tmp_path}/{i}")
        estimates.append({r.trip_id: r.expected_tips for r in filled.collect()})
    assert estimates[0]["own"] == estimates[1]["own"] == 2.0
    assert estimates[0]["x"] == 2.0


def test_tips_without_any_known_one_are_filled_with_nothing(spark, tmp_path):
    filled = missing_tips.fill_tips(_trips(spark, [{"trip_id": "a", "fare": 5.0}]), f"{tmp_path}/none").collect()
    assert [(r.tips, r.tips_estimated) for r in filled] == [(0.0, True)]
