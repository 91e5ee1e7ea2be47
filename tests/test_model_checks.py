"""Labels with a horizon, input drift and the backtest, on made-up persons."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from encore.plans.backtest import backtest, backtest_report
from encore.plans.drift import input_drift
from encore.plans.features import repeat_within_horizon
from encore.plans.model import MODEL_INPUTS
from tests import builders as b

UTC = dt.timezone.utc


def test_repeat_within_horizon(spark):
    people = b.customers(spark, [("a1", "A", "x", "S"), ("a2", "A", "x", "S"), ("b1", "B", "x", "S"),
                                 ("c1", "C", "x", "S"), ("d1", "D", "x", "S")])
    bought = [("1", "a1", "2021-01-01"), ("2", "a2", "2021-06-30"), ("3", "b1", "2021-01-01"), ("4", "b1", "2021-07-01"),
              ("5", "c1", "2021-01-01"), ("5", "c1", "2021-01-01"), ("6", "d1", "2021-07-10"), ("7", "d1", "2021-07-11")]
    orders = b.orders(spark, [(o, a, "delivered", t, None) for o, a, t in bought]
                      + [("8", "c1", "canceled", "2021-02-01", None)])
    # 180 days after the first of January 2021 is the 30th of June.
    got = repeat_within_horizon(people, orders, dt.datetime(2021, 12, 31, tzinfo=UTC))
    assert {r[0]: r[2] for r in got.collect()} == {"A": 1, "B": 0, "C": 0}


def people(spark, rows):
    inputs = ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(rows, f"customer_unique_id string, first_order_date timestamp, is_repeat int, {inputs}")


def test_input_drift_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        bought = dt.datetime(2022, rng.randint(1, 4), 5, tzinfo=UTC)
        rows.append((f"p{i}", bought, 0, None if i % 7 == 0 else float(rng.randint(0, 3)), 1.0, rng.gauss(5, 2),
                     rng.gauss(bought.month, 1), float(bought.month > 2), rng.random()))
    got = {(r["month"].month, r["feature"]): r for r in
           input_drift(people(spark, rows), dt.datetime(2022, 3, 1, tzinfo=UTC)).collect()}
    assert len(got) == 12
    for (month, feature), r in got.items():
        column = 3 + MODEL_INPUTS.index(feature)
        base = np.array([round(x[column] or 0.0, 6) for x in rows if x[1].month < 3])
        new = np.array([round(x[column] or 0.0, 6) for x in rows if x[1].month == month])
        want = max(abs((new <= x).mean() - (base <= x).mean()) for x in np.concatenate([base, new]))
        assert (r["persons"], round(r["distance"], 9)) == (len(new), round(want, 9))
        assert abs(r["month_mean"] - new.mean()) < 1e-9 and abs(r["baseline_mean"] - base.mean()) < 1e-9
    alone = input_drift(people(spark, rows), dt.datetime(2021, 1, 1, tzinfo=UTC)).first()
    assert alone["distance"] is None and alone["baseline_mean"] is None


def test_backtest_learns_only_from_known_outcomes(spark, workdir):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        repeat = rng.randint(0, 1)
        rows.append((f"p{i}", dt.datetime(2021, 1 + i % 12, 1, tzinfo=UTC), repeat, float(repeat), *[rng.random()] * 5))
    scores = backtest(people(spark, rows), workdir, num_trees=10, max_depth=3)
    # Outcomes of January are known 180 days later, before the third quarter begins.
    late = {r[0] for r in rows if r[1].month >= 7}
    got = scores.collect()
    assert sorted(r["customer_unique_id"] for r in got) == sorted(late)
    mean = {label: np.mean([r["probability"] for r in got if r["is_repeat"] == label]) for label in (0, 1)}
    assert mean[1] > mean[0] + 0.3
    report = sorted(backtest_report(scores).collect())
    assert [r["quarter_start"].month for r in report] == [7, 10] and all(r["area_under_roc"] > 0.9 for r in report)
    assert backtest(people(spark, rows[:1]), f"{workdir}/none").count() == 0
