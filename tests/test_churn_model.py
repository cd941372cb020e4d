"""The churn model's quality on snapshots it has not seen, and its report."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlake import jobs
from churnlake.plans import refresh
from churnlake.plans.tables import Layout, read_stored
from tests.conftest import data_dir


def test_backtest_beats_the_base_rate(spark, tmp_path):
    layout = Layout(str(tmp_path))
    scored = jobs.churn_model_backtest(spark, str(data_dir() / "sf0.01"), layout=layout)
    rows = scored.toPandas()
    assert not rows.duplicated(["provider_id", "snapshot_date"]).any()
    assert rows["churn_probability"].between(0, 1).all()
    quality = read_stored(spark, layout, "churn_model_quality").collect()
    assert {r.snapshot_date for r in quality} == set(rows["snapshot_date"])
    share = rows["churn_label"].mean()
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert sum(r.log_loss * r.rows for r in quality) / len(rows) < constant
    for r in quality:
        one = rows[rows["snapshot_date"] == r.snapshot_date]
        churned, stayed = (one.loc[one["churn_label"] == k, "churn_probability"].to_numpy() for k in (1, 0))
        won = (churned[:, None] > stayed).sum() + (churned[:, None] == stayed).sum() / 2
        assert r.area_under_roc == pytest.approx(won / (len(churned) * len(stayed)), abs=0.01)
        assert r.area_under_roc > 0.6


def test_scoring_loads_the_landing_once(spark, tiny, monkeypatch):
    staged, stage = [], refresh.stage_landing
    monkeypatch.setattr(refresh, "stage_landing", lambda *args, **only: staged.append(1) or stage(*args, **only))
    assert jobs.churn_scores(spark, tiny).count() > 0
    assert len(staged) == 1
