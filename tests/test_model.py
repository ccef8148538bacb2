"""The risk model: training table, split, held-out accuracy, persistence."""

import uuid

import pytest
from pyspark.sql import functions as F

from myoflow.model.risk_model import (
    load_or_train_model, score_risk, train_validation_split, training_table,
)
from myoflow.session import sub_dir
from myoflow.sources import read_table


@pytest.fixture(scope="module")
def ranges(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "feature_ranges")


@pytest.fixture(scope="module")
def trained(spark, ranges):
    location = sub_dir(spark, "test-models", uuid.uuid4().hex)
    model, source = load_or_train_model(spark, ranges, location)
    return model, source, location


def test_training_table_is_deterministic_and_in_range(spark, ranges):
    t = training_table(ranges).toPandas().sort_values("id").reset_index(drop=True)
    again = training_table(ranges.repartition(3)).toPandas().sort_values("id").reset_index(drop=True)
    assert len(t) == 3000 and t.id.tolist() == list(range(3000)) and t.equals(again)
    bounds = ranges.toPandas().set_index("feature")
    for f in bounds.index:
        assert (t[f] >= bounds.lo[f]).all() and (t[f] < bounds.hi[f]).all()
    rule = ((t.total_change >= 40) | (t.change_rate > 2)).map({True: 2, False: 0})
    rule[(rule == 0) & ((t.total_change >= 20) | (t.change_rate > 1.2))] = 1
    assert (rule == t.label).all()
    shares = t.label.value_counts(normalize=True)
    assert abs(shares[2] - 0.464) < 0.05 and abs(shares[1] - 0.30) < 0.05


def test_split_depends_only_on_id(spark, ranges):
    a = train_validation_split(training_table(ranges)).toPandas().set_index("id").split
    b = train_validation_split(training_table(ranges).repartition(5)).toPandas().set_index("id").split
    assert a.sort_index().equals(b.sort_index())
    assert 0.17 <= (a == "validation").mean() <= 0.23


def test_held_out_accuracy_and_probabilities(spark, ranges, trained):
    model, source, _ = trained
    assert source == "trained"
    val = train_validation_split(training_table(ranges)).where(F.col("split") == "validation")
    scored = score_risk(val, model).toPandas()
    assert (scored.risk_class == scored.label).mean() >= 0.95
    total = scored.prob_low + scored.prob_medium + scored.prob_high
    assert ((total - 1).abs() < 1e-9).all()
    probs = scored[["prob_low", "prob_medium", "prob_high"]].to_numpy()
    assert (probs.argmax(axis=1) == scored.risk_class).all()
    far = scored[((scored.total_change - 20).abs() >= 3) & ((scored.total_change - 40).abs() >= 3)
                 & ((scored.change_rate - 1.2).abs() >= 0.15) & ((scored.change_rate - 2).abs() >= 0.15)]
    assert (far.risk_class == far.label).all()


def test_saved_model_loads_and_scores_the_same(spark, ranges, trained):
    model, _, location = trained
    from myoflow.model import risk_model
    risk_model._SESSION_MODELS.clear()
    loaded, source = load_or_train_model(spark, ranges, location)
    assert source == "loaded"
    rows = training_table(ranges).limit(200)
    a = score_risk(rows, model).orderBy("id").toPandas()
    b = score_risk(rows, loaded).orderBy("id").toPandas()
    assert a[["risk_class", "prob_low", "prob_medium", "prob_high"]].equals(
        b[["risk_class", "prob_low", "prob_medium", "prob_high"]])
