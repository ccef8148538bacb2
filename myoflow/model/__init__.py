"""The three-class fatigue risk model (MLlib random forest) and its scorers."""

from myoflow.model.risk_model import (
    ForestParams, load_or_train_model, model_scorer, rule_scorer, score_risk,
    train_risk_model, train_validation_split, training_table,
)

__all__ = ["ForestParams", "load_or_train_model", "model_scorer", "rule_scorer", "score_risk",
           "train_risk_model", "train_validation_split", "training_table"]
