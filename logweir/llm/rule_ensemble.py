"""Sparse rule ensemble (RuleFit), based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).

Shallow boosted trees generate candidate rules: each root-to-node path is a conjunction of threshold conditions. Lasso
logistic regression selects a small subset. The model is interpretable, and scoring runs as a single Spark expression
with no Python UDF.
"""

import json
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.operators.arguments import require_positive

LEARNING_RATE = 0.5
ROWS_PER_TREE = 4096
MAX_SWEEPS = 100
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``is_above``, otherwise ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self) -> Column:
        """Return the probability of label 1 as a Spark expression over columns named after the features."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.holds(F.col(condition.feature)) for condition in rule),
            )
            log_odds += F.when(predicate, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        data = json.loads(text)
        rules = (
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in data["rules"]
        )
        return cls(data["intercept"], tuple(rules))


@dataclass(frozen=True)
class EnsembleParams:
    """Hyperparameters for rule generation and selection. ``penalty`` is the L1 penalty on the mean log loss."""

    trees: int = 40
    depth: int = 3
    penalty: float = 5e-4
    seed: int = 0

    def __post_init__(self):
        require_positive(trees=self.trees, depth=self.depth, penalty=self.penalty)


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    params: EnsembleParams = EnsembleParams(),
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 ``labels``. If either class is missing, it has no rules and predicts the smoothed prior."""
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if labels.all() or not labels.any():
        return RuleEnsemble(prior, ())
    rules_by_mask = {}
    for rule in sorted(
        set(_generate_boosted_rules(features, labels, prior, params)),
        key=lambda rule: (len(rule), rule),
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    intercept, weights = _fit_lasso_logistic(
        [_evaluate_rule(rule, features) for rule in rules],
        labels,
        prior,
        params.penalty,
    )
    selected_rules = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(features[condition.feature]) for condition in rule),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    params: EnsembleParams,
) -> Iterator[Rule]:
    """Fit boosted trees to the residuals on random samples of rows and features, and yield each root-to-node path."""
    rng = np.random.default_rng(params.seed)
    log_odds = np.full(len(labels), prior)
    for _ in range(params.trees):
        residuals = labels - _sigmoid(log_odds)
        rows = rng.choice(len(labels), min(len(labels), ROWS_PER_TREE))
        names = rng.choice(
            sorted(features), math.ceil(len(features) * 2 / 3), replace=False
        ).tolist()
        for path, leaf_rows in _grow_tree(
            {name: features[name] for name in names}, residuals, rows, (), params.depth
        ):
            if path:
                log_odds[_evaluate_rule(path, features)] += (
                    LEARNING_RATE * residuals[leaf_rows].mean()
                )
                yield from (
                    tuple(sorted(path[: length + 1])) for length in range(len(path))
                )


def _grow_tree(
    features: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow a regression tree on ``rows`` and yield the path and row indices of each leaf."""
    gain = 0.0
    if len(path) < max_depth:
        (gain, threshold), name = max(
            (_find_best_split(values[rows], residuals[rows]), n)
            for n, values in features.items()
        )
    if gain < 1e-9:
        yield path, rows
        return
    for is_above in (False, True):
        split = Condition(name, is_above, threshold)
        yield from _grow_tree(
            features,
            residuals,
            rows[split.holds(features[name][rows])],
            (*path, split),
            max_depth,
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared error reduction and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_counts = np.flatnonzero(values[1:] != values[:-1]) + 1
    if not len(left_counts):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[left_counts - 1]
    gains = left_sums**2 * len(values) / (left_counts * (len(values) - left_counts))
    split_index = left_counts[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights for binary ``columns``, fitted by coordinate descent on deduplicated rows."""
    matrix = np.column_stack([labels == 1, np.ones(len(labels), bool), *columns])
    _, unique_rows, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True
    )
    targets, *active_rows = matrix[unique_rows].T
    active_rows = [np.flatnonzero(column) for column in active_rows]
    sample_weights = counts / len(labels)
    weights = [prior] + [0.0] * len(columns)
    log_odds = np.full(len(targets), prior)
    for _ in range(MAX_SWEEPS):
        max_step = 0.0
        for index, rows in enumerate(active_rows):
            probs = _sigmoid(log_odds[rows])
            hessian = sample_weights[rows] @ (probs * (1 - probs)) + 1e-9
            linear_term = weights[index] * hessian + sample_weights[rows] @ (
                targets[rows] - probs
            )
            new_weight = (
                math.copysign(
                    max(abs(linear_term) - (penalty if index else 0), 0), linear_term
                )
                / hessian
            )
            # Clip the Newton step, since the quadratic approximation is only accurate locally.
            step = float(min(max(new_weight - weights[index], -1), 1))
            weights[index] += step
            log_odds[rows] += step
            max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights[0], weights[1:]
