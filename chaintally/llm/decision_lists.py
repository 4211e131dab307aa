"""Decision lists, learned by sequential covering and applied as one Spark ``CASE`` expression.

Each rule is grown on two thirds of the examples, by adding the threshold with the highest FOIL
gain until it covers no negatives, and is then pruned on the remaining third (Cohen 1995). Covered
examples are removed, and the next rule is learned from the rest. Every step is a Spark aggregation
whose result size is independent of the number of examples.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    lit,
    log2,
    pmod,
    signum,
    when,
    xxhash64,
)

# Candidate thresholds lie between log-scale bins about 4% wide; values near zero share a bin.
_BINS_PER_DOUBLING = 16
_MIN_STEP = 1e-3


@dataclass(frozen=True)
class Condition:
    """A predicate that tests whether a feature is above or below a threshold."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<'} {self.threshold}"

    def holds(self) -> Column:
        """Return a boolean expression comparing the feature column with the threshold."""
        value = col(self.feature)
        return value > self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        """Return an expression that is true where the feature columns satisfy every condition."""
        return reduce(
            and_, (condition.holds() for condition in self.conditions), lit(True)
        )


@dataclass(frozen=True)
class DecisionList:
    """A list of rules evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the SQL text of each row's first matching rule, or null if none matches."""
        cases = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(rule.holds(), str(rule))
        return cases


def _choose_round_threshold(low: float, high: float) -> float:
    """Return a number with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 8
    )


def _iter_candidate_splits(
    bins: Sequence[Row],
) -> Iterator[tuple[float, int, Condition]]:
    """Yield (FOIL gain, gap width, condition) for each positive-gain split of a feature's bins."""
    n_pos = sum(bucket.wanted for bucket in bins)
    n_rows = sum(bucket.rows for bucket in bins)
    pos_below = rows_below = 0
    for low, high in pairwise(bins):
        pos_below = pos_below + low.wanted
        rows_below = rows_below + low.rows
        sides = (False, pos_below, rows_below), (
            True,
            n_pos - pos_below,
            n_rows - rows_below,
        )
        for above, true_pos, covered in sides:
            if true_pos * n_rows > n_pos * covered:
                condition = Condition(
                    low.feature, above, _choose_round_threshold(low.most, high.least)
                )
                gain = true_pos * math.log(true_pos * n_rows / (n_pos * covered))
                yield gain, high.bin - low.bin, condition


def _find_best_condition(
    examples: DataFrame, features: Sequence[str]
) -> Condition | None:
    """Return the condition with the highest gain, if any, breaking ties by the widest gap."""
    value = col("value")
    bin_index = signum(value) * ceil(
        _BINS_PER_DOUBLING * log2(1 + F.abs(value) / _MIN_STEP)
    )
    bins = (
        examples.unpivot("wanted", list(features), "feature", "value")
        .groupBy("feature", bin_index.alias("bin"))
        .agg(
            count_if("wanted").alias("wanted"),
            count("*").alias("rows"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .collect()
    )
    by_feature = groupby(sorted(bins), attrgetter("feature"))
    splits = [
        split
        for _, group in by_feature
        for split in _iter_candidate_splits(list(group))
    ]
    return max(splits, key=lambda split: split[:2])[2] if splits else None


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        if not (
            condition := _find_best_condition(examples.where(rule.holds()), features)
        ):
            break
        rule = Rule((*rule.conditions, condition))
    return rule


def _compute_coverage(
    examples: DataFrame, rules: Sequence[Rule]
) -> list[tuple[int, int]]:
    """Count the positive and negative examples covered by each rule."""
    is_positive = col("wanted")
    counts = (
        array(
            count_if(rule.holds() & is_positive), count_if(rule.holds() & ~is_positive)
        )
        for rule in rules
    )
    return [tuple(pair) for pair in examples.agg(*counts).collect()[0]]


def _prune_rule(rule: Rule, examples: DataFrame, error_cost: float) -> Rule:
    """Return the prefix of the rule that scores best on the holdout examples.

    Ties go to the shortest prefix. If no prefix scores above zero, the rule is left unpruned.
    """
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    scores = [
        pos - error_cost * neg for pos, neg in _compute_coverage(examples, prefixes)
    ]
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else rule


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that match the examples whose boolean label column ``wanted`` is true.

    Features must be non-null numeric columns and should be materialized, as every step scans them.
    Rules are limited to ``max_conditions`` for readability. Learning stops at the first rule with
    precision below ``min_precision``, or with fewer true positives than ``min_support`` or 0.1% of
    the examples, whichever is larger. Single-class input produces no rules.
    """
    min_support = max(min_support, examples.count() // 1000)
    error_cost = min_precision / (1 - min_precision)
    is_holdout = pmod(xxhash64(*features), 3) == 0
    rules: tuple[Rule, ...] = ()
    while True:
        remaining = examples.where(DecisionList(rules).first_match().isNull())
        rule = _grow_rule(remaining.where(~is_holdout), features, max_conditions)
        if not rule.conditions:
            return DecisionList(rules)
        rule = _prune_rule(rule, remaining.where(is_holdout), error_cost)
        ((true_pos, false_pos),) = _compute_coverage(remaining, [rule])
        if true_pos < min_support or true_pos < min_precision * (true_pos + false_pos):
            return DecisionList(rules)
        rules = (*rules, rule)
