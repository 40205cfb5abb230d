"""Row filters ordered to reject the most rows at the lowest cost. Rules are evaluated entirely in the JVM."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import pushdown_barrier


@dataclass(frozen=True, eq=False)
class FilterRule:
    """A named predicate. A row is rejected if ``rejects`` is true, and passes if it is false or null."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleProfile:
    """Statistics from a sample: ``nanoseconds`` spent per rule, and the count of ``rows`` per set of rejecting rules."""

    nanoseconds: Mapping[str, float]
    rows: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[FilterRule]) -> list[FilterRule]:
        """Order rules greedily by rejections per unit of cost, counting only the rows that pass all earlier rules.

        Ties, such as between rules that reject no additional rows, are broken by lowest cost and then by input order.
        """
        remaining_rules, row_counts, ordered_rules = list(rules), dict(self.rows), []

        def score_rule(rule: FilterRule) -> tuple[float, float]:
            cost = max(self.nanoseconds[rule.name], 1)
            return (
                sum(
                    count
                    for rejected_by, count in row_counts.items()
                    if rule.name in rejected_by
                )
                / cost,
                -cost,
            )

        while remaining_rules:
            best = max(remaining_rules, key=score_rule)
            remaining_rules.remove(best)
            ordered_rules.append(best)
            row_counts = {
                rejected_by: count
                for rejected_by, count in row_counts.items()
                if best.name not in rejected_by
            }
        return ordered_rules


def profile_rules(
    df: DataFrame, rules: Sequence[FilterRule], sample_size: int
) -> RuleProfile:
    """Evaluate all rules on about ``sample_size`` rows in a single job, timing each with the executor's clock."""
    now_ns = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    trials = [
        F.struct(
            now_ns.alias("begun"), rule.rejects.alias("rejects"), now_ns.alias("ended")
        )
        for rule in rules
    ]
    elapsed_ns = [
        F.sum(F.col("trials")[i].ended - F.col("trials")[i].begun)
        for i in range(len(rules))
    ]
    outcomes = (
        df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .select(pushdown_barrier(F.array(*trials)).alias("trials"))
        .groupBy("trials.rejects")
        .agg(F.count("*").alias("rows"), F.array(*elapsed_ns).alias("spent"))
        .collect()
    )
    row_counts: dict[frozenset[str], int] = {}
    for outcome in outcomes:
        rejected_by = frozenset(
            rule.name for rule, rejects in zip(rules, outcome.rejects) if rejects
        )
        row_counts[rejected_by] = row_counts.get(rejected_by, 0) + outcome.rows
    costs = {
        rule.name: sum(outcome.spent[i] for outcome in outcomes)
        for i, rule in enumerate(rules)
    }
    return RuleProfile(costs, row_counts)


def first_rejecting_rule(rules: Sequence[FilterRule]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Evaluation short-circuits at that rule."""
    return F.coalesce(*(F.when(rule.rejects, rule.name) for rule in rules))
