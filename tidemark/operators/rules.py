"""Rule-based risk flags, each with a human-readable reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, lit, replace, struct, when


@dataclass(frozen=True)
class Rule:
    """A threshold rule that sets ``flag`` when the column ``feature`` exceeds ``above``.

    ``{n}`` in ``reason`` is replaced with the feature's value, truncated to an integer.
    """

    feature: str
    flag: str
    reason: str
    above: float = 0

    def hit(self, columns: Sequence[str]) -> Column:
        """Return ``struct<flag, reason>`` if the rule fires, else null. A feature not in ``columns`` counts as zero."""
        value = f"coalesce(`{self.feature}`, 0)" if self.feature in columns else "0"
        reason = replace(lit(self.reason), lit("{n}"), expr(f"string(bigint({value}))"))
        exceeds_threshold = expr(f"{value} > {self.above}")
        return when(
            exceeds_threshold,
            struct(lit(self.flag).alias("flag"), reason.alias("reason")),
        )


# The default rules, in the order their flags appear in the output.
RULES = (
    Rule(
        "events_inside",
        "effort_inside_mpa",
        "{n} event(s) recorded inside a Marine Protected Area.",
    ),
    Rule(
        "gap_event_count",
        "gap_near_mpa",
        "{n} AIS disabling (gap) event(s) recorded near a Marine Protected Area.",
    ),
    Rule(
        "dark_then_reappear_count",
        "dark_then_reappear",
        "Went dark near a Marine Protected Area and reappeared nearby {n} time(s).",
    ),
    Rule(
        "encounter_count_inside",
        "encounter_inside_mpa",
        "{n} encounter event(s) (potential transshipment) recorded inside a Marine Protected Area.",
    ),
    Rule(
        "loitering_count_inside",
        "loitering_inside_mpa",
        "{n} loitering event(s) recorded inside a Marine Protected Area.",
    ),
)


def apply_rules(features: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the parallel arrays ``flags`` and ``reasons`` in rule order, empty if no rule fires.

    To add a custom rule, pass ``rules=(*RULES, Rule(...))``.
    """
    columns = features.columns
    hits = array(*(rule.hit(columns) for rule in rules)).cast(
        "array<struct<flag:string,reason:string>>"
    )
    return features.withColumn("hits", array_compact(hits)).select(
        *columns, expr("hits.flag AS flags"), expr("hits.reason AS reasons")
    )


def flagged(vessels: DataFrame) -> DataFrame:
    """Return the vessels with at least one flag, regardless of score."""
    return vessels.filter("size(flags) > 0")
