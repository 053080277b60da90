"""The drowsiness rules as Spark predicates.

A reading is an alarm when any rule is true. Comparisons are exact on DECIMAL(38,9) values, and
SQL three-valued logic gives the intended null handling: a null field makes its own rule
not true (``coalesce(.., false)``) without hiding the other rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: str
    wire_field: str
    comparison: str  # ">", "<", "<=" or "is true"
    threshold: Decimal | None = None

    def test_sql(self, field: str | None = None) -> str:
        """SQL text of the bare test: true when the rule fires, NULL when its field is NULL."""
        c = f"`{field or self.wire_field}`"
        if self.comparison == "is true":
            return c
        if self.comparison not in (">", "<", "<=", ">="):
            raise ValueError(f"rule {self.rule_id}: unknown comparison {self.comparison!r}")
        return f"{c} {self.comparison} CAST('{Decimal(self.threshold)}' AS DECIMAL(38,9))"

    def sql(self, field: str | None = None) -> str:
        """SQL text that is true when the rule fires, never NULL."""
        return f"coalesce({self.test_sql(field)}, false)"

    def predicate(self, field: Column | str | None = None) -> Column:
        """True when the rule fires; never NULL."""
        if isinstance(field, Column):
            c = field
            if self.comparison == "is true":
                return F.coalesce(c, F.lit(False))
            bound = F.lit(self.threshold).cast("decimal(38,9)")
            test = {">": c > bound, "<": c < bound, "<=": c <= bound, ">=": c >= bound}[self.comparison]
            return F.coalesce(test, F.lit(False))
        return F.expr(self.sql(field))


# The seven standard drowsiness rules: id, wire field, comparison, bound.
STANDARD_RULES: tuple[Rule, ...] = (
    Rule("R1", "Parpadeo", ">", Decimal(17)),
    Rule("R2", "Inclinacion_cabeza", ">", Decimal(15)),
    Rule("R3", "Tiempo_conduccion", ">", Decimal(150)),
    Rule("R4", "Pulsacion", "<=", Decimal(65)),
    Rule("R5", "Tension_arterial", "<", Decimal(80)),
    Rule("R6", "Cambios_velocidad", "is true"),
    Rule("R7", "Correcciones_volante", "is true"),
)


def any_rule_sql(rules=STANDARD_RULES, field_names: dict[str, str] | None = None) -> str:
    names = field_names or {}
    return "(" + (" OR ".join(r.sql(names.get(r.wire_field, r.wire_field)) for r in rules) or "false") + ")"


def any_rule(rules=STANDARD_RULES, field_names: dict[str, str] | None = None) -> Column:
    """True when at least one rule fires. ``field_names`` maps wire names to other column names."""
    return F.expr(any_rule_sql(rules, field_names))


def alarm_filter(rules=STANDARD_RULES, field_names: dict[str, str] | None = None) -> Column:
    """The same test for use in a filter: the bare OR of the rule tests.

    A filter drops rows whose condition is NULL, so NULL fields behave exactly as in
    :func:`any_rule`; without the ``coalesce`` wrappers the comparisons can be pushed into a
    Parquet scan of a typed table.
    """
    names = field_names or {}
    return F.expr("(" + (" OR ".join(r.test_sql(names.get(r.wire_field, r.wire_field)) for r in rules) or "false") + ")")


def rule_labels(rules=STANDARD_RULES) -> Column:
    """Array of the ids of the rules that fire, in ascending id order (empty when none)."""
    ordered = sorted(rules, key=lambda r: r.rule_id)
    items = ", ".join(f"CASE WHEN {r.sql()} THEN '{r.rule_id}' END" for r in ordered)
    return F.expr(f"filter(array({items}), x -> x IS NOT NULL)")


def rules_from_table(settings: DataFrame) -> tuple[Rule, ...]:
    """Enabled rules from a settings table (rule_id, wire_field, comparison, threshold, enabled).

    For the live job, whose rules are part of its settings: the table is read once, when it starts.
    A rule that can never hold, on an unknown field or without its threshold, is left out.
    """
    rows = settings.filter(F.col("enabled")).select("rule_id", "wire_field", "comparison", "threshold").collect()
    fields = {r.wire_field for r in STANDARD_RULES}
    rules = []
    for r in rows:
        if r.comparison not in (">", "<", "<=", ">=", "is true"):
            raise ValueError(f"rule {r.rule_id}: unknown comparison {r.comparison!r}")
        if r.wire_field in fields and (r.comparison == "is true" or r.threshold is not None):
            rules.append(Rule(r.rule_id, r.wire_field, r.comparison, r.threshold))
    return tuple(sorted(rules, key=lambda r: r.rule_id))
