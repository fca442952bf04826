"""Ordered rule lists turned into CASE expressions (first match wins)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws, upper_trim

# Lead classes in report order.
LEAD_CLASS_ORDER = ["Caliente", "Tibio", "Frio", "Sin Respuesta", "Call center", "Sin clasificar",
                    "Descartado"]

# Response-time buckets in report order; the last one holds leads without minutes.
BUCKET_ORDER = ["< 30 min", "30-60 min", "1-2 horas", "2-4 horas", "> 4 horas", "Sin respuesta"]
# Upper bounds (exclusive, minutes) of the first five buckets.
BUCKET_BOUNDS = [30, 60, 120, 240]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_class(stage: Column | str, temperature: Column | str) -> Column:
    """Lead class from funnel stage and temperature (lower-cased, not trimmed).

    descartado -> Descartado; externo comercial -> Call center; warm/tibio ->
    Tibio; cold/frio -> Frio; hot/caliente -> Caliente; sin respuesta -> Sin
    Respuesta; anything else, null included -> Sin clasificar.
    """
    s, t = F.lower(_col(stage)), F.lower(_col(temperature))
    return (F.when(s == "descartado", "Descartado")
            .when(s == "externo comercial", "Call center")
            .when(t.isin("warm", "tibio"), "Tibio")
            .when(t.isin("cold", "frio"), "Frio")
            .when(t.isin("hot", "caliente"), "Caliente")
            .when(t == "sin respuesta", "Sin Respuesta")
            .otherwise("Sin clasificar"))


def response_bucket(minutes: Column | str) -> Column:
    """Bucket label of business minutes; null minutes -> 'Sin respuesta'."""
    m = _col(minutes)
    expr = F.when(m.isNull(), BUCKET_ORDER[-1])
    for bound, label in zip(BUCKET_BOUNDS, BUCKET_ORDER):
        expr = expr.when(m < bound, label)
    return expr.otherwise(BUCKET_ORDER[4])


def bucket_ord(bucket: Column | str) -> Column:
    """Position (1..6) of a bucket label in report order."""
    b = _col(bucket)
    expr = None
    for i, label in enumerate(BUCKET_ORDER, start=1):
        expr = F.when(b == label, i) if expr is None else expr.when(b == label, i)
    return expr.cast("int")


def class_ord(cls: Column | str) -> Column:
    """Position (1..7) of a lead class in report order."""
    c = _col(cls)
    expr = None
    for i, label in enumerate(LEAD_CLASS_ORDER, start=1):
        expr = F.when(c == label, i) if expr is None else expr.when(c == label, i)
    return expr.cast("int")


def display_name(first: Column | str, last: Column | str, chat_name: Column | str,
                 missing: str = "Sin nombre") -> Column:
    """First + last name trimmed; if empty, the chat name (even ''); else a constant."""
    full = trim_ws(F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                            F.coalesce(_col(last), F.lit(""))))
    return F.coalesce(F.nullif(full, F.lit("")), _col(chat_name), F.lit(missing))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace labels through a dictionary; labels not in it become null."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.create_map(*pairs)[_col(c)] if pairs else F.lit(None).cast("string")


def raw_model_label(model: Column | str, missing: str = "Sin modelo") -> Column:
    """Model without rules: trimmed raw text (case kept), or a constant when blank."""
    return F.coalesce(F.nullif(trim_ws(_col(model)), F.lit("")), F.lit(missing))


@dataclass(frozen=True)
class ModelRule:
    """One rule: kind is 'empty', 'equals', 'contains' or 'default'."""

    position: int
    kind: str
    patterns: tuple[str, ...]
    output: str


def _rule_condition(key: Column, rule: ModelRule) -> Column:
    if rule.kind == "empty":
        return key.isNull() | key.isin(list(rule.patterns)) if rule.patterns else key.isNull()
    if rule.kind == "equals":
        return key.isin(list(rule.patterns)) if rule.patterns else F.lit(False)
    if rule.kind == "contains":
        cond = F.lit(False)
        for p in rule.patterns:
            cond = cond | key.contains(p)
        return cond
    if rule.kind == "default":
        return F.lit(True)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def rule_list_case(key: Column, rules: Sequence[ModelRule]) -> Column:
    """CASE over one ordered rule list; null when no rule matches."""
    expr = None
    for rule in sorted(rules, key=lambda r: r.position):
        cond = _rule_condition(key, rule)
        expr = F.when(cond, rule.output) if expr is None else expr.when(cond, rule.output)
    return expr if expr is not None else F.lit(None).cast("string")


def model_from_rules(model: Column | str, brand: Column | str,
                     rules_by_brand: Mapping[str, Iterable[ModelRule]],
                     key: Column | None = None) -> Column:
    """Canonical model: ``k = upper(trim(model))`` run through the brand's rule list.

    ``rules_by_brand`` maps a brand to its ordered rules.  Rows of brands
    without rules get null.  Pass ``key`` (an already projected
    ``upper_trim(model)`` column) so the normalisation runs once per row.
    """
    key = upper_trim(model) if key is None else key
    b = _col(brand)
    expr = None
    for name in sorted(rules_by_brand):
        case = rule_list_case(key, list(rules_by_brand[name]))
        expr = F.when(b == name, case) if expr is None else expr.when(b == name, case)
    return expr if expr is not None else F.lit(None).cast("string")
