"""Triage classes, legacy vital profiles, humidity labels and bands.

All are ``when`` chains: the first true condition wins and a comparison with
null is false, so a missing vital falls through to the next rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela import rules


def _chain(branches: list[tuple[Column, str]], default: str | None) -> Column:
    expr = None
    for cond, value in branches:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def severity_conditions(t: Column, o: Column) -> list[Column]:
    """Conditions of the nine triage classes, in priority order.

    ``t`` is the mean body temperature and ``o`` the mean SpO2.
    """
    mid_o = o.between(87, 91)
    return [
        o < 87,
        t > 39.5,
        (t <= 35) & (o >= 87) & (o < 90),
        (t > 38.5) & mid_o,
        (t > 38) & mid_o,
        t > 38,
        mid_o,
        t < 35.5,
    ]


def severity_label(t: Column, o: Column) -> Column:
    """Triage class label; 'Normal - Sem Alertas' when no rule fires."""
    labels = [label for label, _ in rules.SEVERITY_CLASSES]
    return _chain(list(zip(severity_conditions(t, o), labels[:-1])), labels[-1])


def severity_color(t: Column, o: Column) -> Column:
    """Hex colour of the triage class chosen by :func:`severity_label`."""
    colours = [colour for _, colour in rules.SEVERITY_CLASSES]
    return _chain(list(zip(severity_conditions(t, o), colours[:-1])), colours[-1])


def legacy_profile_conditions(t: Column, o: Column) -> list[Column]:
    """Conditions of the older six-class profile, in priority order."""
    return [
        t > 39,
        (t < 35.3) & (o < 94.5),
        (t > 37.8) & (o < 94.5),
        t > 37.8,
        o < 94.5,
    ]


def legacy_profile(t: Column, o: Column) -> tuple[Column, Column]:
    """(label, colour name) of the older six-class vital-sign profile."""
    conds = legacy_profile_conditions(t, o)
    labels = [x for x, _ in rules.LEGACY_PROFILE_CLASSES]
    colours = [c for _, c in rules.LEGACY_PROFILE_CLASSES]
    return (
        _chain(list(zip(conds, labels[:-1])), labels[-1]),
        _chain(list(zip(conds, colours[:-1])), colours[-1]),
    )


def humidity_label(h: Column) -> Column:
    """Over 60 above the limit, under 40 below it, otherwise within."""
    return (
        F.when(h > 60, rules.HUMIDITY_ABOVE)
        .when(h < 40, rules.HUMIDITY_BELOW)
        .otherwise(rules.HUMIDITY_WITHIN)
    )


def age_band(age: Column, null_as_other: bool = True) -> Column:
    """Age band label; negative ages are '60+' and so are null ages unless
    ``null_as_other`` is off, in which case a null age gives a null band."""
    expr = None
    for low, high, label in rules.AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(rules.AGE_BAND_OTHER)
    return expr if null_as_other else F.when(age.isNotNull(), expr)


def hour_band(hour: Column, style: str = "h-h") -> Column:
    """Half-open hour band of an hour 0-23.

    ``style='h-h'`` gives labels like ``6h-9h`` (plain hyphen) and a null hour
    falls into the last band; ``style='en'`` gives ``6–9h`` (en dash) and a
    null hour gives null.
    """
    edges = rules.HOUR_BAND_EDGES
    labels = [
        f"{a}h-{b}h" if style == "h-h" else f"{a}–{b}h" for a, b in zip(edges[:-1], edges[1:])
    ]
    expr = None
    for (a, b), label in zip(zip(edges[:-2], edges[1:-1]), labels[:-1]):
        cond = (hour >= a) & (hour < b)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if style == "h-h":
        return expr.otherwise(labels[-1])
    return expr.when(hour.isNotNull(), labels[-1])


def hour_band_labels(style: str = "h-h") -> list[str]:
    """All hour-band labels in order."""
    edges = rules.HOUR_BAND_EDGES
    if style == "h-h":
        return [f"{a}h-{b}h" for a, b in zip(edges[:-1], edges[1:])]
    return [f"{a}–{b}h" for a, b in zip(edges[:-1], edges[1:])]


def age_band_labels() -> list[str]:
    """All age-band labels in order."""
    return [label for _, _, label in rules.AGE_BANDS] + [rules.AGE_BAND_OTHER]
