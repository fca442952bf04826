"""Named reporting periods relative to an as-of date (both ends inclusive)."""

from __future__ import annotations

from datetime import date, timedelta

PRESETS = ["hoy", "ayer", "esta_semana", "semana_pasada", "ultimos_7", "este_mes", "mes_pasado",
           "ultimos_30", "ultimos_60", "ultimos_90", "este_trimestre", "trimestre_pasado", "este_anio",
           "anio_pasado"]


def _month_start(d: date) -> date:
    return d.replace(day=1)


def _add_months(d: date, n: int) -> date:
    m = d.month - 1 + n
    return date(d.year + m // 12, m % 12 + 1, 1)


def _quarter_start(d: date) -> date:
    return date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def period_bounds(preset: str, as_of: date) -> tuple[date, date]:
    """First and last local date of a named period."""
    t = as_of
    monday = t - timedelta(days=t.weekday())
    if preset == "hoy":
        return t, t
    if preset == "ayer":
        return t - timedelta(days=1), t - timedelta(days=1)
    if preset == "esta_semana":
        return monday, t
    if preset == "semana_pasada":
        return monday - timedelta(days=7), monday - timedelta(days=1)
    if preset == "ultimos_7":
        return t - timedelta(days=6), t
    if preset == "este_mes":
        return _month_start(t), t
    if preset == "mes_pasado":
        return _add_months(t, -1), _month_start(t) - timedelta(days=1)
    if preset in ("ultimos_30", "ultimos_60", "ultimos_90"):
        return t - timedelta(days=int(preset.split("_")[1]) - 1), t
    if preset == "este_trimestre":
        return _quarter_start(t), t
    if preset == "trimestre_pasado":
        q = _quarter_start(t)
        return _add_months(q, -3), q - timedelta(days=1)
    if preset == "este_anio":
        return date(t.year, 1, 1), t
    if preset == "anio_pasado":
        return date(t.year - 1, 1, 1), date(t.year - 1, 12, 31)
    raise ValueError(f"unknown period {preset!r}")


def check_period(start: date, end: date) -> None:
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")


def as_date(d) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))
