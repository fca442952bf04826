"""Local wall clocks and business-calendar minutes.

Instants are ``TIMESTAMP`` values read in a UTC session.  Local times are
``TIMESTAMP_NTZ`` wall clocks of a named IANA zone (the zone may be a column,
so every brand keeps its own zone inside one job).

Business minutes are computed in closed form from integer epoch minutes and
day numbers: the first and last day are clamped to the opening hours and the
whole days between contribute ``open minutes x number of working weekdays``.
No per-day array is built, so the cost per row does not grow with the gap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """Wall clock (TIMESTAMP_NTZ) of an instant in a zone; session zone must be UTC.

    ``zone`` is a zone name (str) or a Column holding zone names.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.from_utc_timestamp(_col(ts), zone_col).cast("timestamp_ntz")


def local_midnight_utc(day: Column, zone: Column | str) -> Column:
    """Instant (TIMESTAMP) of 00:00 local time of a date in a zone."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_utc_timestamp(day.cast("timestamp"), zone_col)


def weekday_name(local: Column | str) -> Column:
    """English full weekday name of a local date or wall clock ("Monday")."""
    return F.date_format(_col(local), "EEEE")


def _epoch_seconds(ntz: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ntz)


@dataclass(frozen=True)
class BusinessCalendar:
    """Working weekdays (ISO numbers, Monday = 1) and daily opening hours.

    ``open_minute`` and ``close_minute`` are minutes after local midnight
    (08:00 = 480, 18:00 = 1080; 1440 closes at midnight).  No holidays.
    """

    weekdays: frozenset[int] = field(default_factory=lambda: frozenset({1, 2, 3, 4, 5}))
    open_minute: int = 8 * 60
    close_minute: int = 18 * 60

    def __post_init__(self):
        if not self.weekdays or not set(self.weekdays) <= set(range(1, 8)):
            raise ValueError("weekdays must be a non-empty subset of 1..7")
        if not 0 <= self.open_minute <= self.close_minute <= 1440:
            raise ValueError("need 0 <= open_minute <= close_minute <= 1440")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_weekday(day: str) -> str:
    # Day 0 (1970-01-01) was a Thursday (ISO 4).
    return f"(pmod({day} + 3, 7) + 1)"


def _sql_count_workdays(first: str, last: str, cal: "BusinessCalendar") -> str:
    """Working days in [first, last] (0 when last < first), one term per weekday."""
    terms = [f"greatest(0L, floor(({last} - {first} - pmod({wd} - {_sql_weekday(first)}, 7)) / 7) + 1)"
             for wd in sorted(cal.weekdays)]
    return "(" + " + ".join(terms) + ")"


def _sql_minutes(a: str, b: str, cal: "BusinessCalendar") -> str:
    """SQL text of the closed form for NTZ wall-clock expressions a and b."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    ma = f"floor(timestampdiff(SECOND, {epoch}, {a}) / 60)"
    mb = f"floor(timestampdiff(SECOND, {epoch}, {b}) / 60)"
    da = f"floor(timestampdiff(SECOND, {epoch}, {a}) / 86400)"
    db = f"floor(timestampdiff(SECOND, {epoch}, {b}) / 86400)"
    o, c = cal.open_minute, cal.close_minute
    days = sorted(cal.weekdays)
    work = lambda d: f"{_sql_weekday(d)} in ({', '.join(map(str, days))})"
    same_day = f"greatest(0L, least({mb}, {da} * 1440 + {c}) - greatest({ma}, {da} * 1440 + {o}))"
    first_day = f"if({work(da)}, greatest(0L, {da} * 1440 + {c} - greatest({ma}, {da} * 1440 + {o})), 0L)"
    last_day = f"if({work(db)}, greatest(0L, least({mb}, {db} * 1440 + {c}) - ({db} * 1440 + {o})), 0L)"
    middle = f"{c - o}L * {_sql_count_workdays(f'({da} + 1)', f'({db} - 1)', cal)}"
    return (f"cast(case when {a} is null or {b} is null or {db} < {da} "
            f"or {_sql_count_workdays(da, db, cal)} = 0 then null "
            f"when {da} = {db} then {same_day} "
            f"else {first_day} + {middle} + {last_day} end as bigint)")


def business_minutes(start: str, end: str, calendar: BusinessCalendar | None = None) -> Column:
    """Business minutes between two local wall-clock columns (TIMESTAMP_NTZ, names).

    For every working date d from date(start) to date(end): minute boundaries
    crossed from max(start, d open) to min(end, d close), at least 0; summed.
    Null when either end is null or no working date lies in the range.  The
    expression is generated as SQL text (one call into the JVM) and is
    evaluated row by row without arrays; valid for instants after 1970.
    """
    return F.expr(_sql_minutes(_q(start), _q(end), calendar or BusinessCalendar()))


def with_business_minutes(df, start: str, end: str, out: str, calendar: BusinessCalendar | None = None):
    """Add column ``out`` = business minutes from column ``start`` to column ``end``."""
    return df.withColumn(out, business_minutes(start, end, calendar))


def business_deadline(start: str, minutes: int, calendar: BusinessCalendar | None = None) -> Column:
    """The first wall clock more than ``minutes`` business minutes after column ``start`` (TIMESTAMP_NTZ).

    Inverse of ``business_minutes`` (which counts 0 here where no working date
    lies between): an end is within the limit exactly if it is earlier than the
    deadline.  Working days are numbered from a Monday, so that the open minutes
    since then tell the day and minute in one division.
    """
    cal = calendar or BusinessCalendar()
    days, length = sorted(cal.weekdays), cal.close_minute - cal.open_minute
    if not length:
        return F.lit(None).cast("timestamp_ntz")
    epoch = "TIMESTAMP_NTZ'1970-01-05 00:00:00'"  # a Monday
    minute = f"floor(timestampdiff(SECOND, {epoch}, {_q(start)}) / 60)"
    day = f"floor(timestampdiff(SECOND, {epoch}, {_q(start)}) / 86400)"
    weekday = f"(pmod({day}, 7) + 1)"
    is_open = f"{weekday} in ({', '.join(map(str, days))})"
    earlier = " + ".join(f"if({weekday} > {d}, 1, 0)" for d in days)
    today = f"if({is_open}, greatest(0, least({minute} - {day} * 1440 - {cal.open_minute}, {length})), 0)"
    used = f"(({len(days)} * floor({day} / 7) + {earlier}) * {length} + {today} + {minutes})"
    number = f"floor({used} / {length})"
    date = f"(7 * floor({number} / {len(days)}) + element_at(array({', '.join(str(d - 1) for d in days)}), cast(pmod({number}, {len(days)}) as int) + 1))"
    return F.expr(f"{epoch} + make_dt_interval(cast({date} as int), 0, cast({cal.open_minute} + pmod({used}, {length}) + 1 as int))")
