"""Column functions: text normalisation, JSON scalars, local time, business
calendars and rule lists.  All are built from Spark SQL expressions so they run
inside whole-stage code generation."""

from .json import json_field, json_valid, parse_payload
from .rules import (BUCKET_ORDER, LEAD_CLASS_ORDER, display_name, lead_class, model_from_rules,
                    response_bucket)
from .text import digits_only, lower_trim, trim_ws, upper_trim
from .time import (BusinessCalendar, business_minutes, local_midnight_utc, wall_clock,
                   weekday_name)

__all__ = [
    "json_field", "json_valid", "parse_payload",
    "BUCKET_ORDER", "LEAD_CLASS_ORDER", "display_name", "lead_class", "model_from_rules",
    "response_bucket",
    "digits_only", "lower_trim", "trim_ws", "upper_trim",
    "BusinessCalendar", "business_minutes", "local_midnight_utc", "wall_clock", "weekday_name",
]
