"""Column-expression helpers shared by the operators and jobs.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from tessera.functions.dates import parse_day_month_year, to_day_month_year
from tessera.functions.numbers import exact_above_mean, round_half_up, station_number
from tessera.functions.text import city_key, concat_keeping_literals, person_key, trim_space

__all__ = [
    "city_key",
    "concat_keeping_literals",
    "exact_above_mean",
    "parse_day_month_year",
    "person_key",
    "round_half_up",
    "station_number",
    "to_day_month_year",
    "trim_space",
]
