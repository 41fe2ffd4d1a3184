"""Column expressions shared by the jobs."""

from stockyard.functions.columns import (
    CURRENT_VALID_TO,
    days_between,
    in_year,
    in_year_ts,
    in_years,
    int_mean,
    int_mean_of,
    is_current,
    line_value,
    moment,
    money,
    trimmed_length,
)
from stockyard.functions.json import (
    json_doc,
    json_fragment,
    json_kind,
    json_string,
)

__all__ = [
    "CURRENT_VALID_TO",
    "days_between",
    "in_year",
    "in_year_ts",
    "int_mean_of",
    "in_years",
    "int_mean",
    "is_current",
    "json_doc",
    "json_fragment",
    "json_kind",
    "json_string",
    "line_value",
    "moment",
    "money",
    "trimmed_length",
]
