"""Column expressions shared by the jobs: text parsing and club-name rules."""

from touchline.functions.names import TEAM_ALIASES, standardize_team
from touchline.functions.text import (
    attendance_from_text,
    count_from_text,
    date_from_text,
    decimal_from_text,
    is_bad_date_text,
    is_bad_goal_text,
)

__all__ = [
    "TEAM_ALIASES",
    "standardize_team",
    "attendance_from_text",
    "count_from_text",
    "date_from_text",
    "decimal_from_text",
    "is_bad_date_text",
    "is_bad_goal_text",
]
