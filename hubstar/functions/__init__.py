"""Column expressions shared by the jobs: timestamps, repositories, text."""

from hubstar.functions.timestamps import (
    hours_between, month_start, parse_utc, utc_date_of_text, utc_date_of_timestamp, week_monday,
)
from hubstar.functions.urls import repo_of

__all__ = [
    "hours_between", "month_start", "parse_utc", "repo_of", "utc_date_of_text",
    "utc_date_of_timestamp", "week_monday",
]
