"""Column expressions shared by the operators."""

from pricelens.functions.columns import (
    DAILY_FILE_PATTERN,
    directory_day,
    directory_day_text,
    file_name,
    file_name_day,
    finite_positive,
    is_daily_file,
    month_key,
    round_half_even,
    safe_ratio,
    top_category_id,
    utc_day,
)

__all__ = [
    "DAILY_FILE_PATTERN",
    "directory_day",
    "directory_day_text",
    "file_name",
    "file_name_day",
    "finite_positive",
    "is_daily_file",
    "month_key",
    "round_half_even",
    "safe_ratio",
    "top_category_id",
    "utc_day",
]
