"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from auditlake.functions.text import trim_text, upper_code, is_blank, word_tokens
from auditlake.functions.parse import try_date, try_score, utc_day
from auditlake.functions.categories import (
    normalise_rag, normalise_status, normalise_severity, normalise,
)
from auditlake.functions.risk import (
    reporting_date, days_open, is_overdue, in_lookback, band_condition,
    round_score, score_change, trend_direction,
)

__all__ = [
    "trim_text", "upper_code", "is_blank", "word_tokens",
    "try_date", "try_score", "utc_day",
    "normalise_rag", "normalise_status", "normalise_severity", "normalise",
    "reporting_date", "days_open", "is_overdue", "in_lookback", "band_condition",
    "round_score", "score_change", "trend_direction",
]
