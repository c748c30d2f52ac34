"""Column expressions: text cleaning, lenient parsing, rounding and formatting."""
from estatelens.functions.parse import (
    area_value,
    birth_date,
    decimal_text,
    money_value,
    score_value,
    transaction_time,
)
from estatelens.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    clean_label,
    clean_upper,
    is_missing_token,
    null_tokens,
    strip_ws,
    title_runs,
)

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "area_value",
    "birth_date",
    "clean_label",
    "clean_upper",
    "decimal_text",
    "is_missing_token",
    "money_value",
    "null_tokens",
    "score_value",
    "strip_ws",
    "title_runs",
    "transaction_time",
]
