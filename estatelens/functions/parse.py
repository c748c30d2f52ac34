"""Lenient parsers for numbers, money and dates held as text.

Each parser returns null for text it cannot read instead of raising, and is
guarded by a regular expression first: Spark's own casts accept forms such as
``12d``, ``0x1p3`` or ``NaN`` that must count as unreadable here.

The parsers are written as Spark SQL expressions so that a whole reader
(several regular expressions and date forms) reaches the JVM as one
expression. They take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import (
    DECIMAL_TEXT,
    null_tokens,
    sql_clean_text,
    sql_name,
    sql_null_tokens,
    sql_strip,
    sql_string,
    strip_ws,
)

# Prices and areas are doubles, so that a number of any length is read.
MONEY_SQL = "DOUBLE"

# Date forms read from birth dates, in the order they are tried.
_BIRTH_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?$"

_TXN_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_TXN_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_TXN_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _spark_sql(c: str, builder) -> Column:
    if not isinstance(c, str):
        raise TypeError("pass a column name; readers are built as one SQL expression")
    return F.expr(builder(sql_name(c)))


# ---- SQL text builders ----------------------------------------------------------------


def sql_decimal_text(s: str, type_sql: str = MONEY_SQL) -> str:
    return f"(CASE WHEN {s} RLIKE {sql_string(DECIMAL_TEXT)} THEN try_cast({s} AS {type_sql}) END)"


def sql_money_text(x: str) -> str:
    return sql_strip(f"translate({sql_null_tokens(x)}, '$,', '')")


def sql_birth_date(s: str) -> str:
    tries = [
        f"CASE WHEN {s} RLIKE {sql_string(rx)} THEN try_to_date({s}, {sql_string(fmt)}) END"
        for rx, fmt in _BIRTH_FORMS
    ]
    parts = [f"CAST(regexp_extract({s}, {sql_string(_ISO_DATETIME)}, {i}) AS INT)" for i in range(1, 7)]
    iso = (
        f"CASE WHEN {s} RLIKE {sql_string(_ISO_DATETIME)} AND {parts[5]} < 60 "
        f"THEN to_date(try_make_timestamp_ntz({', '.join(parts)})) END"
    )
    return "coalesce(" + ", ".join(tries + [iso]) + ")"


def sql_transaction_time(s: str) -> str:
    def part(rx: str, i: int) -> str:
        return f"CAST(regexp_extract({s}, {sql_string(rx)}, {i}) AS INT)"

    day = f"try_make_timestamp_ntz({part(_TXN_DATE, 1)}, {part(_TXN_DATE, 2)}, {part(_TXN_DATE, 3)}, 0, 0, 0)"
    with_time = "try_make_timestamp_ntz(" + ", ".join(part(_TXN_DATETIME, i) for i in range(1, 7)) + ")"
    us_day = (
        f"try_make_timestamp_ntz({part(_TXN_US_DATE, 3)}, {part(_TXN_US_DATE, 1)}, {part(_TXN_US_DATE, 2)}, 0, 0, 0)"
    )
    return (
        "coalesce("
        f"CASE WHEN {s} RLIKE {sql_string(_TXN_DATE)} THEN {day} END, "
        f"CASE WHEN {s} RLIKE {sql_string(_TXN_DATETIME)} AND {part(_TXN_DATETIME, 6)} < 60 THEN {with_time} END, "
        f"CASE WHEN {s} RLIKE {sql_string(_TXN_US_DATE)} THEN {us_day} END)"
    )


# ---- Column API -----------------------------------------------------------------------


def clean_text(raw: Column | str) -> Column:
    """Missing tokens to null and outer white space removed: the input of every reader."""
    if isinstance(raw, str):
        return F.expr(sql_clean_text(sql_name(raw)))
    return strip_ws(null_tokens(raw))


def decimal_text(c: Column | str, dtype=MONEY_SQL) -> Column:
    """Read already-trimmed text that is plain decimal text, else null."""
    if isinstance(c, str):
        type_sql = dtype if isinstance(dtype, str) else dtype.simpleString()
        return F.expr(sql_decimal_text(sql_name(c), type_sql))
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def score_value(raw: str) -> Column:
    """Satisfaction score: trimmed decimal text as a double, else null."""
    return _spark_sql(raw, lambda x: sql_decimal_text(sql_clean_text(x), "DOUBLE"))


def money_text(raw: str) -> Column:
    """Price text with every ``$`` and ``,`` removed and outer white space stripped."""
    return _spark_sql(raw, sql_money_text)


def money_value(raw: str) -> Column:
    """Price text: drop every ``$`` and ``,``, trim, then read decimal text.

    ``$1,250,000.00``, `` $980,500 `` and ``-$5`` parse; ``USD 5``, ``€5``,
    ``(5)`` and ``on request`` do not.
    """
    return _spark_sql(raw, lambda x: sql_decimal_text(sql_money_text(x)))


def area_value(raw: str) -> Column:
    """Floor area: trimmed decimal text (``1,200`` and ``950 sqft`` are unreadable)."""
    return _spark_sql(raw, lambda x: sql_decimal_text(sql_clean_text(x)))


def birth_date(raw: str) -> Column:
    """Birth date: the first listed form that reads the trimmed text as a real date."""
    return _spark_sql(raw, lambda x: sql_birth_date(sql_clean_text(x)))


def birth_date_text(s: str) -> Column:
    """:func:`birth_date` of text already passed through :func:`clean_text`."""
    return _spark_sql(s, sql_birth_date)


def transaction_time(raw: str) -> Column:
    """Transaction date-time: ``yyyy-M-d``, ``yyyy-M-d H:m:s`` or ``M/d/yyyy``, else null."""
    return _spark_sql(raw, lambda x: sql_transaction_time(sql_clean_text(x)))


def transaction_time_text(s: str) -> Column:
    """:func:`transaction_time` of text already passed through :func:`clean_text`."""
    return _spark_sql(s, sql_transaction_time)
