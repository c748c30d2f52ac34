"""SQL text for the reference queries that the tests run in DuckDB.

Each job module keeps, next to its Spark code, a plain SQL statement stating
what the job returns. These helpers render the shared cleaning rules (missing
tokens, white space, title case, number and date forms) as SQL expressions
from the same constants the Spark code uses, so both sides follow one rule.
"""

from __future__ import annotations

from estatelens.functions.text import MISSING_TOKENS, WHITESPACE

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
DECIMAL_RX = "[+-]?[0-9]+(\\.[0-9]+)?"


def tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({TOKENS_SQL}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"trim({x}, '{WHITESPACE}')"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '')"
    )


def label(x: str) -> str:
    return title(strip(tok(x)))


def upper_label(x: str) -> str:
    return f"upper({strip(tok(x))})"


def dec(s: str, typ: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RX}') THEN TRY_CAST({s} AS {typ}) END)"


def score(x: str) -> str:
    return dec(strip(tok(x)), "DOUBLE")


def money(x: str) -> str:
    return dec(strip(f"replace(replace({tok(x)}, '$', ''), ',', '')"))


def area(x: str) -> str:
    return dec(strip(tok(x)))


def birth(s: str) -> str:
    """``s`` must already be token-nulled and stripped."""
    forms = [
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
        ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    ]
    parts = [
        f"CASE WHEN regexp_full_match({s}, '{rx}') THEN CAST(try_strptime({s}, '{fmt}') AS DATE) END"
        for rx, fmt in forms
    ]
    iso = (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?') "
        f"THEN CAST(try_strptime(substring({s}, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END"
    )
    return "coalesce(" + ", ".join(parts + [iso]) + ")"


def txn_time(s: str) -> str:
    """``s`` must already be token-nulled and stripped."""
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({s}, '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({s}, '%m/%d/%Y') END)"
    )


def rint(x: str, places: int) -> str:
    """Half-even rounding of the binary value, as ``round_half_even`` in Spark."""
    f = float(10**places)
    return f"(round_even(({x}) * {f}, 0) / {f})"
