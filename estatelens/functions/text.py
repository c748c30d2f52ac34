"""Text normalisation expressions for raw export columns.

Everything here returns a ``Column`` built from Spark built-ins, so the work
stays inside the JVM (no Python UDF) and runs row by row in whatever stage
Catalyst places it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the exports use for "no value". A raw value equal to one of
# these (exactly, before trimming) is treated as null. This is the default
# missing-value token list of the pandas CSV reader.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character that Unicode (as Python's str.isspace) counts as white space.
# Built from a rule rather than listed: all code points below U+3001 that are
# white space, which covers the full set.
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A run of letters, or a run of anything else; title-casing works run by run.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"

LETTERS_ONLY = r"^\p{L}+$"
# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


TOKENS_SQL = ", ".join(sql_string(t) for t in MISSING_TOKENS)


def sql_is_token(x: str) -> str:
    return f"({x} IN ({TOKENS_SQL}))"


def sql_null_tokens(x: str) -> str:
    return f"(CASE WHEN {x} IN ({TOKENS_SQL}) THEN NULL ELSE {x} END)"


def sql_strip(x: str) -> str:
    return f"btrim({x}, {sql_string(WHITESPACE)})"


def sql_title(x: str) -> str:
    return (
        f"array_join(transform(regexp_extract_all({x}, {sql_string(LETTER_RUNS)}, 1), "
        "r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2)))), '')"
    )


def sql_clean_text(x: str) -> str:
    return sql_strip(sql_null_tokens(x))


def _expr(c: Column | str, builder, fallback) -> Column:
    """One SQL expression for a column name (a single call into the JVM), else the Column form."""
    if isinstance(c, str):
        return F.expr(builder(sql_name(c)))
    return fallback(c)


def is_missing_token(c: Column | str) -> Column:
    """True when the stored text is one of :data:`MISSING_TOKENS`."""
    return _expr(c, sql_is_token, lambda col: col.isin(*MISSING_TOKENS))


def null_tokens(c: Column | str) -> Column:
    """Null out missing-value tokens; other values pass unchanged."""
    return _expr(
        c, sql_null_tokens, lambda col: F.when(col.isin(*MISSING_TOKENS), F.lit(None)).otherwise(col)
    )


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ideographic space...)."""
    return _expr(c, sql_strip, lambda col: F.btrim(col, F.lit(WHITESPACE)))


def _title_column(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def title_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``walk-in`` becomes ``Walk-In``, ``USA`` becomes ``Usa`` and ``2nd`` becomes
    ``2Nd``. Spark's ``initcap`` only splits on spaces, so it cannot be used.
    """
    return _expr(c, sql_title, _title_column)


def clean_label(c: Column | str) -> Column:
    """Missing tokens to null, then strip white space and title-case."""
    return _expr(
        c,
        lambda x: sql_title(sql_clean_text(x)),
        lambda col: _title_column(F.btrim(null_tokens(col), F.lit(WHITESPACE))),
    )


def title_equals(c: str, word: str) -> Column:
    """``clean_label(c) == word`` for a ``word`` that is one run of letters, without the array work.

    Such a word can only come from text that is itself one run of letters, and
    title-casing one run is upper-casing its first letter and lower-casing the rest.
    """
    s = sql_clean_text(sql_name(c))
    return F.expr(
        f"(concat(upper(substring({s}, 1, 1)), lower(substring({s}, 2))) = {sql_string(word)}"
        f" AND {s} RLIKE {sql_string(LETTERS_ONLY)})"
    )


def clean_upper(c: Column | str) -> Column:
    """Missing tokens to null, then strip white space and upper-case."""
    return _expr(
        c,
        lambda x: f"upper({sql_clean_text(x)})",
        lambda col: F.upper(F.btrim(null_tokens(col), F.lit(WHITESPACE))),
    )
