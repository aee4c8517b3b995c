"""Typing of report-style number text.

Report cells carry numbers in German, English and mixed styles, with thousands
spaces (including U+00A0 and U+202F), a Unicode minus (U+2212), accounting
parentheses, percent signs and stray markers. These expressions type such text
without a UDF: ``translate`` cleans, ``rlike`` guards the shape and
``try_cast`` does the conversion, so a malformed cell gives NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters removed from number text: space, tab, no-break space, narrow no-break space.
NUMBER_BLANKS = " \t\u00a0\u202f"
UNICODE_MINUS = "\u2212"

_UNSIGNED = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SIGNED_SHAPE = r"\A[+-]?" + _UNSIGNED + r"\z"
_UNSIGNED_SHAPE = r"\A" + _UNSIGNED + r"\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number_text(c: Column | str) -> Column:
    """Remove blanks of every kind and turn the Unicode minus into '-'."""
    return F.translate(_col(c), UNICODE_MINUS + NUMBER_BLANKS, "-")


def parse_report_number(c: Column | str, scale: int = 4, decimal_mark: str | None = None) -> Column:
    """Type report number text as ``decimal(38, scale)``; NULL when it is not a number.

    After cleaning, text wrapped in parentheses is negated (no sign is allowed
    inside them). With ``decimal_mark=None`` a comma anywhere makes the comma
    the decimal mark and dots thousands separators; otherwise dots are decimal
    marks. Pass ``decimal_mark=","`` or ``"."`` to force one convention. The
    remainder must be an optional sign, digits and at most one dot; values are
    rounded half away from zero to ``scale`` places.
    """
    text = clean_number_text(c)
    wrapped = text.startswith("(") & text.endswith(")")
    body = F.when(wrapped, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)
    german = F.translate(body, ",.", ".")
    english = F.translate(body, ",", "")
    if decimal_mark is None:
        normalized = F.when(body.contains(","), german).otherwise(body)
    elif decimal_mark == ",":
        normalized = german
    elif decimal_mark == ".":
        normalized = english
    else:
        raise ValueError("decimal_mark must be None, ',' or '.'")
    well_formed = F.when(wrapped, normalized.rlike(_UNSIGNED_SHAPE)).otherwise(
        normalized.rlike(_SIGNED_SHAPE)
    )
    number = normalized.try_cast(DecimalType(38, scale))
    return F.when(well_formed, F.when(wrapped, -number).otherwise(number))


def parse_plain_decimal(c: Column | str, scale: int = 6) -> Column:
    """Type text that is an optional sign, digits and an optional dot with digits.

    Surrounding spaces are ignored; anything else gives NULL. Values are rounded
    half away from zero to ``scale`` places.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(DecimalType(38, scale)))


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign, digits and an optional dot with digits."""
    return F.trim(_col(c)).rlike(_PLAIN_DECIMAL)


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Unweighted mean as sum / count in decimal arithmetic, rounded half away from zero."""
    col = _col(c)
    return F.try_divide(F.sum(col), F.count(col)).cast(DecimalType(38, scale))


def sql_exact_mean(expr: str, scale: int = 6) -> str:
    """The same mean for DuckDB SQL, computed on integer units of 10^-scale."""
    unit = 10**scale
    total = f"CAST(sum({expr}) * {unit} AS HUGEINT)"
    n = f"count({expr})"
    return (
        f"(CAST(sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})) AS DECIMAL(38,0))"
        f" * CAST({1 / unit:.{scale}f} AS DECIMAL(38,{scale})))"
    )


def sql_parse_report_number(expr: str, scale: int = 4) -> str:
    """DuckDB form of ``parse_report_number`` (comma rule) for test SQL."""
    t = f"translate({expr}, chr(8722) || ' ' || chr(9) || chr(160) || chr(8239), '-')"
    wrapped = f"(starts_with({t}, '(') AND ends_with({t}, ')'))"
    body = f"(CASE WHEN {wrapped} THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)"
    norm = f"(CASE WHEN contains({body}, ',') THEN translate({body}, ',.', '.') ELSE {body} END)"
    unsigned = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    num = f"TRY_CAST({norm} AS DECIMAL(38,{scale}))"
    return (
        f"(CASE WHEN {wrapped} THEN (CASE WHEN regexp_full_match({norm}, '{unsigned}') THEN -{num} END)"
        f" ELSE (CASE WHEN regexp_full_match({norm}, '[+-]?{unsigned}') THEN {num} END) END)"
    )
