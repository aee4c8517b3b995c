"""Keyword rules: flags (any keyword matches) and first-match classification.

A rule set is plain data, so callers can replace it. ``match_any`` turns a
keyword list into a 0/1 flag; ``match_first`` returns the class of the first
rule whose keywords match. Both compile to one chain of ``contains`` /
``startswith`` expressions, evaluated row by row with no join and no shuffle,
so classification keeps the row count and runs inside the scan stage.

Keywords are substring tests with no word boundary; a leading or trailing
space in a keyword is part of it. A keyword written ``^text`` tests the start
of the label instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one(text: Column, keyword: str) -> Column:
    if keyword.startswith("^"):
        return text.startswith(F.lit(keyword[1:]))
    return text.contains(F.lit(keyword))


def any_keyword(text: Column | str, keywords: Sequence[str]) -> Column:
    """Boolean: does any keyword occur in ``text``? NULL text gives false."""
    col = _col(text)
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | _one(col, kw)
    return F.coalesce(cond, F.lit(False))


def match_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """0/1 flag: does any keyword occur in ``text``? NULL text gives 0."""
    return any_keyword(text, keywords).cast("int")


def match_first(
    text: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]],
    default: str | None = "other",
) -> Column:
    """Class of the first rule ``(class, keywords)`` with a matching keyword, else ``default``."""
    col = _col(text)
    out = None
    for name, keywords in rules:
        cond = any_keyword(col, keywords)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


# ---------------------------------------------------------------------------
# Rule data. These keyword lists define what each class means in the reports;
# they are tested against lower-cased labels unless stated otherwise.
# ---------------------------------------------------------------------------

# Water flags, tested on the upper-cased row label.
WATER_RATE = ["%", "SHARE", "ANTEIL", "RATE", "QUOTE"]
WATER_INTENSITY = ["/M2", " PER M2", "M²", "INTENS"]
WATER_INDEX = ["INDEX"]
WATER_TOTAL = ["TOTAL", "SUMME"]
WATER_NOTE = ["NOTE", "COMMENT", "KOMMENTAR"]

# Health and safety metric classes, first match wins.
SAFETY_RULES = [
    ("fatalities", ["fatal", "todes"]),
    ("lost_days", ["lost day", "ausfalltage", "verloren", "fehltage"]),
    ("ltir", ["ltir", "ltrir"]),
    ("trir", ["trir"]),
    ("severity_rate", ["severity", "schweregrad"]),
    ("incidents", ["incident", "accident", "unfall", "unfaelle", "unfalle", "verletzung", "vorfall"]),
]
SAFETY_KEYWORDS = [kw for _, kws in SAFETY_RULES for kw in kws]
SAFETY_PERCENT = [
    "%", " rate", "quote", "anteil", "percent", "prozent", " per ", " pro ", " je ", "^rate ",
]
SAFETY_GROUPS = {
    "incidents": "count", "lost_days": "count", "fatalities": "count",
    "ltir": "rate", "trir": "rate", "severity_rate": "rate",
}

# Training metrics.
TRAINING_WORDS = ["training", "schulung", "weiterbildung", "fortbildung", "seminar", "course"]
TRAINING_CORE = ["training", "schulung", "weiterbildung", "fortbildung"]
TRAINING_PER_EMPLOYEE = [
    "average hours", "hours/employee", "stunden/mitarbeiter", "pro mitarbeiter",
    "per employee", "per fte",
]
TRAINING_HOURS = ["hour", "stunde"]
TRAINING_PARTICIPANTS = ["teilnehmer", "teilnehmende", "participants", "people trained"]
TRAINING_PERCENT = ["%", " percent", "prozent", "quote", "share"]
TRAINING_GROUPS = {"hours_total": "count", "participants_total": "count", "hours_per_employee": "rate"}

# Workforce headcount. Labels carrying any keyword the training or safety
# classifications use to assign a class are not headcounts.
TRAINING_KEYWORDS = (TRAINING_WORDS + TRAINING_CORE + TRAINING_PER_EMPLOYEE + TRAINING_HOURS
                     + TRAINING_PARTICIPANTS)
WORKFORCE_PERCENT = ["%", "share", "anteil", "quote", "percent", "prozent"]
WORKFORCE_RULES = [
    ("FTE", ["fte", "vollzeit", "full-time equivalent"]),
    ("Persons", ["headcount", "kopfe", "persons", "employees", "mitarbeitende"]),
]

# Governance flags and topics, first topic match wins.
GOVERNANCE_RATE = ["%", " rate", " quote", " anteil", " share"]
GOVERNANCE_TOTAL = ["total", "summe", "gesamt"]
GOVERNANCE_CURRENCY = "eur"
GOVERNANCE_TOPICS = [
    ("board", ["board", "aufsichtsrat", "vorstand"]),
    ("diversity", ["divers", "women", "female"]),
    ("whistleblowing", ["whistle", "hinweis"]),
    ("compliance", ["compliance", "anticorrupt", "korrupt"]),
    ("audit", ["audit", "revision"]),
    ("suppliers", ["supplier", "lieferant"]),
    ("training", ["training", "schulung"]),
    ("incidents", ["incident", "verstoß", "verstoss"]),
    ("data_privacy", ["privacy", "datenschutz"]),
]

# Banner labels inside emissions sheets, compared ignoring case and trailing blanks.
GHG_BANNERS = ["Key Figures", "Greenhouse Gas Balance (1)"]


def sql_any_keyword(expr: str, keywords: Sequence[str]) -> str:
    """DuckDB form of ``any_keyword`` for test SQL."""
    parts = []
    for kw in keywords:
        if kw.startswith("^"):
            parts.append(f"starts_with({expr}, '{kw[1:]}')")
        else:
            parts.append(f"contains({expr}, '{kw.replace(chr(39), chr(39) * 2)}')")
    return "coalesce(" + " OR ".join(parts) + ", false)"


def sql_match_first(expr: str, rules: Sequence[tuple[str, Sequence[str]]], default: str = "other") -> str:
    """DuckDB form of ``match_first`` for test SQL."""
    whens = " ".join(f"WHEN {sql_any_keyword(expr, kws)} THEN '{name}'" for name, kws in rules)
    return f"CASE {whens} ELSE '{default}' END"
