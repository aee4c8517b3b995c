"""Text helpers for labels, names and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed when names are compared loosely: ASCII white space plus the
# Unicode space characters that appear in exported workbooks.
_WHITE = (" \t\n\x0b\f\r\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200c)))
          + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.btrim(_col(c), F.lit(_WHITE))


def loose_key(c: Column | str) -> Column:
    """Name key that ignores case and surrounding white space, keeping inner blanks."""
    return F.lower(strip_white(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn an empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def cut(c: Column | str, width: int) -> Column:
    """The first ``width`` characters."""
    return F.substring(_col(c), 1, width)


def normalize_label(c: Column | str) -> Column:
    """Lower-case, collapse white space and fold umlauts (a o u) for keyword matching.

    Percent signs, slashes and sharp s are kept because rules match on them.
    """
    folded = F.translate(F.lower(strip_white(c)), "\u00e4\u00f6\u00fc" + _WHITE, "aou" + " " * len(_WHITE))
    return F.regexp_replace(folded, "  +", " ")
