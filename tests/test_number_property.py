"""Property test: report number parsing agrees with a plain-Python reading of the rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from verdant.functions.numbers import parse_report_number

UNSIGNED = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def reference(text: str):
    t = text.replace("\u2212", "-")
    for ch in " \t\u00a0\u202f":
        t = t.replace(ch, "")
    wrapped = t.startswith("(") and t.endswith(")") and len(t) >= 2
    body = t[1:-1] if wrapped else t
    norm = body.replace(".", "").replace(",", ".") if "," in body else body
    pattern = UNSIGNED if wrapped else r"[+-]?" + UNSIGNED
    if not re.fullmatch(pattern, norm):
        return None
    value = Decimal(norm).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if len(value.as_tuple().digits) > 38:
        return None
    return -value if wrapped else value


ALPHABET = "0123456789.,() -+%e\u00a0\u202f\u2212\t"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=40, max_size=120)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_parse_matches_reference(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.v for r in df.select(parse_report_number(F.col("t")).alias("v")).collect()]
    assert got == [reference(s) for s in samples]
