import pytest
from verdant.plans import governance


def test_governance_examples(spark):
    from decimal import Decimal
    rows = [
        (2024, "f", "s", "Share of women", Decimal("30"), "%", "share of women"),      # no space: a count
        (2024, "f", "s", "Board rate", Decimal("40"), "%", "board rate"),             # rate
        (2024, "f", "s", "Supplier spend", Decimal("5"), "TEUR", "supplier spend"),    # amount
        (2024, "f", "s", "Fines", Decimal("7"), "€", "fines"),                        # euro sign alone: count
        (2024, "f", "s", "Onboarding total", Decimal("1"), None, "onboarding total"),  # total: dropped
        (None, "f", "s", "Verstoß", Decimal("-2"), None, "verstoß"),                  # NULL year, negative kept
        (2024, "f", "s", "No value", None, None, "no value"),                          # NULL value: dropped
    ]
    gov = spark.createDataFrame(rows, "year int, source string, sheet string, row_label string, "
                                      "value_num decimal(38,6), derived_unit string, label_norm string")
    out = {(r.row_label, r.measure_group, r.metric_type)
           for r in governance.classify_governance(gov).collect()}
    assert out == {
        ("Share of women", "diversity", "count"),
        ("Board rate", "board", "rate"),
        ("Supplier spend", "suppliers", "amount"),
        ("Fines", "other", "count"),
        ("Verstoß", "incidents", "count"),
    }
