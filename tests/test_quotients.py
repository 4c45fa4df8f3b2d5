"""Tests that threshold metrics are compared as exact ratios."""

from fractions import Fraction

from tablewright.operators.metrics import _THRESHOLD_METRICS
from tablewright.runtime import create_small_df


def test_integer_sort_key_orders_ratios_exactly_for_a_trillion_rows(spark):
    counts = [
        (0, 5),
        (1, 2),
        (2, 4),
        (7, 0),
        *((10**12 - offset, 1) for offset in range(4)),
        (10**12 // 2, 10**12),
    ]
    keyed_df = create_small_df(spark, counts, "tp long, fp long").selectExpr(
        "*", _THRESHOLD_METRICS["precision"][1]
    )
    ratios = [(Fraction(tp, tp + fp), key) for tp, fp, key in keyed_df.collect()]
    assert "decimal" not in keyed_df.schema.simpleString()
    assert all(
        (ratio_a < ratio_b) == (key_a < key_b)
        for ratio_a, key_a in ratios
        for ratio_b, key_b in ratios
    )
