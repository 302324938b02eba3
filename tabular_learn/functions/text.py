"""Labelled-point text: ``(label,[f1,f2,...])`` with numbers in Java's double notation.

Each number is the shortest decimal that reads back to the same double, with at
least one digit after the point, written in scientific form (``1.0E-4``) below
0.001 and from 10 million up. Arrow and Python's ``repr`` give the shortest digits; the
JVM's own double-to-text conversion on Java 17 does not always, so the text is
built from whole Arrow columns. It only runs on the export path.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

try:  # ship this module's code with the function, so workers need not have the package installed
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


def java_double_text(x: float | None) -> str:
    """Java-style text of a double; null becomes NaN so the line still reads back."""
    if x is None or math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits_tuple = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits_tuple.digits))
    exp10 = digits_tuple.exponent + len(digits) - 1  # value = d.ddd * 10**exp10
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def number_texts(values: pa.Array) -> pa.Array:
    """``java_double_text`` of every value; Arrow writes all but the scientific and special forms."""
    numbers = pc.fill_null(values, math.nan)
    x = numbers.to_numpy(zero_copy_only=False)
    texts = numbers.cast(pa.string())
    texts = pc.if_else(pc.match_substring(texts, "."), texts, pc.binary_join_element_wise(texts, "0", "."))
    others = ~((np.abs(x) >= 1e-3) & (np.abs(x) < 1e7) | (x == 0))
    if others.any():
        texts = pc.replace_with_mask(texts, pa.array(others), pa.array(map(java_double_text, x[others].tolist()), pa.string()))
    return texts


@F.arrow_udf(StringType())
def _labeled_point_text(label: pa.Array, features: pa.Array) -> pa.Array:
    lists = pa.ListArray.from_arrays(features.offsets, number_texts(features.values))
    text = pc.binary_join_element_wise("(", number_texts(label), ",[", pc.binary_join(lists, ","), "])", "")
    return pc.if_else(pc.is_null(features), None, text)


def labeled_point_text(label: Column, features: Column) -> Column:
    """Text of a labelled point from a double label and an array<double> of features."""
    return _labeled_point_text(label.cast("double"), features)
