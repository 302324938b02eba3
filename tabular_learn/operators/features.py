"""Label and feature binding: ordered arrays for results, dense vectors for Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_FEATURES = (
    "depth",
    "maf",
    "gc_content",
    "dist_to_gene",
    "coding",
    "recomb_rate",
    "mapq",
    "te_overlap",
    "het_rate",
)
SITE_NUMERIC = SITE_FEATURES + ("conserved", "phylop")


def feature_array(cols: Sequence[str]) -> Column:
    """The named columns, in order, as array<double>; nulls and NaN stay as they are."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in cols])


def all_usable(cols: Sequence[str]) -> Column:
    """True when every named column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        ref = F.col(f"`{c}`")
        cond = cond & ref.isNotNull() & ~F.isnan(ref)
    return cond


def first_unusable_reason(cols: Sequence[str]) -> Column:
    """'missing_feature' if any column is null, else 'nan_feature' if any is NaN, else null."""
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in cols:
        ref = F.col(f"`{c}`")
        any_null = any_null | ref.isNull()
        any_nan = any_nan | F.coalesce(F.isnan(ref), F.lit(False))
    return F.when(any_null, F.lit("missing_feature")).when(any_nan, F.lit("nan_feature"))


def without_position(values: Column, position: Column) -> Column:
    """The array with the element at 0-based ``position`` removed."""
    return F.filter(values, lambda _x, i: i != position)


def select_label(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Rows whose label is usable, with ``label`` and the other columns as ``features``."""
    if label in features:
        raise ValueError(f"label {label!r} cannot also be a feature")
    return df.where(all_usable([label])).withColumn(
        "label", F.col(f"`{label}`").cast("double")
    ).withColumn("features", feature_array(features))


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features_vec") -> DataFrame:
    """Add a dense ``VectorUDT`` column next to an array<double> column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def nominal_label(col: Column, num_classes: int, name: str = "label") -> Column:
    """A label column carrying Spark ML's nominal metadata, fixing the class count."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": name}}
    return col.cast("double").alias(name, metadata=meta)
