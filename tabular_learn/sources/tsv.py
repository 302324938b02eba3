"""Headed tab-separated text as Spark rows.

The file model: line 1 is the header. Every line loses one final carriage
return, then all trailing tabs, and is split on tab. Later lines equal to the
header are dropped; the rest are data lines. A data line is bad when it is
empty ('blank'), when its cell count differs from the header's ('width'), or
when a cell is not a number ('cell') -- the first that applies.

Two entry points share these rules: ``classify_lines`` for a table of
``(file_id, line_no, line)`` holding many files, and ``read_tsv`` for a file or
folder on storage. Neither uses ``spark.read.csv``: it skips blank lines, turns
empty cells into nulls and rejects repeated header lines, all unlike this model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.numbers import is_number, parse_cells, split_cells, strip_line
from tabular_learn.sources import fs


def bad_reason(stripped, cells, width):
    """'blank', 'width', 'cell' or null for a data line."""
    return (
        F.when(stripped == "", F.lit("blank"))
        .when(F.size(cells) != width, F.lit("width"))
        .when(F.exists(cells, lambda c: ~is_number(c)), F.lit("cell"))
    )


def headers(lines: DataFrame) -> DataFrame:
    """(file_id, header, names, width) from line 1 of each file."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_id", strip_line(F.col("line")).alias("header")
    )
    return first.select(
        "file_id", "header", split_cells(F.col("header")).alias("names")
    ).withColumn("width", F.size("names"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after line 1 of every file, with its role.

    Columns: file_id, line_no, line (as stored), stripped, cells, width,
    is_header_repeat, reason (null for a good data line or a header repeat).
    Each file's header is joined on file_id; when one file holds a large share of
    all lines, adaptive execution splits that side of the join.
    """
    hdr = headers(lines).select("file_id", "header", "width")
    body = lines.where(F.col("line_no") > 1).select(
        "file_id", "line_no", "line", strip_line(F.col("line")).alias("stripped")
    )
    joined = body.join(hdr, "file_id", "inner")
    repeat = F.col("stripped") == F.col("header")
    cells = split_cells(F.col("stripped"))
    return joined.select(
        "file_id",
        "line_no",
        "line",
        "stripped",
        cells.alias("cells"),
        "width",
        repeat.alias("is_header_repeat"),
        F.when(~repeat, bad_reason(F.col("stripped"), cells, F.col("width"))).alias("reason"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only (header repeats removed), with ``reason`` for bad ones."""
    return classify_lines(lines).where(~F.col("is_header_repeat")).drop("is_header_repeat")


def bad_files(classified: DataFrame) -> DataFrame:
    """file_id of every file with at least one bad data line."""
    return classified.where(F.col("reason").isNotNull()).select("file_id").distinct()


def parsed_rows(classified: DataFrame) -> DataFrame:
    """(file_id, line_no, values) for good data lines of files without any bad line."""
    good = classified.where(~F.col("is_header_repeat"))
    return good.join(bad_files(classified), "file_id", "left_anti").select(
        "file_id", "line_no", parse_cells(F.col("cells")).alias("values")
    )


def fail_on_bad(df: DataFrame, reason_col: str, describe) -> DataFrame:
    """Keep rows, but make the job fail on the first row with a reason.

    The check sits in a filter, so it is evaluated even when a caller only counts rows.
    """
    check = F.when(
        F.col(reason_col).isNotNull(), F.raise_error(describe)
    ).otherwise(F.lit(True))
    return df.where(check.cast("boolean"))


def _first_file(spark: SparkSession, path: str) -> str:
    if not fs.is_dir(spark, path):
        return path
    files = [
        f for f in spark.read.text(path).inputFiles()
    ]
    if not files:
        raise ValueError(f"no files under {path}")
    return sorted(files)[0]


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed tab-separated file, or a folder of part files, into ``values``.

    The header is line 1 of the first file in name order; lines equal to it are
    dropped anywhere in the folder. Any bad line fails the job. Only the header
    line reaches the driver.
    """
    first = _first_file(spark, path)
    header_row = spark.read.text(first).first()
    if header_row is None:
        return spark.createDataFrame([], "values array<double>")
    hdr = spark.createDataFrame([(header_row[0],)], "h string").select(
        strip_line(F.col("h")).alias("header")
    ).first()[0]
    width = len(hdr.split("\t"))
    lines = spark.read.text(path).select(strip_line(F.col("value")).alias("stripped"))
    lines = lines.where(F.col("stripped") != F.lit(hdr))
    cells = split_cells(F.col("stripped"))
    lines = lines.select(cells.alias("cells"), bad_reason(F.col("stripped"), cells, F.lit(width)).alias("reason"), "stripped")
    checked = fail_on_bad(
        lines, "reason", F.concat(F.lit("bad line ("), F.col("reason"), F.lit("): "), F.col("stripped"))
    )
    return checked.select(parse_cells(F.col("cells")).alias("values"))
