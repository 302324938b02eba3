"""Jobs over uploaded tab-separated files stored line by line in ``tsv_lines``.

All files are processed together: header lookup is a join on file_id, per-file
facts are aggregates keyed on file_id. A file holding a large share of all lines
is split by adaptive execution on the join and absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.numbers import NUMBER_PATTERN, number_value, parse_cells
from tabular_learn.sources import fs
from tabular_learn.sources import tsv
from tabular_learn.sources.tables import read_table

# Shared DuckDB fragments: stripped lines, header per file, classified data lines.
_STRIP = r"regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '')"
_NUM_SQL = NUMBER_PATTERN.replace("'", "''")
LINES_SQL = f"""
SELECT file_id, line_no, line, {_STRIP} AS stripped, string_split({_STRIP}, chr(9)) AS cells FROM tsv_lines
"""
HEADERS_SQL = f"""
SELECT file_id, stripped AS header, cells AS names, len(cells) AS width FROM ({LINES_SQL}) WHERE line_no = 1
"""
CLASSIFIED_SQL = f"""
SELECT l.file_id, l.line_no, l.line, l.stripped, l.cells, h.width,
       CASE WHEN l.stripped = '' THEN 'blank'
            WHEN len(l.cells) <> h.width THEN 'width'
            WHEN len(list_filter(l.cells, lambda c: NOT regexp_full_match(trim(c), '{_NUM_SQL}'))) > 0 THEN 'cell'
       END AS reason
FROM ({LINES_SQL}) l JOIN ({HEADERS_SQL}) h USING (file_id)
WHERE l.line_no > 1 AND l.stripped <> h.header
"""
# DuckDB reads neither a d/f suffix nor hexadecimal text; the suffix is dropped here.
_VALUE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '" + _NUM_SQL + "') THEN "
    "TRY_CAST(regexp_replace(trim({c}), '[fFdD]$', '') AS DOUBLE) END"
)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tsv_lines")


TSV_BAD_LINES_SQL = f"SELECT file_id, line_no, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL"


def tsv_bad_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line that would make a scan fail, with the first reason: blank, width, cell.

    The list is written as a quarantine table for review and read back.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "tsv_bad_lines")
    bad = tsv.data_lines(_lines(spark, base_dir)).where(F.col("reason").isNotNull())
    bad.select("file_id", "line_no", "reason", "line").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("file_id", "line_no", "reason")


TSV_HEADER_CANDIDATES_SQL = f"""
WITH h AS ({HEADERS_SQL}), e AS (SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) - 1 AS position FROM h)
SELECT file_id, position::INTEGER AS position, name,
       count(*) OVER (PARTITION BY file_id, name) > 1 AS duplicated
FROM e
"""


def tsv_header_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header names and positions of every file, flagging names that occur twice."""
    h = tsv.headers(_lines(spark, base_dir))
    cells = h.select("file_id", F.posexplode("names").alias("position", "name"))
    dup = cells.groupBy("file_id", "name").agg((F.count("*") > 1).alias("duplicated"))
    return cells.join(dup, ["file_id", "name"]).select(
        "file_id", F.col("position").cast("int"), "name", "duplicated"
    )


DROP_HEADER_ROWS_SQL = f"""
WITH l AS ({LINES_SQL}), h AS ({HEADERS_SQL})
SELECT l.file_id, l.line_no, l.line FROM l JOIN h USING (file_id) WHERE l.line_no > 1 AND l.stripped <> h.header
"""


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line after line 1 that differs from the header, exactly as stored."""
    return tsv.data_lines(_lines(spark, base_dir)).select("file_id", "line_no", "line")


PARSE_NUMERIC_CELLS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}), e AS (
  SELECT file_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS position FROM c WHERE stripped <> '')
SELECT file_id, line_no, position::INTEGER AS position, cell, {_VALUE_SQL.format(c='cell')} AS value FROM e
"""


def parse_numeric_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cell of every non-empty data line, with the number it denotes or null."""
    d = tsv.data_lines(_lines(spark, base_dir)).where(F.col("stripped") != "")
    cells = d.select("file_id", "line_no", F.posexplode("cells").alias("position", "cell"))
    return cells.select(
        "file_id", "line_no", F.col("position").cast("int"), "cell", number_value(F.col("cell")).alias("value")
    )


TSV_SCAN_ALL_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}), bad AS (SELECT DISTINCT file_id FROM c WHERE reason IS NOT NULL)
SELECT file_id, line_no, list_transform(cells, lambda x: {_VALUE_SQL.format(c='x')}) AS "values"
FROM c WHERE file_id NOT IN (SELECT file_id FROM bad)
"""


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_id, line_no, values) of every file without a bad line, as a lazy view."""
    return tsv.parsed_rows(tsv.classify_lines(_lines(spark, base_dir)))


def tsv_scan_all(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every clean file at once; files with bad lines are quarantined with those lines.

    Lines are classified once and written, so the parsed-rows table and the
    quarantine table come from the same pass; parsed rows are read back.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "tsv_scan_all")
    classified = tsv.classify_lines(_lines(spark, base_dir)).where(~F.col("is_header_repeat"))
    classified.select("file_id", "line_no", "line", "cells", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/classified"
    )
    staged = spark.read.parquet(f"{out_dir}/classified")
    bad = staged.where(F.col("reason").isNotNull())
    bad.select("file_id", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bad_ids = spark.read.parquet(f"{out_dir}/quarantine").select("file_id").distinct()
    rows = staged.join(bad_ids, "file_id", "left_anti").select(
        "file_id", "line_no", parse_cells(F.col("cells")).alias("values")
    )
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def default_scan_file(spark: SparkSession, base_dir: str) -> int:
    """The lowest file_id of a file with data lines and no bad line."""
    d = tsv.data_lines(_lines(spark, base_dir))
    per_file = d.groupBy("file_id").agg(F.count_if(F.col("reason").isNotNull()).alias("bad"))
    row = per_file.where(F.col("bad") == 0).agg(F.min("file_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no clean file with data lines")
    return int(row[0])


TSV_SCAN_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
f AS (SELECT min(file_id) AS file_id FROM (SELECT file_id FROM c GROUP BY file_id HAVING count(reason) = 0))
SELECT line_no, list_transform(cells, lambda x: {_VALUE_SQL.format(c='x')}) AS "values"
FROM c JOIN f USING (file_id)
"""


def tsv_scan(spark: SparkSession, base_dir: str, file_id: int | None = None) -> DataFrame:
    """One file's data lines as numeric rows; any bad line fails the whole job.

    The check is a filter, so it fires even when the caller only counts rows.
    """
    file_id = default_scan_file(spark, base_dir) if file_id is None else file_id
    lines = _lines(spark, base_dir).where(F.col("file_id") == F.lit(file_id))
    d = tsv.data_lines(lines)
    message = F.concat(
        F.lit(f"file {file_id}: bad line "), F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")")
    )
    checked = tsv.fail_on_bad(d, "reason", message)
    return checked.select("line_no", parse_cells(F.col("cells")).alias("values"))


TSV_FILE_PROFILE_SQL = f"""
WITH l AS ({LINES_SQL}), h AS ({HEADERS_SQL}),
k AS (SELECT l.file_id, l.line_no, l.line, l.stripped = h.header AS rep,
             CASE WHEN l.line_no = 1 OR l.stripped = h.header THEN NULL
                  WHEN l.stripped = '' THEN 'blank' WHEN len(l.cells) <> h.width THEN 'width'
                  WHEN len(list_filter(l.cells, lambda c: NOT regexp_full_match(trim(c), '{_NUM_SQL}'))) > 0 THEN 'cell' END AS reason
      FROM l LEFT JOIN h USING (file_id)),
agg AS (SELECT file_id, count(*) AS n_lines,
               count(*) FILTER (WHERE line_no > 1 AND rep) AS n_rep,
               count(*) FILTER (WHERE line_no > 1 AND NOT rep) AS n_data,
               count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad,
               bool_or(line LIKE '%' || chr(13)) AS crlf
        FROM k GROUP BY file_id),
dn AS (SELECT file_id, len(names) <> len(list_distinct(names)) AS dup FROM h)
SELECT f.file_id, f.kind, coalesce(a.n_lines, 0)::BIGINT AS n_lines, coalesce(h.width, 0)::INTEGER AS width,
       coalesce(a.n_rep, 0)::BIGINT AS n_header_repeats, coalesce(a.n_data, 0)::BIGINT AS n_data_lines,
       coalesce(a.n_bad, 0)::BIGINT AS n_bad_lines, coalesce(a.crlf, false) AS crlf,
       coalesce(dn.dup, false) AS duplicate_names,
       coalesce(a.n_bad, 0) = 0 AND NOT coalesce(dn.dup, false) AS clean
FROM tsv_files f LEFT JOIN agg a USING (file_id) LEFT JOIN h USING (file_id) LEFT JOIN dn USING (file_id)
"""


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file: n_lines, width, names, n_header_repeats, n_data_lines, n_bad_lines, crlf,
    duplicate_names -- from one pass over the lines plus the headers."""
    h = tsv.headers(lines)
    c = tsv.classify_lines(lines)
    per_body = c.groupBy("file_id").agg(
        F.count_if(F.col("is_header_repeat")).alias("n_header_repeats"),
        F.count_if(~F.col("is_header_repeat")).alias("n_data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad_lines"),
    )
    per_all = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.max(F.col("line").endswith("\r")).alias("crlf")
    )
    names = h.select(
        "file_id", "names", "width",
        (F.size("names") != F.size(F.array_distinct("names"))).alias("duplicate_names"),
    )
    return per_all.join(names, "file_id", "left").join(per_body, "file_id", "left")


def tsv_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header width, line counts, repeated headers, bad lines and line endings per file."""
    files = read_table(spark, base_dir, "tsv_files").select("file_id", "kind")
    facts = file_facts(_lines(spark, base_dir))
    j = files.join(facts, "file_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    dup = F.coalesce(F.col("duplicate_names"), F.lit(False))
    return j.select(
        "file_id", "kind", z("n_lines").alias("n_lines"), F.coalesce("width", F.lit(0)).cast("int").alias("width"),
        z("n_header_repeats").alias("n_header_repeats"), z("n_data_lines").alias("n_data_lines"),
        z("n_bad_lines").alias("n_bad_lines"), F.coalesce("crlf", F.lit(False)).alias("crlf"),
        dup.alias("duplicate_names"), ((z("n_bad_lines") == 0) & ~dup).alias("clean"),
    )


TSV_COLUMN_PROFILE_SQL = f"""
WITH r AS ({TSV_SCAN_ALL_SQL}), h AS ({HEADERS_SQL}),
e AS (SELECT file_id, unnest("values") AS v, generate_subscripts("values", 1) - 1 AS position FROM r)
SELECT e.file_id, e.position::INTEGER AS position, h.names[e.position + 1] AS name, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE isnan(v))::BIGINT AS n_nan, count(*) FILTER (WHERE v = 0)::BIGINT AS n_zero,
       min(v) FILTER (WHERE NOT isnan(v)) AS min, max(v) FILTER (WHERE NOT isnan(v)) AS max,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean, count(DISTINCT v) FILTER (WHERE NOT isnan(v))::BIGINT AS n_distinct
FROM e JOIN h USING (file_id) GROUP BY e.file_id, e.position, h.names
"""


def tsv_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, NaN, zeros, range, mean and distinct values of every column of every clean file."""
    lines = _lines(spark, base_dir)
    rows = clean_rows(spark, base_dir)
    names = tsv.headers(lines).select("file_id", "names")
    cells = rows.select("file_id", F.posexplode("values").alias("position", "v"))
    ok = F.when(~F.isnan("v"), F.col("v"))
    prof = cells.groupBy("file_id", "position").agg(
        F.count("*").alias("n"), F.count_if(F.isnan("v")).alias("n_nan"), F.count_if(F.col("v") == 0).alias("n_zero"),
        F.min(ok).alias("min"), F.max(ok).alias("max"), F.avg(ok).alias("mean"), F.count_distinct(ok).alias("n_distinct"),
    )
    return prof.join(names, "file_id").select(
        "file_id", F.col("position").cast("int"), F.element_at("names", F.col("position") + 1).alias("name"),
        "n", "n_nan", "n_zero", "min", "max", "mean", "n_distinct",
    )
