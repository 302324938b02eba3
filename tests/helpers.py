"""Small builders for hand-made tables written as ``<name>.parquet`` folders."""

import tempfile


def write_tables(spark, tables: dict) -> str:
    """Write {name: DataFrame} under a new folder and return it."""
    base = tempfile.mkdtemp(prefix="tl-tables-")
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    return base


def lines_df(spark, files: dict):
    """tsv_lines rows from {file_id: text}; lines split on LF, as stored without the LF."""
    rows = []
    for fid, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((fid, i, line))
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
