"""Reading input tables and writing headered CSV outputs.

Every input column is text, exactly as exported: ids keep their leading zeros
and nothing is parsed at read time. Parquet tables are read as they are; CSV
files are read with an all-string schema and no type inference.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Most rows of one CSV file.
FILE_ROWS = 250_000


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def require_columns(df: DataFrame, required, what: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the columns ``what`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s) {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, columns=None, multiline: bool = False) -> DataFrame:
    """A headered CSV file as all-string columns.

    ``columns`` gives the header names when known, so no inference pass runs.
    Quoted newlines need ``multiline=True``, which makes each file one split;
    leave it off for large single-line exports.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headered CSV part files under ``path``, replacing any earlier output.

    A file that may hold line breaks is read by one task, so none has more than :data:`FILE_ROWS` rows.
    """
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"').option("maxRecordsPerFile", FILE_ROWS)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def conform_columns(df: DataFrame, mapping: dict[str, str], required=(), what: str = "input") -> DataFrame:
    """Rename source columns to canonical names and check the required ones.

    ``mapping`` maps canonical name -> source name; absent source columns are
    skipped. Renaming is exact (case-sensitive) and positional, so two source
    columns may never collapse into one by accident.
    """
    reverse = {src: canon for canon, src in mapping.items()}
    names = [reverse.get(c, c) for c in df.columns]
    # Keep the leftmost of columns that now share a name.
    seen, keep = set(), []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(F.col(f"`{df.columns[i]}`").alias(n))
    out = df.select(keep)
    return require_columns(out, required, what)
