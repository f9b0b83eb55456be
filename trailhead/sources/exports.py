"""The five activity exports of the career-services platform.

Each activity source is an append-only export history: every export file
(``<source>_<date>.csv``) is a full snapshot, and a later export repeats the
rows of an earlier one. Jobs read only the latest export of each source, the
one whose ``export_file`` name is greatest as text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.dates import with_wall_clock
from trailhead.functions.text import nullify_tokens
from trailhead.sources.tables import conform_columns, read_csv, read_table, require_columns


@dataclass(frozen=True)
class ActivitySource:
    """An activity export: its table name and the event type its rows record."""

    table: str
    event_type: str
    has_event_name: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        base = ("Student_ID", "Email", "Date")
        return base + ("Events_Name",) if self.has_event_name else base


# The activity sources, in the order their event types sort.
ACTIVITY_SOURCES = (
    ActivitySource("applications", "Applications"),
    ActivitySource("appointments", "Appointments"),
    ActivitySource("career_fairs", "Career_Fairs"),
    ActivitySource("event_attendance", "Events", has_event_name=True),
    ActivitySource("logins", "Logins"),
)
EXPORT_COLUMNS = ("Student_ID", "Email", "Date", "Events_Name", "export_file")


def load_sources(spark: SparkSession, folder: str, sources=ACTIVITY_SOURCES) -> dict[str, DataFrame]:
    """Read each activity table of ``folder`` and check its required columns."""
    out = {}
    for s in sources:
        df = read_table(spark, folder, s.table)
        out[s.table] = require_columns(df, s.required + ("export_file",), f"activity source {s.table}")
    return out


def stack_exports(tables: dict[str, DataFrame], sources=ACTIVITY_SOURCES) -> DataFrame:
    """All rows of all exports in one table, with ``source`` naming the table.

    ``Events_Name`` is null for sources that have none.
    """
    parts = []
    for s in sources:
        df = tables[s.table]
        name = F.col("Events_Name") if s.has_event_name else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(s.table).alias("source"),
                "Student_ID", "Email", "Date", name.alias("Events_Name"), "export_file",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def latest_export_names(tables: dict[str, DataFrame], sources=ACTIVITY_SOURCES) -> dict[str, str | None]:
    """Greatest ``export_file`` of each source, found in one small job.

    Only the ``export_file`` column is scanned. Knowing the names up front turns
    the later selection into a literal filter that reaches the Parquet scan.
    """
    parts = [tables[s.table].agg(F.max("export_file").alias("latest")).select(F.lit(s.table).alias("source"), "latest") for s in sources]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["source"]: r["latest"] for r in rows}


def latest_export_rows(tables: dict[str, DataFrame], sources=ACTIVITY_SOURCES) -> DataFrame:
    """Rows of each source's latest export, repeats kept, with ``source`` naming the table.

    The export name is a literal filter that reaches each Parquet scan, and so
    is the source: a later filter on it leaves the other scans out.
    """
    latest = latest_export_names(tables, sources)
    parts = []
    for s in sources:
        rows = tables[s.table].where(F.col("export_file") == F.lit(latest[s.table]))
        name = F.col("Events_Name") if s.has_event_name else F.lit(None).cast("string")
        parts.append(
            rows.select(
                F.lit(s.table).alias("source"), "Student_ID", "Email", "Date", name.alias("Events_Name"),
                F.lit(latest[s.table]).cast("string").alias("export_file"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def type_events(rows: DataFrame, sources=ACTIVITY_SOURCES) -> DataFrame:
    """Typed, tagged events of stacked export rows.

    Adds ``Event_Type`` from the source, the wall-clock ``event_time`` of
    ``Date`` (null when it does not parse), and its ``Year`` and ``Month``.
    """
    types = F.create_map(*[F.lit(x) for s in sources for x in (s.table, s.event_type)])
    return (
        with_wall_clock(rows, "Date", "event_time")
        .withColumn("Event_Type", F.element_at(types, F.col("source")))
        .withColumn("Year", F.year("event_time"))
        .withColumn("Month", F.month("event_time"))
    )


def activity_events(spark: SparkSession, folder: str, sources=ACTIVITY_SOURCES) -> DataFrame:
    """Latest-export activity of ``folder`` as typed events (see :func:`type_events`)."""
    return type_events(latest_export_rows(load_sources(spark, folder, sources), sources), sources)


@dataclass(frozen=True)
class ExportSpec:
    """Where a source's CSV exports live and how their headers map to canonical names.

    ``glob`` matches every export file of the source (e.g. ``/exports/logins_*.csv``);
    ``columns`` maps canonical name -> header text in the file. ``one_line`` promises that no
    value holds a line break, so that Spark can split large files.
    """

    glob: str
    columns: dict
    one_line: bool = False


def latest_path(spark: SparkSession, glob: str) -> str:
    """The path matching ``glob`` that sorts last as text (file names carry the export date).

    Only file-system metadata is listed; no file is opened.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    paths = sorted(str(status.getPath().toString()) for status in (found or []))
    if not paths:
        raise FileNotFoundError(f"no export matches {glob}")
    return paths[-1]


def read_latest_csv(spark: SparkSession, table: str, spec: ExportSpec, required) -> tuple[DataFrame, str]:
    """The latest CSV file of an input with canonical column names, and the file's name.

    Every column is read as text, missing-value tokens become nulls, and a missing required column
    fails with the input and the column named.
    """
    path = latest_path(spark, spec.glob)
    raw = read_csv(spark, path, multiline=not spec.one_line)
    return nullify_tokens(conform_columns(raw, spec.columns, required, f"input {table} ({path})")), path.rsplit("/", 1)[-1]


def read_latest_csv_export(spark: SparkSession, table: str, spec: ExportSpec, required) -> DataFrame:
    """The latest CSV export of an activity source, with ``export_file`` naming the file."""
    df, name = read_latest_csv(spark, table, spec, required)
    return df.withColumn("export_file", F.lit(name))


def load_csv_sources(spark: SparkSession, specs: dict, sources=ACTIVITY_SOURCES) -> dict[str, DataFrame]:
    """The five activity sources from their latest CSV exports, keyed by table name."""
    return {s.table: read_latest_csv_export(spark, s.table, specs[s.table], s.required) for s in sources}
