"""Declared schemas of the route-network tables and their readers.

Reading with a declared schema skips type inference (an extra pass over the
data) and pins the column types every operator relies on.  Parquet keeps the
projection and filters of later operators in the scan (``ReadSchema`` and
``PushedFilters`` in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()

AIRPORT_REGISTRY = _schema(
    ("airport_id", LONG), ("name", STRING), ("city", STRING), ("country", STRING),
    ("iata", STRING), ("icao", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
    ("altitude_ft", INT), ("utc_offset", DOUBLE), ("dst_rule", STRING),
    ("tz_name", STRING), ("kind", STRING), ("data_source", STRING),
)

ROUTE_AIRPORTS = _schema(
    ("id", STRING), ("name", STRING), ("country", STRING), ("airport_id", LONG),
)

AIRLINE_REGISTRY = _schema(
    ("airline_id", LONG), ("name", STRING), ("alias", STRING), ("iata", STRING),
    ("icao", STRING), ("callsign", STRING), ("country", STRING), ("active", STRING),
)

# Classic route-file column order: the source code sits at position 2 and the
# destination code at position 4 (zero-based).
ROUTE_FILINGS = _schema(
    ("airline", STRING), ("airline_id", LONG), ("src", STRING), ("src_airport_id", LONG),
    ("dst", STRING), ("dst_airport_id", LONG), ("codeshare", STRING), ("stops", INT),
    ("equipment", STRING), ("filing_id", LONG), ("filed_at", TIMESTAMP),
)
ROUTE_SOURCE_POSITION = 2
ROUTE_DESTINATION_POSITION = 4

AIRPORT_UPDATES = _schema(
    ("update_id", LONG), ("airport_id", LONG), ("op", STRING), ("name", STRING),
    ("country", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
    ("altitude_ft", INT), ("tz_name", STRING), ("changed_at", TIMESTAMP),
)

MOCK_NODES = _schema(("id", LONG), ("name", STRING), ("country", INT))
MOCK_EDGES = _schema(("src", LONG), ("dst", LONG))

SCHEMAS: dict[str, T.StructType] = {
    "airport_registry": AIRPORT_REGISTRY,
    "route_airports": ROUTE_AIRPORTS,
    "airline_registry": AIRLINE_REGISTRY,
    "route_filings": ROUTE_FILINGS,
    "airport_updates": AIRPORT_UPDATES,
    "mock_nodes": MOCK_NODES,
    "mock_edges": MOCK_EDGES,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def pick_columns(df: DataFrame, columns: Sequence[str | int] | dict[str, str | int]) -> DataFrame:
    """Select columns by name or zero-based position, optionally renaming.

    ``columns`` is a list of names/positions, or a mapping from output name to
    input name/position (the raw route file is addressed by position).
    """
    items = columns.items() if isinstance(columns, dict) else [(None, c) for c in columns]
    picked = []
    for alias, ref in items:
        name = df.columns[ref] if isinstance(ref, int) else ref
        picked.append(F.col(f"`{name}`").alias(alias or name))
    return df.select(*picked)


# Stands for null while a file is read, so that an empty field and quoted empty text differ.
_NULL = "\x00null\x00"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    columns: Sequence[str | int] | dict[str, str | int] | None = None,
    fmt: str = "csv",
    line_end: str | None = None,
) -> DataFrame:
    """Read a table, by default a comma-separated file with a header.

    Quoted fields may hold commas, line breaks and doubled quotes.  An empty field is
    null, ``""`` is empty text, and spaces and texts such as ``NA`` stay as they are.
    Line ends are found out from the file unless ``line_end`` gives them.  ``columns``
    picks and renames columns by name or position.

    Without ``schema`` the column types are inferred from the data.  With it the header
    must name its columns, and a row that doesn't fit raises an error.  As fields may
    hold line breaks, one task reads a file to its end: large tables should come as
    folders of many files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, escape='"', multiLine=True, nullValue=_NULL)
        if line_end is not None:
            reader = reader.option("lineSep", line_end)
        if schema is None:
            reader = reader.option("inferSchema", True)
        else:
            reader = reader.options(enforceSchema=False, mode="FAILFAST")
        df = reader.csv(path)
    else:
        df = reader.format(fmt).load(path)
    return pick_columns(df, columns) if columns is not None else df


# A file is read by one task, so files stay small however much a task writes.
_CSV_FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of comma-separated files that ``read_table`` reads back unchanged.

    Lines end with ``\\n``.  Null is an empty field and empty text a quoted one.
    """
    df.write.option("maxRecordsPerFile", _CSV_FILE_ROWS).options(
        header=True, escape='"', nullValue="", emptyValue='""', lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)


def read_route_endpoints(route_file: DataFrame) -> DataFrame:
    """Source and destination codes of a raw route file, taken by position.

    One row per input row, values as stored: repeated rows, self-loops, null
    and unknown codes all stay.
    """
    return pick_columns(
        route_file, {"src": ROUTE_SOURCE_POSITION, "dst": ROUTE_DESTINATION_POSITION}
    )
