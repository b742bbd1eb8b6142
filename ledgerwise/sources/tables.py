"""Loading inputs with declared schemas.

Parquet inputs are read with their declared schema (no schema inference on every
run); required columns are checked against the stored files on every read,
so a missing column fails fast instead of silently turning into NULLs. Columns are
matched by name and a projection prunes the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.sources.schemas import INPUT_SCHEMAS, TRACKER_COLUMNS, TRACKERS


class MissingColumnsError(ValueError):
    """An input lacks a column the job needs."""


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise when ``df`` lacks any of ``required``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {missing}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _csv_reader(spark: SparkSession):
    """Headered CSV exports of spreadsheets: every cell text, quotes escaped by doubling,
    quoted cells may span lines. Files whose header differs from the first one's are refused."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
    )


def _present_columns(spark: SparkSession, path: str, fmt: str) -> frozenset[str]:
    """Column names stored at ``path`` now."""
    df = _csv_reader(spark).csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return frozenset(df.columns)


def _load(spark: SparkSession, path: str, name: str, required, fmt: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``name`` after checking required columns.

    Columns are matched by name, so a projection prunes the scan; optional columns
    absent from the files read as NULL.
    """
    present = _present_columns(spark, path, fmt)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing required column(s) {missing}")
    if fmt == "csv":
        return conform(_csv_reader(spark).csv(path), name)
    return spark.read.schema(INPUT_SCHEMAS[name]).format(fmt).load(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table ``<root>/<name>.parquet`` with its declared schema; all columns required."""
    return _load(spark, table_path(root, name), name, INPUT_SCHEMAS[name].fieldNames(), "parquet")


def read_tracker(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """A hand-kept tracker as all-string columns.

    ``fmt='csv'`` reads a folder of headered CSV exports with every cell as text.
    Required columns must be present; optional ones missing from the export are NULL.
    """
    return _load(spark, path, name, TRACKER_COLUMNS[name], fmt)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of input ``name`` by name, cast to their declared types.

    Every declared column must be present (trackers: their required ones; optional
    tracker columns absent from ``df`` become NULL).
    """
    required = TRACKER_COLUMNS[name] if name in TRACKERS else INPUT_SCHEMAS[name].fieldNames()
    require_columns(df, required, name)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in INPUT_SCHEMAS[name].fields
        ]
    )


def read_warehouse(
    spark: SparkSession,
    name: str,
    table: str | None = None,
    jdbc_url: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Input ``name`` from a catalog table or, with ``jdbc_url``, a database table or query.

    A JDBC read given a numeric ``partition_column`` with bounds runs as
    ``num_partitions`` parallel range queries instead of one connection. The result
    carries the declared schema of ``name``.
    """
    source = table or name
    if jdbc_url is None:
        return conform(spark.table(source), name)
    if partition_column is not None:
        df = spark.read.jdbc(
            jdbc_url, source, column=partition_column, lowerBound=lower_bound,
            upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {},
        )
    else:
        df = spark.read.jdbc(jdbc_url, source, properties=properties or {})
    return conform(df, name)


TABLES = tuple(INPUT_SCHEMAS)


class Inputs:
    """All inputs of the daily batch, each read lazily on first use.

    ``Inputs(spark, root)`` reads ``<root>/<table>.parquet``; ``replace`` swaps in
    other DataFrames for some tables (for example a rewound tracker).
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if name in TRACKERS:
                df = read_tracker(self._spark, table_path(self._root, name), name)
            else:
                df = read_table(self._spark, self._root, name)
            self._tables[name] = df
        return self._tables[name]

    def check(self, names: Iterable[str] = TABLES) -> "Inputs":
        """Open these inputs now, so a missing table or column fails before any work."""
        for name in names:
            getattr(self, name)
        return self

    def replace(self, **changes: DataFrame) -> "Inputs":
        unknown = [n for n in changes if n not in TABLES]
        if unknown:
            raise ValueError(f"unknown input table(s) {unknown}")
        return Inputs(self._spark, self._root, {**self._tables, **changes})


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Inputs of the daily batch from Parquet files named after the tables."""
    return Inputs(spark, root)
