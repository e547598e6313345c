"""Raw input tables of the warehouse.

A table folder holds one Parquet dataset per raw input:

* ``log_lines``   (log_offset, received_at, line)       behaviour-log lines as received
* ``db_changes``  (seq, commit_time, topic, op, before, after)   row changes of the shop database
* ``route_rules`` (seq, commit_time, op, source_table, operate_type, sink_*)   routing configuration changes
* ``term_dict``   (term_id, term, weight)               dictionary of search terms
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

DB_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
    ]
)

ROUTE_RULES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("operate_type", T.StringType()),
        T.StructField("sink_type", T.StringType()),
        T.StructField("sink_table", T.StringType()),
        T.StructField("sink_columns", T.StringType()),
        T.StructField("sink_pk", T.StringType()),
        T.StructField("sink_extend", T.StringType()),
    ]
)

TERM_DICT = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.LongType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "log_lines": LOG_LINES,
    "db_changes": DB_CHANGES,
    "route_rules": ROUTE_RULES,
    "term_dict": TERM_DICT,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a table in a folder: ``name.parquet`` (file or directory) or ``name``."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one raw table with its declared schema (no inference, columns in declared order)."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def follow_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table as a stream of its files, be it a single file or a folder of them."""
    # A pattern, since Spark follows a plain path only if it is a folder.
    return spark.readStream.schema(TABLES[name]).parquet(os.path.join(base_dir, f"{{{name},{name}.parquet}}"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or None when nothing has been written there yet; every other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The last one is raised for the folder of a stream that has written no row.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134"):
            return None
        raise
