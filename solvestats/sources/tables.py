"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solvestats import schemas
from solvestats.session import path_join


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a missing path reads as empty.

    The declared schema is enforced (no inference), so column pruning and
    filter pushdown reach the scan and an absent table still has its columns.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables (``site_pages``, ``event_snapshot``, ...)."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])
