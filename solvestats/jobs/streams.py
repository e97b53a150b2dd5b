"""Incremental queries: each consumes one stored table as a file stream into a
fresh work folder (checkpoint and output table) and returns the final table.

The stream source is the table's folder of part files, where new files land;
rerunning the same function with the same work folder picks up only the new
ones.  A table stored as a single file is read from the folder that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvestats.schemas import TABLE_SCHEMAS
from solvestats.session import new_run_dir
from solvestats.sources.tables import read_table, table_path
from solvestats.streaming import incremental
from solvestats.streaming.sink import file_stream


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to read as a stream, and the file in it if the table is one file."""
    path = table_path(data_dir, name)
    files = read_table(spark, data_dir, name).inputFiles()
    if files and not all(f.endswith(f"/{name}.parquet") for f in files):
        return path, None
    return data_dir, f"{name}.parquet"


def stream_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    source, file = _source(spark, data_dir, "site_pages")
    return incremental.stream_current_pages(spark, source, new_run_dir(spark, "stream_site_pages"), file_glob=file)


def upsert_members_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    source, file = _source(spark, data_dir, "site_pages")
    return incremental.stream_members(spark, source, new_run_dir(spark, "upsert_members"), file_glob=file)


def stream_clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    source, file = _source(spark, data_dir, "resolution_cells")
    return incremental.stream_clean_activity(spark, source, new_run_dir(spark, "stream_clean_activity"), file_glob=file)


def stream_activity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    source, file = _source(spark, data_dir, "event_snapshot")
    return incremental.stream_activity_per_year(spark, source, new_run_dir(spark, "stream_activity_per_year"), file_glob=file)


def stream_top_n_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    source, file = _source(spark, data_dir, "event_snapshot")
    return incremental.stream_top_n_by_year(spark, source, new_run_dir(spark, "stream_top_n_by_year"), 3, file_glob=file)


def upsert_activity_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each profile's latest fetch, which replaces all earlier ones."""
    source, file = _source(spark, data_dir, "site_pages")
    return incremental.stream_page_activity(spark, source, new_run_dir(spark, "upsert_activity"), file_glob=file)


def stream_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly metrics, kept current while members and events both arrive."""
    streams = []
    for name in ("profile_snapshot", "event_snapshot"):
        source, file = _source(spark, data_dir, name)
        streams.append(file_stream(spark, source, TABLE_SCHEMAS[name], file))
    return incremental.stream_yearly_metrics(spark, *streams, new_run_dir(spark, "stream_yearly_metrics"))
