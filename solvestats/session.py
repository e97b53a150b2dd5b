"""Session-level helpers: where jobs put the tables they write.

Jobs that persist results (quarantine tables, current-page tables, streaming
state and sinks, report snapshots) write below the shared folder the cluster
names in ``spark.checkpoint.dir``.  A session on one machine may leave it
unset and then uses its warehouse folder; on a cluster, whose machines may not
share that folder, the setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect).
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "solvestats")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the storage root."""
    return _join(storage_root(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The result survives executor loss, its plan starts at a scan (short
    lineage, no recomputation of the inputs), and unlike an RDD checkpoint
    the data is computed once and stored columnar, so later filters and
    projections push down into the read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Cores of the cluster, or the shuffle width where the context is remote."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_join(root: str, *parts: str) -> str:
    return _join(root, *parts)
