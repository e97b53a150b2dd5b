"""Writing the result of a large step before the next one starts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from solvestats.session import cut_lineage


def written(df: DataFrame, name: str) -> DataFrame:
    """``cut_lineage``, after which executors may delete the step's shuffles.

    Spark keeps shuffle files until the driver's JVM collects the objects that
    describe them, which on a quiet driver may be long after the job.  Steps
    that shuffle whole corpora would pile up on the executors' disks.
    """
    out = cut_lineage(df, name)
    context = getattr(df.sparkSession, "_sc", None)
    if context is not None:
        # The first collection finalises what holds the job, the second frees it.
        context._jvm.System.gc()
        time.sleep(0.3)
        context._jvm.System.gc()
    return out
