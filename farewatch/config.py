"""Defaults of the dataflow and helpers for the shared work folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Tumbling event-time window of the offer aggregate, in seconds.
WINDOW_SECONDS = 60
# Commit interval: updates leave the window aggregate once per tick of arrival time.
TICK_SECONDS = 10
# Retention of window state: offers for windows that ended this long before
# stream time are dropped.
RETENTION_SECONDS = 24 * 3600
# First start of a consumer when backfilling from a dump.
DEFAULT_FIRST_START = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, stored tables and lineage cuts under it,
    so that they survive the loss of an executor.  The setting is read from
    the session; it is an error if the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/farewatch/{job}-{uuid.uuid4().hex}"
