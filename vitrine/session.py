"""Session settings and shared storage for jobs that write files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at
# run time: it turns a join into a broadcast join only when the measured size
# of a side is below the threshold, splits hot keys of skewed sort-merge
# joins into several tasks, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "vitrine", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is created and
    set as the checkpoint directory; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            root = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
            sc.setCheckpointDir(root)
            spark.conf.set("spark.checkpoint.dir", root)
    return root


def stored_once(df: DataFrame) -> DataFrame:
    """Compute a table now and read it from the shared checkpoint folder from
    then on: later steps don't repeat its work, and a lost executor loses
    nothing. Spark deletes the files when the table is no longer in use, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    context, root = df.sparkSession.sparkContext, checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one
    job run; the job creates it by writing into it."""
    return os.path.join(checkpoint_root(spark), "vitrine", f"{name}-{uuid.uuid4().hex}")
