"""Session helpers: a recommended configuration and the lineage-cutting folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs are tuned for.  Adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The widest staged table has more than 100 columns; keep it inside whole-stage codegen.
    "spark.sql.codegen.maxFields": "200",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gtmforge", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for reliable checkpoints that driver and executors share.

    The session names it in ``spark.checkpoint.dir``.  A session on one machine
    that names none gets a temporary folder; on a cluster that would lie on the
    driver's own disk, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return a plan that starts there.

    Iterative jobs call this between rounds so that a lost executor replays one
    round, not the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def without_summary(model: PipelineModel) -> PipelineModel:
    """``model`` with its last stage read back from the session's checkpoint folder.

    A classifier fresh from training holds a summary that refers to the session.  Once anything in that session
    was observed while it was written, tasks can't be sent such a model.  A stored one has no summary.
    """
    *others, last = model.stages
    path = f"{checkpoint_dir(SparkSession.active())}/model-{uuid.uuid4().hex}"
    last.save(path)
    return PipelineModel([*others, type(last).load(path)])
