"""Intermediate data, kept in the shared folder of ``spark.checkpoint.dir`` so that it outlives any executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory. A checkpoint directory must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="gaugebook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/gaugebook-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage, for reused results or iterative computations."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def attach_observation(
    rows: DataFrame, /, **agg_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes one aggregate per keyword on the returned DataFrame's first action."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        ),
        observation,
    )


def checkpoint_and_measure(
    rows: DataFrame, /, **agg_exprs: str
) -> tuple[DataFrame, Row]:
    """Checkpoint ``rows`` and compute one global aggregate per keyword in the same pass."""
    rows, observation = attach_observation(rows, **agg_exprs)
    return checkpoint(rows), Row(**observation.get)


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Pin the physical plan of ``rows`` without copying data. Shuffles run eagerly and can be recovered from lineage.

    Later actions see the same partitions and reuse the shuffle output. This also resets Spark's size estimate, which
    iterative self-joins require: otherwise the estimate's digit count doubles on every iteration, even with
    checkpointing, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )
