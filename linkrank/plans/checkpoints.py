"""Checkpoints and scratch tables, kept on shared storage to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from itertools import batched, count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from linkrank.plans.settings import overridden

CHECKPOINT_DIR = "spark.checkpoint.dir"
STEPS_PER_CHECKPOINT = 5
STEPS_PER_CONVERGENCE_CHECK = 3

_CHECKPOINT_WRITE_CONF = {
    # Shuffle files are not read again once the result is stored, so Spark can delete them at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``.

    Only a local-mode session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linkrank-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a reliable checkpoint, truncating its lineage."""
    shared_folder(df.sparkSession)
    with overridden(df.sparkSession, _CHECKPOINT_WRITE_CONF):
        # A new query picks up the settings, and shares no shuffle with other uses of ``df``.
        return df.select("*").checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate aggregates over all of its rows in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def run_iterations(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` for the given ``iterations``, checkpointing periodically and at the end.

    The steps between two checkpoints run as one job, so ``step`` should use its argument once.
    """
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            state = checkpoint(state)
    return checkpoint(state)


def iterate_until_converged(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    is_active: Column,
    max_iterations: int | None = None,
) -> tuple[DataFrame, bool]:
    """Apply ``step`` until no row matches ``is_active`` or ``max_iterations`` is reached.

    Return the final state and whether it converged. Several steps run as one job between
    convergence checks, so ``step`` must leave a converged state unchanged.
    """
    steps = count() if max_iterations is None else range(max_iterations)
    for batch in batched(steps, STEPS_PER_CONVERGENCE_CHECK):
        for _ in batch:
            state = step(state)
        state, metrics = checkpoint_with_metrics(state, active=count_if(is_active))
        if metrics["active"] == 0:
            return state, True
    return state, False


def as_scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    Unlike a checkpoint, this compresses the rows, discards their partitioning, and resets the
    optimizer's size estimate. Iterative self-joins need that reset, as each iteration squares the
    estimate until query planning stalls on the arithmetic.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with overridden(spark, _CHECKPOINT_WRITE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
