"""Resolve wiki redirect chains to their final target pages."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from linkrank.operators.cleaning import drop_namespaces, lowercase
from linkrank.operators.edges import count_pairs_per_batch
from linkrank.plans.checkpoints import (
    as_scratch_table,
    checkpoint,
    checkpoint_with_metrics,
)
from linkrank.plans.skew import lookup_join

_JUMPS_PER_TABLE = 8


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Resolve each lowercased ``from_title`` to a ``final_title`` and ``hops``, or flag ``loops``.

    If a title has multiple targets, the smallest is used. Pointer jumping resolves a chain of n
    hops in about log2(n) iterations. Once an iteration resolves no new chains, all remaining
    redirects lead into cycles.
    """
    state = (
        lowercase(redirects.dropna(subset="to_title"), "from_title", "to_title")
        .groupBy("from_title")
        .agg(F.min("to_title").alias("to_title"))
        .withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    )
    is_resolved = col("ended")
    state, metrics = checkpoint_with_metrics(state, open=F.count("*"))
    for iteration in count(1):
        prev_unresolved = metrics["open"]
        state, metrics = checkpoint_with_metrics(
            _pointer_jump(state), open=count_if(~is_resolved)
        )
        if metrics["open"] in (0, prev_unresolved):
            break
        if iteration % _JUMPS_PER_TABLE == 0:
            state = as_scratch_table(state)
    return state.select(
        "from_title",
        when(is_resolved, col("to_title")).alias("final_title"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("loops"),
    )


def follow_redirects(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    """Rewrite each edge to its final redirect target, returning ``src``, ``dst`` and ``links``.

    Edges that lead into a cycle or out of the article namespace are dropped. A pair may span
    multiple rows; sum ``links`` to get its total.
    """
    resolved = (
        resolve_redirects(redirects).withColumnRenamed("from_title", "dst").drop("hops")
    )
    resolved_edges = (
        lookup_join(checkpoint(count_pairs_per_batch(edges)), resolved, ["dst"], "left")
        .filter(~coalesce("loops", lit(False)))
        .select("src", coalesce("final_title", "dst").alias("dst"), "links")
    )
    return checkpoint(drop_namespaces(resolved_edges))


def _pointer_jump(state: DataFrame) -> DataFrame:
    successors = state.toDF("to_title", "next_title", "next_hops", "next_ended")
    return lookup_join(state, successors, ["to_title"], "left").select(
        "from_title",
        coalesce("next_title", "to_title").alias("to_title"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
