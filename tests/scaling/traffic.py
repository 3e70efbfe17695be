"""Shuffle metrics helper and a long-title test graph that exposes excess shuffling."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession

from linkrank.plans.settings import overridden


@contextmanager
def shuffling(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle writes with auto-broadcast joins disabled, setting ``bytes`` and ``rows`` on exit."""
    metrics_system = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics_system.getSourcesByName("executor").head().metricRegistry()
    counters = [
        registry.counter(f"shuffle{unit}Written") for unit in ("Bytes", "Records")
    ]
    metrics = SimpleNamespace()
    start_counts = [counter.getCount() for counter in counters]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    metrics.bytes, metrics.rows = (
        counter.getCount() - start for counter, start in zip(counters, start_counts)
    )


def _graph_with_long_titles() -> list[tuple[str, str]]:
    # Use random titles so that compression does not hide the shuffle volume.
    rng = random.Random(0)
    titles = [rng.randbytes(500).hex() for _ in range(300)]
    edges = [(src, dst) for src in titles for dst in rng.sample(titles, 8)]
    return rng.sample(edges, len(edges))


LONG_TITLE_EDGES = _graph_with_long_titles()
LONG_TITLE_BYTES = sum(len(src) + len(dst) for src, dst in LONG_TITLE_EDGES)
