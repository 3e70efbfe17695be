import random

import pytest
from pyspark.sql.functions import col, expr, first, hll_sketch_agg, hll_union_agg

from linkrank.operators import centrality
from linkrank.plans import relay
from tests.scaling.traffic import LONG_TITLE_EDGES, shuffling
from tests.support import create_edges_df, create_df, collect_as_dict, rows


def test_sketches_are_not_shuffled_row_by_row(spark):
    with shuffling(spark) as shuffle_metrics:
        actual = collect_as_dict(
            centrality.harmonic_centrality(
                create_edges_df(spark, LONG_TITLE_EDGES).coalesce(1)
            )
        )
    assert actual.keys() == dict(LONG_TITLE_EDGES).keys()
    assert shuffle_metrics.rows < 7 * len(actual)


def test_estimates_are_independent_of_unpack_batch_size(spark, monkeypatch):
    rng = random.Random(0)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(2000)]
    edges = create_df(spark, pairs, "src bigint, dst bigint")
    baseline = collect_as_dict(centrality.harmonic_centrality(edges))
    monkeypatch.setattr(relay, "_SHELF_BYTES", 200_000)
    assert collect_as_dict(centrality.harmonic_centrality(edges)) == baseline


@pytest.mark.parametrize("items", [3, 20, 500])
def test_rebuilt_sketch_matches_hll_union_agg(spark, items):
    groups = spark.range(20 * items).groupBy(expr(f"id div {items} AS page"))
    sketches = groups.agg(hll_sketch_agg("id", 9).alias("sketch"))
    agg_exprs = hll_union_agg("sketch"), first(
        centrality._rebuild_sketch(col("sketch"))
    )
    assert all(
        expected == actual
        for _, expected, actual in rows(sketches.groupBy("page").agg(*agg_exprs))
    )
