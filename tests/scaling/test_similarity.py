import random

from linkrank.operators.similarity import find_cocited_pages
from tests import brute_force
from tests.scaling.traffic import shuffling
from tests.support import assert_same_rows, create_edges_df, rows


def test_pairs_with_incidental_referrer_overlap_are_not_shuffled(spark):
    rng = random.Random(0)
    referrers = {
        f"p{n}": {f"r{m}" for m in rng.sample(range(150), 6)} for n in range(1200)
    }
    referrers |= {f"wide{n}": {f"w{m}" for m in range(n, n + 100)} for n in (0, 60, 61)}
    with shuffling(spark) as shuffle_metrics:
        actual = rows(
            find_cocited_pages(
                create_edges_df(
                    spark, [(src, dst) for dst in referrers for src in referrers[dst]]
                )
            )
        )
    assert_same_rows(actual, brute_force.similar_sets(referrers, 0.25, 3))
    assert ("wide0", "wide60", 40, 0.25) in actual
    assert shuffle_metrics.rows < 25 * sum(map(len, referrers.values()))
