"""Smoke-test built-in queries that have no reference SQL on small and empty datasets."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkrank.queries import (
    profiles,
    ranking,
    reports,
    structure,
    tables,
)
from linkrank.sources.tables import SCHEMAS
from tests.support import create_arrow_table, count_persisted_rdds

QUERIES_WITHOUT_SQL = [
    reports.approx_rank_quantiles,
    profiles.approx_distinct_referrers,
    tables.link_aware_partitioning,
    structure.core_numbers,
]


@pytest.fixture(scope="module")
def datasets(spark, small_dataset, tmp_path_factory) -> dict[str, str]:
    empty_dataset_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table([], schema), empty_dataset_dir / f"{name}.parquet"
        )
    return {"small": small_dataset, "empty": str(empty_dataset_dir)}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected tests' queries concurrently, one session per thread, and yield futures."""
    thread_local = threading.local()

    def init_session() -> None:
        thread_local.session = spark.newSession()

    def run_query(query, dataset: str) -> pa.Table:
        initial_conf = thread_local.session.conf.getAll
        result = query(thread_local.session, datasets[dataset]).toArrow()
        assert thread_local.session.conf.getAll == initial_conf
        return result

    initial_rdd_count = count_persisted_rdds(spark)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4, initializer=init_session)
    yield {
        (case["query"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
    assert count_persisted_rdds(spark) == initial_rdd_count


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("dataset", ["small", "empty"])
def test_result_is_empty_iff_input_is_empty(results, dataset, query):
    assert (results[query, dataset].result().num_rows == 0) == (dataset == "empty")
