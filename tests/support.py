"""Helpers for building test inputs and comparing results."""

import random
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.sources.tables import SCHEMAS

HUB = "hub"


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_edges_df(spark: SparkSession, edges) -> DataFrame:
    """Create an edge DataFrame from pairs or a string of single-letter ID pairs, e.g. ``"ab bc"``."""
    pairs = edges.split() if isinstance(edges, str) else edges
    return create_df(spark, pairs, "src string, dst string")


def create_lines_df(spark: SparkSession, lines) -> DataFrame:
    return create_df(spark, enumerate(lines), "line_id bigint, line string")


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(directory: Path) -> list[str]:
    texts = [
        part_file.read_text(encoding="utf-8") for part_file in directory.rglob("part-*")
    ]
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def read_table_rows(dataset: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset}/{table_name}.parquet").to_pylist()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and setting each timestamp's time zone to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    ]


def collect_as_dict(df: DataFrame) -> dict:
    """Collect the last column into a dict keyed by the preceding columns. Keys must be unique."""
    records = rows(df)
    mapping = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in records}
    assert len(mapping) == len(records)
    return mapping


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_rows(records):
        return sorted(
            records, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def assert_matches_sql(result: pa.Table, query: str, dataset: str) -> None:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{dataset}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(query).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(rows(result), rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_persisted_rdds(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle output and removing cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


def make_skewed_graph(seed: int = 0, pages: int = 80) -> list[tuple[str, str]]:
    """Generate a random graph where about a third of the edges leave one hub and a third enter it.

    The graph also includes heavily duplicated edges, edge-case IDs, self-loops, a dangling node,
    a chain with no incoming edges, a cycle with no outgoing edges, and disconnected components.
    """
    rng = random.Random(seed)
    ids = [str(n) for n in range(pages)] + [
        "",
        "01",
        "1 ",
        "a,(b)",
        "é",
        "\U0001f600",
        "\uffff",
    ]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(pages + 40)]
    edges += [(HUB, page) for page in rng.sample(ids, pages - 5)] + [(HUB, "7")] * 40
    edges += [(page, HUB) for page in rng.sample(ids, pages - 5)] + [("9", HUB)] * 30
    edges += [
        ("3", "3"),
        (HUB, HUB),
        ("3", "dead end"),
        ("c1", "c2"),
        ("c2", "c3"),
        ("c3", HUB),
    ]
    edges += [("c1", "tendril"), (HUB, "r1"), ("r1", "r2"), ("r2", "r3"), ("r3", "r1")]
    edges += [("i1", "i2"), ("i2", "i1"), ("alone", "alone")]
    rng.shuffle(edges)
    return edges
