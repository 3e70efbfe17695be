import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    octet_length,
    spark_partition_id,
)

from linkrank.operators.pagerank import Ranking
from linkrank.plans import settings
from linkrank.plans.checkpoints import (
    CHECKPOINT_DIR,
    checkpoint,
    scratch_path,
    shared_folder,
)
from linkrank.plans.layout import partition_by_key
from linkrank.plans.links import MAX_BLOCK_BYTES, lay_out
from linkrank.plans.ordering import top_per_group, with_positions, with_running_total
from linkrank.plans.skew import SALT, fan_out, lookup_join, profile_keys
from tests import brute_force
from tests.support import (
    HUB,
    count_persisted_rdds,
    create_edges_df,
    create_df,
    collect_as_dict,
    simulate_executor_loss,
    get_physical_plan,
    rows,
)

# A single hot source key accounts for a third of the edges.
SKEWED_EDGES = [(HUB if n % 3 == 0 else f"s{n % 100}", f"t{n:03d}") for n in range(600)]


def stub_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    """Return a SparkSession stub with no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context, chosen=checkpoint_dirs)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or shared_folder(spark)
    assert checkpoint_dir in scratch_path(spark, "x")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = stub_session_without_checkpoint_dir("yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)
    cluster_session.conf[CHECKPOINT_DIR] = "hdfs:///shared"
    assert (
        [shared_folder(cluster_session)] == cluster_session.chosen == ["hdfs:///shared"]
    )


def test_only_checkpointed_data_survives_executor_loss(spark):
    uuid_df = spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    shuffled_df = uuid_df.repartition(2, "id")
    cached_df = uuid_df.limit(2).cache()
    checkpointed_df = checkpoint(uuid_df)
    before = [df.collect() for df in (shuffled_df, cached_df, checkpointed_df)]
    simulate_executor_loss(spark)
    after = [df.collect() for df in (shuffled_df, cached_df, checkpointed_df)]
    cached_df.unpersist()
    assert [old == new for old, new in zip(before, after)] == [False, False, True]


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    local_session = stub_session_without_checkpoint_dir("local[2]")
    assert [shared_folder(local_session)] == local_session.chosen


@pytest.mark.parametrize(
    "text, size", [("10485760b", 10 << 20), ("2MB", 2 << 20), ("-1", -1)]
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, text, size):
    with settings.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert settings.get_broadcast_threshold(spark) == size


def test_partition_count_scales_with_data_size(spark):
    assert settings.choose_partition_count(spark, 0) == 1
    assert settings.choose_partition_count(spark, 10, wanted=30) == 30
    assert settings.choose_partition_count(
        spark, 10**10
    ) == settings.choose_partition_count(spark, 10**10, 30)
    assert settings.choose_partition_count(spark, 10**10) == 5000
    assert settings.choose_partition_count(spark, 10**13) == 40_000


def test_session_partition_count_is_used_when_aqe_coalescing_is_disabled(spark):
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert settings.choose_partition_count(spark, 10) == 8


def test_config_and_cache_are_restored_after_failure(spark):
    before = spark.conf.getAll, count_persisted_rdds(spark)
    with pytest.raises(ZeroDivisionError):
        with lay_out(
            create_edges_df(spark, "ab ba"), storage_level=StorageLevel.DISK_ONLY
        ) as links:
            assert links.sources().count() == 2
            assert "InMemoryTableScan" in get_physical_plan(links.sources())
            raise ZeroDivisionError
    assert (spark.conf.getAll, count_persisted_rdds(spark)) == before


@pytest.mark.parametrize("num_partitions", [2, 30])
def test_iteration_shuffles_only_partial_sums(spark, num_partitions):
    with lay_out(
        create_edges_df(spark, SKEWED_EDGES), num_partitions=num_partitions
    ) as links:
        ranking = Ranking(links)
        plan = get_physical_plan(
            ranking.iterate(ranking.iterate(ranking.initial_ranks()))
        )
    plan_lines = plan.splitlines()
    shuffle_indices = [n for n, line in enumerate(plan_lines) if "Exchange" in line]
    assert len(shuffle_indices) == 2
    assert all(f", {num_partitions})" in plan_lines[n] for n in shuffle_indices)
    assert all("partial_sum" in plan_lines[n + 1] for n in shuffle_indices)
    assert "Broadcast" not in plan


def test_join_hashes_narrow_values_and_sort_merges_wide_values(spark):
    with lay_out(create_edges_df(spark, SKEWED_EDGES)) as links:
        ranks_df = Ranking(links).run(0)
        narrow_plan = get_physical_plan(links.join(ranks_df))
        wide_plan = get_physical_plan(links.join(ranks_df.select("id", array("rank"))))
    join_node, left_plan, *_ = narrow_plan[
        narrow_plan.index("ShuffledHashJoin") :
    ].split("+- *", 2)
    assert "BuildRight" in join_node and "targets" in left_plan
    assert "SortMergeJoin" in wide_plan and wide_plan.count("Sort [") == 1


def test_blocks_with_long_titles_stay_within_byte_limit(spark):
    edges = [(HUB, f"{n} {'x' * 5000}") for n in range(1200)] + [("a", HUB), (HUB, "a")]
    edges += [("b", f"{n} {'x' * 5000}") for n in range(100)] + [("a", "b")]
    with lay_out(create_edges_df(spark, edges)) as links:
        block_sizes_df = links.blocks.select(
            octet_length(array_join("targets.dst", ""))
        )
        assert max(rows(block_sizes_df))[0] <= MAX_BLOCK_BYTES
        assert links.profile.partitions > 1 and rows(
            links.profile.hot.select("src")
        ) == [(HUB,)]
        assert collect_as_dict(Ranking(links).run(3)) == pytest.approx(
            brute_force.pagerank(edges, 3)
        )


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    def test_only_hub_is_detected_as_hot_key(self, spark):
        profile = profile_keys(create_edges_df(spark, SKEWED_EDGES), ["src"])
        assert rows(profile.hot.select("src")) == [(HUB,)]
        assert profile_keys(create_edges_df(spark, SKEWED_EDGES), ["dst"]).hot is None

    @pytest.mark.parametrize("distinct, out_degree", [(False, 500), (True, 201)])
    def test_hot_key_is_split_into_small_blocks_preserving_out_degree(
        self, spark, distinct, out_degree
    ):
        edges_df = create_edges_df(spark, SKEWED_EDGES + [(HUB, "copy")] * 300)
        with lay_out(edges_df, distinct=distinct) as links:
            hub_blocks_df = links.blocks.filter(col("src") == HUB)
            block_stats = rows(
                hub_blocks_df.select(F.size("targets"), spark_partition_id())
            )
            degrees = rows(
                links.join(create_df(spark, [(HUB,)], "id string")).select("out_weight")
            )
        block_sizes, partition_ids = zip(*block_stats)
        assert sum(block_sizes) == 201 and max(block_sizes) < 20
        assert degrees == [(out_degree,)] * 201
        assert len(set(partition_ids)) == 9

    def test_oversized_partitions_use_sort_merge_join_on_presorted_links(self, spark):
        with settings.overridden(spark, {settings.MAX_PARTITIONS: 2}):
            with lay_out(
                create_edges_df(spark, SKEWED_EDGES), num_partitions=1
            ) as links:
                ranking = Ranking(links)
                ranks_df = ranking.iterate(ranking.run(0))
                plan = get_physical_plan(ranks_df)
        assert "SortMergeJoin" in plan and plan.count("Sort [") == 1
        assert collect_as_dict(ranks_df) == pytest.approx(
            brute_force.pagerank(SKEWED_EDGES, 1)
        )

    def test_partition_by_key_splits_only_hot_keys(self, spark):
        partitioned_df = partition_by_key(
            create_edges_df(spark, SKEWED_EDGES), "src", 10
        )
        actual = rows(partitioned_df.withColumn("partition", spark_partition_id()))
        partitions_per_key = Counter(
            src for src, _ in {(src, partition) for src, _, partition in actual}
        )
        assert sorted(row[:2] for row in actual) == sorted(SKEWED_EDGES)
        assert partitions_per_key.pop(HUB) > 5 and set(partitions_per_key.values()) == {
            1
        }

    def test_large_lookup_table_uses_salted_join(self, spark):
        lookup_df = create_df(
            spark, [(HUB, 1), ("s1", 2), ("unused", 3)], "src string, value int"
        )
        joined_df = lookup_join(
            create_edges_df(spark, SKEWED_EDGES), lookup_df, ["src"], "left"
        )
        value_by_src = {HUB: 1, "s1": 2}
        assert collect_as_dict(joined_df) == {
            (src, dst): value_by_src.get(src) for src, dst in SKEWED_EDGES
        }
        join_nodes = [
            line
            for line in get_physical_plan(joined_df).splitlines()
            if "SortMergeJoin" in line
        ]
        assert join_nodes and all(SALT in node for node in join_nodes)

    def test_large_fan_out_is_distributed_across_all_partitions(self, spark):
        stop_by_key = {"short": 1, "one run": 4096, HUB: 90_001}
        input_df = create_df(spark, stop_by_key.items(), "id string, stop bigint")
        exploded_df = fan_out(input_df, "offset", col("stop"), step=2)
        actual = rows(exploded_df.select("id", "offset", spark_partition_id()))
        expected = [
            (key, offset)
            for key, stop in stop_by_key.items()
            for offset in range(0, stop, 2)
        ]
        assert sorted(row[:2] for row in actual) == sorted(expected)
        assert len({partition for key, _, partition in actual if key == HUB}) == 3

    def test_positions_are_exact_across_hot_key_range_partitions(self, spark):
        shuffled_edges = random.Random(1).sample(SKEWED_EDGES, len(SKEWED_EDGES))
        numbered_df = with_positions(
            create_edges_df(spark, shuffled_edges), ["src"], ["dst"]
        )
        adjacency = {
            src: sorted(d for s, d in SKEWED_EDGES if s == src)
            for src, _ in SKEWED_EDGES
        }
        expected = [
            (s, d, adjacency[s].index(d) + 1, len(adjacency[s]))
            for s, d in SKEWED_EDGES
        ]
        assert sorted(rows(numbered_df)) == sorted(expected)

    def test_global_running_total_spans_partitions(self, spark):
        totals_df = with_running_total(spark.range(100), [], [desc("id")], col("id"))
        ids_desc = range(99, -1, -1)
        assert collect_as_dict(totals_df) == dict.fromkeys(
            zip(ids_desc, accumulate(ids_desc)), 4950
        )


def test_lookup_table_is_broadcast_only_within_size_threshold(spark):
    edges_df = create_edges_df(spark, SKEWED_EDGES)
    with settings.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        for length, is_broadcast in [(10, True), (2000, False)]:
            lookup_df = create_df(
                spark, [(HUB, "x" * length)], "src string, value string"
            )
            assert (
                "Broadcast"
                in get_physical_plan(lookup_join(edges_df, lookup_df, ["src"]))
            ) == is_broadcast


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(create_edges_df(spark, SKEWED_EDGES), ["src"], ["dst"], 2)
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[-1]
    assert rows(top_df.filter(col("src") == HUB)) == [
        (HUB, "t000", 1),
        (HUB, "t003", 2),
    ]
