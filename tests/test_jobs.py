import pytest
from pyspark import StorageLevel
from pyspark.errors import AnalysisException, PySparkException

from linkrank import (
    iter_ranks,
    rank_edge_list,
    rank_edge_list_resumably,
    rank_wiki_dump,
)
from linkrank.queries import steps
from linkrank.sources import text
from linkrank.sources.text import read_lines
from tests import brute_force
from tests.support import (
    count_persisted_rdds,
    collect_as_dict,
    read_text,
    rows,
    make_skewed_graph,
    read_table_rows,
    write_text,
)

GRAPH = [(src, dst) for src, dst in make_skewed_graph() if dst]
CACHE = StorageLevel.MEMORY_ONLY


@pytest.fixture
def crawl(tmp_path) -> str:
    return write_text(
        tmp_path / "crawl.txt", ["# made-up crawl", *map("\t".join, GRAPH)]
    )


@pytest.fixture
def dump(tmp_path) -> str:
    write_text(
        tmp_path / "dump" / "links-1", ["A\tÉcole", "no target", "a\tCategory:X"]
    )
    write_text(
        tmp_path / "dump" / "links-2", ["école\tUnited States\t", "united states\ta"]
    )
    return str(tmp_path / "dump")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "ranks"


def test_read_lines_accepts_files_directories_and_globs(spark, dump, tmp_path):
    (tmp_path / "other").write_bytes(b'"quoted\r\n\r\nlast')
    assert rows(read_lines(spark, str(tmp_path / "other"))) == [
        ('"quoted',),
        ("",),
        ("last",),
    ]
    assert read_lines(spark, f"{dump}/*-2").count() == 2
    assert read_lines(spark, [dump, str(tmp_path / "other")]).count() == 8


def test_edge_list_job_writes_one_line_per_page(spark, crawl, output):
    ranks = collect_as_dict(rank_edge_list(spark, crawl, str(output)))
    written_rows = [line[1:-1].rsplit(",", 1) for line in read_text(output)]
    assert {page: float(rank) for page, rank in written_rows} == ranks
    assert ranks == pytest.approx(brute_force.pagerank(GRAPH, 10), rel=1e-9)


@pytest.mark.parametrize("job", [rank_edge_list, rank_wiki_dump])
def test_existing_output_is_not_overwritten(spark, crawl, output, job):
    write_text(output / "part-0", ["earlier"])
    with pytest.raises(FileExistsError):
        job(spark, crawl, str(output))
    assert read_text(output) == ["earlier"]


@pytest.mark.parametrize("job", [rank_edge_list, rank_wiki_dump])
@pytest.mark.parametrize("name", ["missing.txt", "missing-*"])
def test_missing_input_raises_path_not_found(spark, tmp_path, output, job, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / name), str(output))


def test_malformed_line_fails_job_without_writing_output(spark, tmp_path, output):
    input_path = write_text(tmp_path / "bad.txt", ["a\tb", "", "b\ta"])
    with pytest.raises(PySparkException, match="fewer than two fields"):
        rank_edge_list(spark, input_path, str(output))
    assert not output.exists()


def test_all_malformed_lines_are_quarantined(spark, tmp_path, output):
    malformed = ["", "", "\t", "a b", "a b", "c\t"]
    input_path = write_text(
        tmp_path / "bad.txt", ["a\tb", "#", *malformed, "b\ta\textra"]
    )
    rank_edge_list(
        spark, input_path, str(output), iterations=1, quarantine=str(tmp_path / "aside")
    )
    assert read_text(tmp_path / "aside") == malformed
    assert read_text(output) == ["(a,1.0)", "(b,1.0)"]


def test_cached_data_is_unpersisted_between_runs(spark, tmp_path):
    initial_rdd_count = count_persisted_rdds(spark)
    for page in "ab":
        input_path = write_text(tmp_path / "same-name.txt", [f"{page}\t{page}"])
        assert collect_as_dict(
            rank_edge_list(spark, input_path, iterations=1, storage_level=CACHE)
        ) == {page: 1}
        assert count_persisted_rdds(spark) == initial_rdd_count


def test_bucketed_output_is_partitioned_by_bucket(spark, dump, output):
    ranks_df = rank_wiki_dump(spark, dump, str(output), iterations=1, buckets=30)
    assert collect_as_dict(ranks_df.drop("rank")) == {
        "a": 7,
        "united states": 7,
        "école": 22,
    }
    assert read_text(output / "bucket=7") == ["(a,1.0)", "(united states,1.0)"]
    assert read_text(output / "bucket=22") == ["(école,1.0)"]


def test_iter_ranks_yields_in_bucket_order(spark, dump):
    ranks_df = rank_wiki_dump(
        spark, f"{dump}/links-*", buckets=337, storage_level=CACHE
    )
    assert list(iter_ranks(ranks_df)) == [
        ("a", 1.0),
        ("united states", 1.0),
        ("école", 1.0),
    ]


def test_keep_categories_includes_category_pages(spark, dump):
    assert "category:x" in collect_as_dict(
        rank_wiki_dump(spark, dump, iterations=1, keep_categories=True)
    )


def test_resume_ignores_partially_written_iteration(spark, crawl, tmp_path, output):
    progress_dir = tmp_path / "progress"
    paths = crawl, str(output), str(progress_dir)
    assert rank_edge_list_resumably(spark, *paths, iterations=4, stop_after=2) is None
    assert not output.exists()
    initial_commits = set((progress_dir / "commits").iterdir())
    # Simulate uncommitted files from an iteration that was killed mid-write.
    write_text(
        progress_dir / "data" / "unfinished" / "part-0.parquet", ["made-up garbage"]
    )

    ranks_df = rank_edge_list_resumably(spark, *paths, iterations=4)

    assert collect_as_dict(ranks_df) == pytest.approx(
        brute_force.pagerank(GRAPH, 4), rel=1e-9
    )
    assert initial_commits < set((progress_dir / "commits").iterdir())
    assert len(list((progress_dir / "commits").glob("0*"))) == 4


def test_resume_rejects_different_input(spark, crawl, tmp_path, output):
    progress_dir = str(tmp_path / "progress")
    rank_edge_list_resumably(spark, crawl, str(output), progress_dir, stop_after=1)
    other_path = write_text(tmp_path / "other.txt", ["a\tb"])
    with pytest.raises(ValueError, match="another input"):
        rank_edge_list_resumably(spark, other_path, str(output), progress_dir)


def test_resume_rejects_overwritten_input(spark, tmp_path, output):
    input_path = tmp_path / "links.txt"
    paths = (
        write_text(input_path, ["a\tb", "b\ta"]),
        str(output),
        str(tmp_path / "progress"),
    )
    rank_edge_list_resumably(spark, *paths, stop_after=1)
    write_text(input_path, ["x\ty", "a\ta"])
    with pytest.raises(ValueError, match="another input"):
        rank_edge_list_resumably(spark, *paths)


def test_retry_succeeds_when_failed_run_already_wrote_quarantine(
    spark, tmp_path, output, monkeypatch
):
    def fail_write(*_):
        raise OSError("made-up crash")

    input_path = write_text(tmp_path / "bad.txt", ["a\ta", "cut off"])
    options = {"iterations": 1, "quarantine": str(tmp_path / "aside")}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(text, "write_ranks", fail_write)
        rank_edge_list(spark, input_path, str(output), **options)
    assert collect_as_dict(
        rank_edge_list(spark, input_path, str(output), **options)
    ) == {"a": 1.0}
    assert read_text(tmp_path / "aside") == ["cut off"]


def test_scan_text_glob_reads_one_file_per_shard(spark, small_dataset):
    shards = {row["shard"] for row in read_table_rows(small_dataset, "wiki_link_lines")}
    assert (
        len(steps.scan_text_glob(spark, small_dataset).inputFiles()) == len(shards) > 1
    )
