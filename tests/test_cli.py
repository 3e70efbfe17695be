import pyarrow.parquet as pq
import pytest

from linkrank.cli import main
from tests.support import read_text, write_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def links(tmp_path) -> str:
    return write_text(tmp_path / "links.txt", ["A\tb", "b\tA"])


def test_saved_ranks_can_be_reimported(links, tmp_path):
    main(["edge-list", links, f"{tmp_path}/ranks", "--iterations=1", "--cache=disk"])
    main(
        ["import-ranks", f"{tmp_path}/ranks", f"{tmp_path}/table", f"{tmp_path}/aside"]
    )
    assert read_text(tmp_path / "ranks") == ["(A,1.0)", "(b,1.0)"]
    assert sorted(pq.read_table(tmp_path / "table")["id"].to_pylist()) == ["A", "b"]


def test_prints_ranks_when_output_path_is_omitted(links, capsys):
    main(["wiki", links, "--iterations=1", "--buckets=2", "--partitions=3"])
    assert capsys.readouterr().out == "(b,1.0)\n(a,1.0)\n"


def test_rerunning_command_resumes_stopped_run(links, tmp_path):
    command = [
        "resumable",
        links,
        f"{tmp_path}/ranks",
        f"{tmp_path}/progress",
        "--iterations=2",
    ]
    main([*command, "--stop-after=1"])
    assert not (tmp_path / "ranks").exists()
    main(command)
    assert read_text(tmp_path / "ranks") == ["(A,1.0)", "(b,1.0)"]


def test_lists_and_runs_query(small_dataset, tmp_path, capsys):
    main(["list"])
    assert "\ngraph_summary: " in capsys.readouterr().out
    main(["query", "graph_summary", small_dataset, f"{tmp_path}/summary"])
    assert pq.read_table(tmp_path / "summary").num_rows == 1
