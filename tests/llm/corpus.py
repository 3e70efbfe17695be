"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document id key node content keys words size score copies row shard slot target votes "
    "redacted secrets scan found cut fold toxic vector scope position"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü".split()
_FUNCTION_WORDS = "the of and to a in is it".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    return " ".join(
        f"{mark}{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


LONG_TEXT = generate_text(10**6, 180_000)

EDGE_CASE_ROWS = [
    (-5, None, "web"),
    (-4, "", None),
    (-3, " \t\r\n\x0b\x0c", "web"),
    (-2, "Two words", ""),
    (
        -1,
        "ÉÀ İ ΟΔΟΣ e\u0301 \U0001f600 a\x00b no\u00a0break\u2028line \x1c \x85",
        "\U0001f600",
    ),
    (None, generate_text(10**6 + 2, 30), "\uffff"),
    (None, None, None),
    (2**62, LONG_TEXT, "books"),
    (9001, generate_text(10**6 + 3, 70), "web"),
    (9001, generate_text(10**6 + 3, 70), "web"),
    (9002, generate_text(10**6 + 4, 20), "web"),
    (9002, generate_text(10**6 + 5, 25), "books"),
    (9003, "x" * 70_000, "web"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) rows with conflicting columns."""
    df = create_df(spark, [(*row, "web")[:3] for row in rows], SCHEMA)
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(ids: list, has_edge) -> list[tuple]:
    """Compare all pairs and return each row's degree and its connected component's minimum id."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    results = []
    for start in range(len(ids)):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {b for a in frontier for b in adjacency[a]} - visited
        non_null_ids = [ids[row] for row in visited if ids[row] is not None]
        results.append((len(adjacency[start]), min(non_null_ids, default=None)))
    return results
