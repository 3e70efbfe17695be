import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linkrank.functions.buckets import key_bucket, string_hash
from linkrank.functions.names import host_of, tidy_title
from linkrank.functions.ranks import format_rank_line, is_rank_line, parse_rank_line
from linkrank.functions.times import period_start, week_end
from tests.support import create_df, collect_as_dict, create_lines_df, rows, utc

# (key, JVM hash code, bucket ID with 30 buckets, bucket ID with 337 buckets)
HASHED_KEYS = [
    ("", 0, 0, 0),
    ("a", 97, 7, 97),
    ("wikipedia", 1558992055, 25, 62),
    ("united states", -1915346017, 7, 114),
    ("polygenelubricants", -2147483648, 8, 13),
    ("école", 218239822, 22, 307),
    ("\U0001f600", 1772899, 19, 279),
]


def evaluate_expression(spark, column_fn, texts) -> dict:
    return collect_as_dict(
        create_lines_df(spark, texts).select("line", column_fn(col("line")))
    )


def test_hashes_and_buckets_match_jvm_hash_code(spark):
    key_col = col("line")
    keys_df = create_lines_df(spark, [row[0] for row in HASHED_KEYS])
    hashed_df = keys_df.select(
        key_col, string_hash(key_col), key_bucket(key_col, 30), key_bucket(key_col, 337)
    )
    assert rows(hashed_df) == HASHED_KEYS


@settings(max_examples=5, deadline=None, database=None)
@given(st.sets(st.text(st.characters(codec="utf-8")), min_size=30))
def test_string_hash_uses_utf16_code_units(spark, texts):
    def expected_hash(text: str) -> int:
        code_units = memoryview(text.encode("utf-16")).cast("H")[1:]
        total = sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
        return (total + 2**31) % 2**32 - 2**31

    assert evaluate_expression(spark, string_hash, texts) == {
        text: expected_hash(text) for text in texts
    }


def test_bucket_count_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        key_bucket(lit("a"), 0)


def test_rank_line_round_trip_preserves_id_and_precision(spark):
    cases = [
        ("a", 1.0, "(a,1.0)"),
        ("a,b", 0.1 + 0.2, "(a,b,0.30000000000000004)"),
        ("(x),1.0)", 12345678.9, "((x),1.0),1.23456789E7)"),
        ("", 0.00025, "(,2.5E-4)"),
        ('"\U0001f600" \u2028\x85', 2.0, '("\U0001f600" \u2028\x85,2.0)'),
    ]
    line_col = format_rank_line(col("id"), col("rank"))
    ranks_df = create_df(spark, cases, "id string, rank double")
    assert (
        rows(
            ranks_df.filter(is_rank_line(line_col)).select(
                *parse_rank_line(line_col), line_col
            )
        )
        == cases
    )


def test_is_rank_line_rejects_malformed_lines(spark):
    # Synthetic, deliberately malformed lines.
    malformed = [
        "",
        "(a,1)",
        "(a,NaN)",
        "(a,-1.0)",
        "(a,1.0",
        " (a,1.0)",
        "(a,1.0)\u2028",
        "(1.0)",
    ]
    malformed += ["(a,1.0E100)", "(a,1.0e1)", "(a,)", "(a,\u0661.\u0660)"]
    assert not any(evaluate_expression(spark, is_rank_line, malformed).values())


def test_host_ignores_scheme_port_and_case(spark):
    expected = {
        "https://WWW.Site.test:8080/a": "www.site.test",
        "http://site.test?to=http://other.test/": "site.test",
        "ftp://site.test#top": "site.test",
        "file:///etc": "",
        "/relative/path": "",
        None: "",
    }
    assert evaluate_expression(spark, host_of, expected) == expected


def test_tidy_title_strips_section_anchors_and_normalizes_whitespace(spark):
    expected = dict.fromkeys(
        ["a b", " a__b\xa0", "a b #c#d", "a\xa0 b\u2028", "a_b\x85"], "a b"
    )
    expected |= {"#1 hit#chart": "#1 hit", " #a": "#a", "_": "", "": ""}
    assert evaluate_expression(spark, tidy_title, expected) == expected


def test_hour_and_week_boundaries_use_utc(spark):
    cases = [
        ("2025-03-09 23:59:59", "2025-03-09 23:00", "2025-03-10"),
        ("2025-03-10 00:00:00", "2025-03-10 00:00", "2025-03-17"),
        ("1969-12-28 10:20:30", "1969-12-28 10:00", "1969-12-29"),
    ]
    expected = [tuple(map(utc, case)) for case in cases]
    ts_col = col("moment")
    timestamps_df = create_df(spark, expected, "moment timestamp")
    assert (
        rows(timestamps_df.select(ts_col, period_start(ts_col, 60), week_end(ts_col)))
        == expected
    )
