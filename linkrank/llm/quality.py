"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes for a document, against it, or abstains. No labels are needed: expectation
maximisation uses the agreement between rules to estimate each rule's accuracy on good and on bad
documents (Dawid and Skene, 1979). Documents are then scored by posterior probability, so a single
unreliable rule cannot reject a document as it would if all rules had to pass.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from linkrank.functions.columns import evaluate_once
from linkrank.llm.frames import WORD_PATTERN, materialize, select_texts

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_NGRAM_SIZE = 5
# Fitting collects one row per vote pattern to the driver, up to 3 ** rules rows.
_MAX_RULES = 12
# Prior pseudo-counts: each rule starts with 8 correct votes out of 10 on each class.
_PRIOR_RIGHT, _PRIOR_WRONG = 8, 2


@dataclass(frozen=True)
class LabelModel:
    """Prior probability of a good document, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracies: Mapping[str, tuple[float, float]]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct of votes by rule."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for name, (sensitivity, specificity) in self.accuracies.items():
            log_odds += (
                when(votes[name] == GOOD, math.log(sensitivity / (1 - specificity)))
                .when(votes[name] == BAD, math.log((1 - sensitivity) / specificity))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return per-row :func:`text_statistics`, ``votes``, ``quality`` probability and ``kept`` flag.

    ``rules`` are :func:`vote` expressions over the statistics. A text with under ten words, or with
    over 20% of its words in repeated n-grams, is flagged ``base_failed`` and never kept; this
    includes null and empty texts. Texts are never truncated. Every row is returned and used in the
    fit, including duplicates and rows with a null id. Empty input produces no rows.
    """
    rules = standard_rules() if rules is None else rules
    votes = struct(*[rule.alias(name) for name, rule in rules.items()])
    stats_with_votes = materialize(
        text_statistics(documents).withColumn("votes", votes)
    )
    model = fit_label_model(stats_with_votes.select("votes.*"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return stats_with_votes.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": base_failed}
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))


def vote(good: Column, bad: Column) -> Column:
    """Build a rule that votes ``BAD`` if ``bad``, else ``GOOD`` if ``good``, else ``ABSTAIN``."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules for prose in languages with space-delimited words."""
    n_words = col("n_words")
    mean_word_length = try_divide("word_chars", n_words)
    symbol_ratio = try_divide("n_symbols", n_words)
    letter_ratio = try_divide("n_letters", "word_chars")
    uppercase_ratio = try_divide("n_capitals", "n_letters")
    plain_word_ratio = 1 - try_divide("n_noisy_words", n_words)
    short_word_ratio = try_divide("n_short_words", n_words)
    distinct_word_ratio = try_divide("n_distinct_words", n_words)
    repeat_word_ratio = try_divide("n_repeat_words", n_words)
    duplicate_line_ratio = try_divide("n_dup_lines", "n_lines")
    return {
        "length": vote(n_words >= 50, n_words < MIN_WORDS),
        "word_length": vote(
            mean_word_length.between(3, 10), ~mean_word_length.between(2, 15)
        ),
        "symbols": vote(symbol_ratio <= 0.05, symbol_ratio >= 0.2),
        "letters": vote(letter_ratio >= 0.85, letter_ratio < 0.7),
        "capitals": vote(uppercase_ratio <= 0.2, uppercase_ratio >= 0.5),
        "plain_words": vote(plain_word_ratio >= 0.9, plain_word_ratio < 0.7),
        "function_words": vote(
            short_word_ratio >= 0.12, (short_word_ratio < 0.05) & (n_words >= 30)
        ),
        "vocabulary": vote(
            distinct_word_ratio >= 0.3, col("n_distinct_words") < 2 * sqrt(n_words)
        ),
        "repeated_windows": vote(repeat_word_ratio <= 0.1, repeat_word_ratio >= 0.4),
        "repeated_lines": vote(
            duplicate_line_ratio <= 0.1, duplicate_line_ratio >= 0.3
        ),
    }


def fit_label_model(
    votes: DataFrame, max_iterations: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Fit a label model on all rows of ``votes``, which has one column per rule.

    Rows with the same votes are interchangeable, so Spark counts the rows per vote pattern once
    and the EM iterations run on those counts.
    """
    names = votes.columns
    if not 1 <= len(names) <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules, got {len(names)}")
    patterns = np.array(sorted(votes.groupBy(names).count().collect())).reshape(
        -1, len(names) + 1
    )
    good_votes = patterns[:, :-1] == GOOD
    bad_votes = patterns[:, :-1] == BAD
    counts = patterns[:, -1]

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        total_votes = weights @ (good_votes | bad_votes)
        return (weights @ is_correct + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(max_iterations):
        prior = (counts @ posterior + 1) / (counts.sum() + 2)
        sensitivity = estimate_accuracy(counts * posterior, good_votes)
        specificity = estimate_accuracy(counts * (1 - posterior), bad_votes)
        joint_good = prior * np.prod(
            sensitivity**good_votes * (1 - sensitivity) ** bad_votes, axis=1
        )
        joint_bad = (1 - prior) * np.prod(
            specificity**bad_votes * (1 - specificity) ** good_votes, axis=1
        )
        prev_posterior = posterior
        posterior = joint_good / (joint_good + joint_bad)
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return LabelModel(
        float(prior), dict(zip(names, zip(sensitivity.tolist(), specificity.tolist())))
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts computed over each full text, without a shuffle.

    Blank lines are ignored, and a duplicate line equals an earlier one. ``n_repeat_words`` counts
    words in a 5-gram that occurs more than once. Noisy words are standalone symbols or end in
    several symbols, and short words consist of up to three lower-case letters.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": word_chars - regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_noisy_words": regexp_count(
            text, lit(r"[!#*$%&|<>=~^](?<![\p{L}\p{N}].)(?!\S)")
        ),
        "n_short_words": regexp_count(text, lit(r" \p{Ll}{1,3}+(?!\S)")),
    }
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (
        select_texts(documents)
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .withColumn("lines", evaluate_once(non_blank_lines))
        .select(
            "doc_id",
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams by sorting, after a hash check rules out most texts."""
    num_ngrams = size(words) - (_REPEAT_NGRAM_SIZE - 1)
    starts = sequence(lit(1), num_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _REPEAT_NGRAM_SIZE))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", F.slice(words, start, _REPEAT_NGRAM_SIZE))
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_words, next_words = (
                get(ngrams, idx + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = transform(
            repeat_starts,
            lambda start, i: least(
                get(repeat_starts, i + 1) - start, lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    exact_count = _bind_once(
        _bind_once(sort_array(transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == num_ngrams
    return when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element that uses it."""
    return transform(array(value), func)[0]
