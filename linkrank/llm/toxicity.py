"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

A text's raw score is its log-likelihood ratio, normalised by length. For class c,

    P_c(w | v) = (s_c(vw) * (count(vw) - D) + s_c(v) * reserved(v) * P_c(w)) / total_c(v)
    P_c(w)     = s_c(w) * (continuations(w) - D) / total_c

where ``continuations`` counts the distinct words preceding ``w``, and ``reserved`` is the mass that
discounting and pruning removed from the bigrams of ``v``. The mass removed from unigrams goes to
rare and unseen words, which are distinguished by their stem (the first six bytes).

Both models use the same counts; ``s_c`` is the share of a count attributed to the class. With
enough data it is the observed share. Rare bigrams back off to the shares of their words, rare words
to their stem's share, and rare stems to that of the whole sample. Chance occurrences, which make up
most of a vocabulary, therefore have the same weight in both models and cancel out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from linkrank.llm.frames import materialize, select_texts, sanitized_text
from linkrank.llm.words import (
    PUNCTUATION_TABLE,
    Tokens,
    splitmix64,
    slice_batches,
    split_words,
)

THRESHOLD = 0.7

_DISCOUNT = 0.75
# Deviations from a class's expected document count only matter beyond this many standard deviations.
_DEVIATIONS = 2.5
# Added to every text length so that a single word cannot dominate a very short text's score.
_PRIOR_WORDS = 20
_STEM_BYTES = 6
_MIN_DOCUMENTS = 2
# Calibration uses out-of-fold scores, from models that have not seen the fold's labels.
_FOLDS = 4
_COPY_BANDS = 4
_STEM, _WORD, _BIGRAM = range(3)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratio lookup tables for the two language models, with logistic calibration parameters."""

    tables: Broadcast
    slope: float
    intercept: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. No other column is read."""
        log_odds = (
            self.slope * _log_ratio_column(self.tables, lit(_FOLDS)) + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 30_000,
    max_ngrams: int = 250_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    Up to ``max_examples`` ids are sampled by hash, then exact and near duplicates are removed. The
    model keeps up to ``max_ngrams`` each of the most frequent stems, words and bigrams, at most
    45 MB by default. All others are scored by backoff.

    Null ids and null labels are ignored. Multiple labels for an id are resolved by majority vote,
    with ties treated as toxic. If either class has no examples, all texts get the same score, which
    is 0.5 if there are no examples at all.
    """
    if max_examples < 1 or max_ngrams < 1:
        raise ValueError("max_examples and max_ngrams must be at least 1")
    examples_df = _deduplicate_examples(
        _sample_examples(documents_df, labels_df, max_examples)
    )
    tables = _estimate_log_ratios(
        *_prune_ngrams(_count_ngrams(examples_df), max_ngrams)
    )
    tables = documents_df.sparkSession.sparkContext.broadcast(tables)
    calibration_data = examples_df.select(
        _log_ratio_column(tables, col("fold")).alias("evidence"), "toxic"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    return ToxicityModel(
        tables, *_calibrate(*(column.to_numpy() for column in calibration_data.columns))
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (0 to 1) in a single pass with no shuffle.

    Long texts are never truncated, and null or empty texts have a raw score of zero. All rows are
    preserved, including duplicates and rows with a null id. Empty input produces empty output.
    """
    return documents_df.select("doc_id", model.score().alias("score"))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents_df.where(model.score() < threshold)


def _tokenize(texts: pa.Array) -> Tokens:
    """Hash each lowercased word, storing the hash of its stem in the upper 32 bits."""
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    hashes = words.hashed(_STEM_BYTES).values << 32 | words.hashed().values >> 32
    return Tokens(hashes, words.offsets)


def _sample_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    sample_df = (
        labels_df.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg((avg("toxic") >= 0.5).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        select_texts(documents_df)
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(F.hash("text"), _FOLDS))
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep examples with the lowest id in all their MinHash bands; duplicates add no information."""

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = _tokenize(batch["text"]).shingles(5)
            nonempty_rows = np.flatnonzero(shingles.lengths)
            doc_ids = batch["doc_id"].take(nonempty_rows)
            for band in range(_COPY_BANDS):
                band_hashes = (
                    splitmix64(shingles.values, 2 * band + row) for row in range(2)
                )
                band_key = sum(
                    np.minimum.reduceat(hashes, shingles.offsets[nonempty_rows])
                    for hashes in band_hashes
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "key": band_key.view(np.int64)}
                )

    min_ids_df = (
        examples_df.mapInArrow(compute_band_keys, "doc_id bigint, key bigint")
        .groupBy("key")
        .min("doc_id")
    )
    band_counts_df = min_ids_df.toDF("key", "doc_id").groupBy("doc_id").count()
    canonical_ids_df = materialize(
        band_counts_df.where(col("count") == _COPY_BANDS).select("doc_id")
    )
    return examples_df.join(broadcast(canonical_ids_df), "doc_id")


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Compute the document frequency of each stem, word and bigram.

    ``documents`` holds the total, and ``cells`` breaks it down by fold and class.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            words = tokens.values.view(np.int64)
            text_indices = tokens.owners()
            cell_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
            for kind, text_idx, context, token in (
                (_STEM, text_indices, 0, words >> 32),
                (_WORD, text_indices, 0, words),
                (
                    _BIGRAM,
                    text_indices[bigram_starts],
                    words[bigram_starts],
                    words[bigram_starts + 1],
                ),
            ):
                columns = {
                    "kind": kind,
                    "context": context,
                    "token": token,
                    "text": text_idx,
                }
                ngrams_pdf = pd.DataFrame(columns).drop_duplicates()
                ngrams_pdf["cell"] = cell_ids[ngrams_pdf.pop("text")]
                yield pa.RecordBatch.from_pandas(ngrams_pdf, preserve_index=False)

    cell_counts = array(*[count_if(col("cell") == cell) for cell in range(2 * _FOLDS)])
    doc_freq = count("*")
    return materialize(
        examples_df.mapInArrow(
            extract_ngrams, "kind bigint, context bigint, token bigint, cell int"
        )
        .groupBy("kind", "context", "token")
        .agg(
            doc_freq.alias("documents"),
            when(doc_freq >= _MIN_DOCUMENTS, cell_counts.cast("array<int>")).alias(
                "cells"
            ),
        )
    )


def _prune_ngrams(
    counts_df: DataFrame, max_ngrams: int
) -> tuple[dict, dict, dict, int]:
    """Return the top stems, words and bigrams with unpruned totals, and the distinct bigram count."""
    bigrams_df = counts_df.where(col("kind") == _BIGRAM)
    continuations_df = bigrams_df.groupBy("token").agg(
        count("*").alias("continuations")
    )
    continuations_df = materialize(continuations_df)
    by_stem = continuations_df.groupBy(shiftright("token", 32).alias("token"))
    by_context = bigrams_df.groupBy(col("context").alias("token"))

    def collect_top_ngrams(kind: int, *totals_dfs: DataFrame) -> dict[str, np.ndarray]:
        ngrams_df = counts_df.where(
            (col("kind") == kind) & (col("documents") >= _MIN_DOCUMENTS)
        )
        ngrams_df = ngrams_df.where(
            col("documents") >= _min_count_threshold(ngrams_df, max_ngrams)
        )
        for totals_df in totals_dfs:
            ngrams_df = ngrams_df.join(totals_df, "token", "left")
        table = (
            ngrams_df.fillna(0)
            .toArrow()
            .sort_by([("context", "ascending"), ("token", "ascending")])
        )
        cell_counts = pc.list_flatten(table["cells"]).to_numpy().reshape(-1, _FOLDS, 2)
        scalar_table = table.drop_columns("cells")
        return {
            "cells": cell_counts,
            **{
                name: scalar_table[name].to_numpy()
                for name in scalar_table.column_names
            },
        }

    return (
        collect_top_ngrams(
            _STEM, by_stem.agg(F.sum("continuations").alias("continuations"))
        ),
        collect_top_ngrams(
            _WORD,
            continuations_df,
            by_context.agg(F.sum("documents").alias("followers")),
        ),
        collect_top_ngrams(_BIGRAM),
        continuations_df.agg(F.sum("continuations")).first()[0] or 0,
    )


def _min_count_threshold(ngrams_df: DataFrame, budget: int) -> int:
    """Return the lowest document frequency cutoff that keeps at most ``budget`` n-grams.

    Collects one row per distinct frequency, which is bounded by the number of examples.
    """
    for doc_freq, num_ngrams in sorted(
        ngrams_df.groupBy("documents").count().collect(), reverse=True
    ):
        budget -= num_ngrams
        if budget < 0:
            return doc_freq + 1
    return 0


def _estimate_log_ratios(
    stems: dict, words: dict, bigrams: dict, num_bigram_types: int
) -> dict:
    """Build the scoring tables: one row of log-ratios per held-out fold, then one using all folds.

    The vocabulary lists the retained words, then one rare-word entry per retained stem, then a
    single out-of-vocabulary entry.
    """
    tables = {"words": pd.Index(words["token"]), "stems": pd.Index(stems["token"])}
    context_idx, token_idx = (
        tables["words"].get_indexer(bigrams[name]) for name in ("context", "token")
    )
    in_vocab = (context_idx >= 0) & (token_idx >= 0)
    context_idx, token_idx, bigram_counts = (
        context_idx[in_vocab],
        token_idx[in_vocab],
        bigrams["cells"][in_vocab],
    )
    stem_idx = tables["stems"].get_indexer(words["token"] >> 32)

    word_mass = words["continuations"] - _DISCOUNT * (words["continuations"] > 0)
    rare_mass = (
        np.append(
            stems["continuations"], num_bigram_types - stems["continuations"].sum()
        )
        + 0.0
    )
    np.subtract.at(rare_mass, stem_idx, word_mass)
    # Apply a floor so that words seen only at the start or end of a text keep nonzero mass.
    unigram_mass = np.maximum(np.concatenate([word_mass, rare_mass]), 1 - _DISCOUNT)
    vocab_size = len(unigram_mass)
    bigram_mass = bigrams["documents"][in_vocab] - _DISCOUNT
    context_counts = np.pad(words["followers"], (0, len(rare_mass)))
    reserved_mass = np.maximum(
        context_counts - np.bincount(context_idx, bigram_mass, vocab_size), _DISCOUNT
    )

    def compute_log_probs(
        word_share: np.ndarray, bigram_share: np.ndarray
    ) -> list[np.ndarray]:
        unigram = word_share * unigram_mass / (word_share @ unigram_mass)
        total = (
            np.bincount(context_idx, bigram_share * bigram_mass, vocab_size)
            + word_share * reserved_mass
        )
        backoff = word_share * reserved_mass / total
        bigram = (
            bigram_share * bigram_mass / total[context_idx]
            + backoff[context_idx] * unigram[token_idx]
        )
        return [np.log(unigram), np.log(backoff), np.log(bigram)]

    def compute_log_ratios(fold_mask: np.ndarray) -> list[np.ndarray]:
        nontoxic_count, toxic_count = stems["cells"][:, fold_mask].sum(axis=(0, 1))
        prior = (toxic_count + 1) / (toxic_count + nontoxic_count + 2)
        stem_share = np.append(
            _estimate_toxic_counts(stems["cells"][:, fold_mask], prior), prior
        )
        word_share = np.concatenate(
            [
                _estimate_toxic_counts(
                    words["cells"][:, fold_mask], stem_share[stem_idx]
                ),
                stem_share,
            ]
        )
        odds = word_share / (1 - word_share)
        bigram_prior = 1 - 1 / (1 + odds[context_idx] * odds[token_idx] / odds[-1])
        bigram_share = _estimate_toxic_counts(bigram_counts[:, fold_mask], bigram_prior)
        log_prob_pairs = zip(
            compute_log_probs(word_share, bigram_share),
            compute_log_probs(1 - word_share, 1 - bigram_share),
        )
        return [
            (toxic_logp - nontoxic_logp).astype(np.float32)
            for toxic_logp, nontoxic_logp in log_prob_pairs
        ]

    log_ratios = [
        compute_log_ratios(np.arange(_FOLDS) != held_out_fold)
        for held_out_fold in range(_FOLDS + 1)
    ]
    tables["bigrams"] = pd.Index(context_idx * vocab_size + token_idx)
    return tables | dict(
        zip(("unigram", "backoff", "bigram"), map(np.stack, zip(*log_ratios)))
    )


def _estimate_toxic_counts(
    cell_counts: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    """Estimate the toxic share of each count as ``prior`` plus a soft-thresholded residual."""
    toxic_count = cell_counts[:, :, 1].sum(axis=1)
    total_count = cell_counts.sum(axis=(1, 2))
    residual = toxic_count - prior * total_count
    noise_threshold = _DISCOUNT + _DEVIATIONS * np.sqrt(
        total_count * prior * (1 - prior)
    )
    shrunk_residual = np.sign(residual) * np.maximum(
        np.abs(residual) - noise_threshold, 0
    )
    return np.clip(prior + shrunk_residual / np.maximum(total_count, 1), 1e-6, 1 - 1e-6)


def _log_ratio_column(tables: Broadcast, fold: Column) -> Column:
    def score_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts, "fold": folds})])
        return pa.array(
            np.concatenate(
                [[], *(_log_ratio(batch, tables.value) for batch in batches)]
            )
        )

    return arrow_udf(score_batch, "double")(sanitized_text(), fold)


def _log_ratio(batch: pa.RecordBatch, tables: dict) -> np.ndarray:
    """Compute each text's length-normalised log-likelihood ratio of toxic to non-toxic."""
    tokens = _tokenize(batch["text"])
    vocab_size = tables["unigram"].shape[1]
    words = tokens.values.view(np.int64)
    text_indices = tokens.owners()
    vocab_idx = tables["words"].get_indexer(words)
    oov_positions = np.flatnonzero(vocab_idx < 0)
    stem_idx = tables["stems"].get_indexer(words[oov_positions] >> 32)
    vocab_idx[oov_positions] = np.where(
        stem_idx < 0, vocab_size - 1, len(tables["words"]) + stem_idx
    )

    folds = batch["fold"].to_numpy()[text_indices]
    log_ratios = tables["unigram"][folds, vocab_idx]
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    log_ratios[bigram_ends] += tables["backoff"][
        folds[bigram_ends], vocab_idx[bigram_ends - 1]
    ]
    bigram_idx = tables["bigrams"].get_indexer(
        vocab_idx[bigram_ends - 1] * vocab_size + vocab_idx[bigram_ends]
    )
    matched_ends = bigram_ends[bigram_idx >= 0]
    log_ratios[matched_ends] = tables["bigram"][
        folds[matched_ends], bigram_idx[bigram_idx >= 0]
    ]
    return np.bincount(text_indices, log_ratios, len(batch)) / (
        tokens.lengths + _PRIOR_WORDS
    )


def _calibrate(raw_scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling. Smoothed targets keep them finite on separable data."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    coefs = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    if positives == 0 or negatives == 0 or (score_std := raw_scores.std()) < 1e-9:
        return 0.0, float(coefs[1])
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([raw_scores / score_std, np.ones(len(raw_scores))])

    def log_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0] / score_std), float(coefs[1])
