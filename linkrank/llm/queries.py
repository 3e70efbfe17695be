"""Queries that run the corpus operators on a dataset's tables with production parameters.

A dataset is a directory containing the Parquet tables ``documents`` (``doc_id``, ``text``,
``source`` and any other columns), ``labels`` (``doc_id``, ``toxic``) and ``embeddings``
(``vec_id``, ``embedding``, ``label``). Each query returns one row per document or vector.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from linkrank.llm import (
    bpe,
    jaccard,
    licenses,
    mixing,
    passages,
    quality,
    secrets,
    sharding,
    toxicity,
    vectors,
)
from linkrank.llm.secret_rules import GENERIC_RULES

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the third of ids whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return passages.remove_repeated_passages(read_table(spark, sf_dir))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group same-label vectors at a cosine similarity threshold of 0.98 and flag which to keep."""
    return vectors.embedding_groups(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality filter result with the underlying counts and probability."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality.score_quality(read_table(spark, sf_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token counts, plus digests of the token ids and decoded text for comparing runs."""
    return bpe.encode_texts(
        read_table(spark, sf_dir), bpe.load_tokenizer(), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard.jaccard_groups(
        read_table(spark, sf_dir), shingle_words=3, threshold=0.9
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses each document mentions, with positions for the three most common."""
    base_labels = sort_array(array_distinct("base_phrases.label"))
    return licenses.scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("base_phrases").cast("long").alias("n_base"),
        array_min("base_phrases.start").alias("first_word"),
        array_max("base_phrases.start").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the generic kinds."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets_col: Column) -> Column:
        spans = transform(
            secrets_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secrets.find_secrets(read_table(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents_df = read_table(spark, sf_dir)
    model = toxicity.fit_toxicity(documents_df, training_labels(spark, sf_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(documents_df, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized weighted mix."""
    plan_df = mixing.plan_mix(read_table(spark, sf_dir), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    return sharding.shard_documents(
        read_table(spark, sf_dir), shards=24, slack=0
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
