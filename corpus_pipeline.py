"""Corpus preprocessing pipeline: toxicity filter, near-dedup, redaction, source mix, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Texts are never
truncated, and an empty input produces an empty output. Usage:

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkrank.llm import bpe, jaccard, mixing, secrets, toxicity
from linkrank.llm.frames import materialize
from linkrank.llm.queries import SOURCE_WEIGHTS, read_table, training_labels
from linkrank.session import build_session
from linkrank.sources.files import require_absent


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled rows of ``docs`` and drop the rows it flags.

    Predictions depend only on the text, so duplicate rows get the same result. If there are no
    labels, all rows are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Null and
    blank texts are not clustered and are kept. Rows with the same id and text are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. Keep all rows and update ``n_chars`` if present."""
    redacted = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their id.

    A null source is treated as a separate source, and texts with no words are excluded.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text.

    Duplicate rows are preserved, and a null text is encoded as an empty string.
    """
    return bpe.encode_texts(docs, bpe.load_tokenizer(), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into training tokens."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet table of tokens")
    args = parser.parse_args()
    spark = build_session()
    require_absent(spark, args.output)
    run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
