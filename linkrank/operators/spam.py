"""Score pages for link spam with a model trained on assessor labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from linkrank.operators.edges import both_directions, edge_ends, unordered_pairs
from linkrank.operators.pagerank import RESET_PROBABILITY, pagerank
from linkrank.plans.checkpoints import checkpoint, checkpoint_with_metrics
from linkrank.plans.skew import lookup_join

_PAGE_FEATURES = ["log_rank", "log_targets", "log_sources", "reciprocity"]
FEATURES = [
    *_PAGE_FEATURES,
    *[f"nearby_{name}" for name in _PAGE_FEATURES],
    "nearby_spam",
]


def compute_majority_labels(verdicts: DataFrame) -> DataFrame:
    """Return the majority-vote ``label`` (true for spam) per assessed ``id``, dropping ties."""
    margin = count_if(col("is_spam")) - count_if(~col("is_spam"))
    return (
        verdicts.groupBy(col("page_id").alias("id"))
        .agg(margin.alias("margin"))
        .filter(col("margin") != 0)
        .select("id", (col("margin") > 0).alias("label"))
    )


def compute_spam_scores(
    edges: DataFrame, labels: DataFrame, regularization: float = 0.01
) -> DataFrame:
    """Predict each page's 0-1 ``spam_score`` by logistic regression on :func:`build_link_features`.

    ``labels`` holds the ``id`` and ``label`` of the training pages. Unless both classes are
    present, no model is fitted and all pages get the smoothed spam rate.
    """
    label = col("label")
    features, label_counts = checkpoint_with_metrics(
        build_link_features(edges, labels), spam=count_if(label), all=count(label)
    )
    if 0 < label_counts["spam"] < label_counts["all"]:
        score = _fit_probability_expr(features.dropna(subset="label"), regularization)
    else:
        score = lit(_smoothed_share(label_counts["spam"], label_counts["all"]))
    return features.select("id", score.alias("spam_score"))


def build_link_features(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``FEATURES`` and its ``label``, if it has one.

    The features are its rank, degrees and link reciprocity; the averages of those over its
    neighbours; and the spam rate among its labelled neighbours. Self-loops are excluded, so a
    page's label does not leak into its own features.
    """
    label = col("label")
    pairs = checkpoint(
        unordered_pairs(edges).withColumn("is_link", col("src") != col("dst"))
    )
    page_features, label_counts = checkpoint_with_metrics(
        _build_page_features(pairs, pagerank(edges)).join(labels, "id", "left"),
        spam=count_if(label),
        all=count(label),
    )
    prior = _smoothed_share(label_counts["spam"], label_counts["all"])
    neighbours = both_directions(pairs.filter("is_link").select("src", "dst"))
    neighbour_features = (
        lookup_join(neighbours, page_features.withColumnRenamed("id", "src"), ["src"])
        .groupBy(col("dst").alias("id"))
        .agg(
            *[avg(name).alias(f"nearby_{name}") for name in _PAGE_FEATURES],
            ((count_if(label) + prior) / (count(label) + 1)).alias("nearby_spam"),
        )
    )
    return (
        page_features.join(neighbour_features, "id", "left")
        .fillna({"nearby_spam": prior})
        .fillna(0.0)
    )


def _build_page_features(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    is_source = col("is_source")
    is_link = col("is_link")
    has_out_link = is_link & when(is_source, col("forward")).otherwise(col("backward"))
    has_in_link = is_link & when(is_source, col("backward")).otherwise(col("forward"))
    neighbour_count = greatest(count_if(is_link), lit(1))
    return (
        edge_ends(pairs, "is_link", "forward", "backward")
        .groupBy("id")
        .agg(
            log1p(count_if(has_out_link)).alias("log_targets"),
            log1p(count_if(has_in_link)).alias("log_sources"),
            (count_if(has_out_link & has_in_link) / neighbour_count).alias(
                "reciprocity"
            ),
        )
        .join(ranks, "id", "left")
        .withColumn("log_rank", log(coalesce("rank", lit(RESET_PROBABILITY))))
        .drop("rank")
    )


def _fit_probability_expr(examples: DataFrame, regularization: float) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no feature vectors."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    training = assembled.select("features", col("label").cast("double"))
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training)
    terms = [
        float(weight) * col(name) for weight, name in zip(model.coefficients, FEATURES)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _smoothed_share(spam_count: int, labelled_count: int) -> float:
    return (spam_count + 1) / (labelled_count + 2)
