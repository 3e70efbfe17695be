"""Parse ranks saved as text by earlier runs and merge new ranks into them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linkrank.functions.ranks import is_rank_line, parse_rank_line


def parse_saved_ranks(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines and return the maximum ``rank`` and the ``line_count`` per ``id``."""
    line = col("line")
    return (
        lines.filter(is_rank_line(line))
        .select(*parse_rank_line(line))
        .groupBy("id")
        .agg(F.max("rank").alias("rank"), count("*").alias("line_count"))
    )


def merge_ranks(stored_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Upsert each page's new ``rank``, keeping the stored value as ``previous_rank``.

    ``status`` is ``updated``, ``inserted`` or ``retired``. A retired page that is still unranked
    at the next merge is dropped.
    """
    previous = stored_ranks.select("id", col("rank").alias("previous_rank")).dropna()
    status = (
        when(col("previous_rank").isNull(), "inserted")
        .when(col("rank").isNull(), "retired")
        .otherwise("updated")
    )
    return (
        new_ranks.select("id", "rank")
        .join(previous, "id", "full")
        .withColumn("status", status)
    )
