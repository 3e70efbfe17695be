"""Queries that materialize tables for downstream jobs and read them back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from linkrank.jobs import exports
from linkrank.jobs.tables import LinkTable, RankTable, import_saved_ranks
from linkrank.operators import adjacency, cleaning, history
from linkrank.operators.changes import usable_changes
from linkrank.operators.saved_ranks import parse_saved_ranks
from linkrank.plans.checkpoints import scratch_path
from linkrank.queries import sql
from linkrank.queries.inputs import (
    export_text_files,
    load_wiki_graph,
    compute_wiki_ranks,
)
from linkrank.queries.ranking import SMALL_BUCKET_COUNT
from linkrank.sources.tables import read_table, write_bucketed_table, write_table
from linkrank.streaming.feeds import split_in_order


def edge_list_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the crawl as a validated edge table. Fail without output if any line is malformed."""
    edges = cleaning.edge_list_edges(
        read_table(spark, sf_dir, "web_link_lines"), strict=True
    )
    return write_table(edges, scratch_path(spark, "web-edges"))


WEB_EDGES_SQL = sql.build_query("SELECT line_id, src, dst FROM web", sql.WEB)


def wiki_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wiki dump as a cleaned edge table."""
    edges = cleaning.wiki_edges(
        read_table(spark, sf_dir, "wiki_link_lines").drop("shard")
    )
    return write_table(edges, scratch_path(spark, "wiki-edges"))


WIKI_EDGES_SQL = sql.build_query("SELECT line_id, src, dst FROM wiki", sql.WIKI)


def adjacency_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full adjacency list of each wiki page."""
    adjacency_lists = adjacency.adjacency_lists(load_wiki_graph(spark, sf_dir))
    return write_table(adjacency_lists, scratch_path(spark, "adjacency"))


ADJACENCY_LISTS_SQL = sql.build_query(
    "SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM wiki GROUP BY src",
    sql.WIKI,
)


def outlink_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each wiki page's outlinks in chunks of 1,000 to support any out-degree."""
    chunks = adjacency.outlink_chunks(load_wiki_graph(spark, sf_dir))
    return write_table(chunks, scratch_path(spark, "outlinks"))


def backlink_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each wiki page's backlinks in chunks of 1,000."""
    chunks = adjacency.backlink_chunks(load_wiki_graph(spark, sf_dir))
    return write_table(chunks, scratch_path(spark, "backlinks"))


def _chunks_sql(key: str, member_col: str, total_col: str, edges: str) -> str:
    return sql.build_query(
        f"""SELECT {key}, chunk_no, list({member_col} ORDER BY {member_col}) AS {member_col}s, {total_col}
        FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS {total_col},
                     (row_number() OVER (PARTITION BY {key} ORDER BY {member_col}) - 1)::INTEGER
                     // 1000 AS chunk_no
              FROM {edges})
        GROUP BY {key}, chunk_no, {total_col}""",
        sql.WIKI,
    )


OUTLINK_CHUNKS_SQL = _chunks_sql("src", "dst", "total_targets", "wiki")
BACKLINK_CHUNKS_SQL = _chunks_sql(
    "dst", "src", "total_sources", "(SELECT DISTINCT src, dst FROM wiki)"
)


def bucketed_link_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wiki's links and their rank shares, partitioned into 30 buckets by source."""
    links = adjacency.link_shares(load_wiki_graph(spark, sf_dir), SMALL_BUCKET_COUNT)
    return write_bucketed_table(links, scratch_path(spark, "link-shares"))


LINK_SHARES_SQL = sql.build_query(
    f"""SELECT src, dst, count(*) AS links,
           sum(count(*)) OVER (PARTITION BY src)::BIGINT AS out_degree,
           links / out_degree AS share, {sql.bucket("src", 30)} AS bucket
    FROM wiki GROUP BY src, dst""",
    sql.WIKI,
)


def read_saved_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the text output of earlier runs into a typed table, quarantining invalid lines."""
    source_path = export_text_files(spark, sf_dir, "saved_rank_lines")
    table_path = scratch_path(spark, "saved-ranks")
    quarantine_path = scratch_path(spark, "quarantine")
    return import_saved_ranks(spark, source_path, table_path, quarantine_path)


SAVED_RANKS_SQL = sql.build_query("SELECT * FROM saved", sql.SAVED)


def rank_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newly computed wiki ranks into a table of saved ranks and return the result."""
    table = RankTable(spark, scratch_path(spark, "rank-table"))
    table.merge(
        parse_saved_ranks(read_table(spark, sf_dir, "saved_rank_lines")), run="saved"
    )
    table.merge(compute_wiki_ranks(spark, sf_dir), run="fresh")
    return table.read()


MERGED_RANKS_SQL = sql.build_query(
    """SELECT id, ranks.rank, saved.rank AS previous_rank,
           CASE WHEN saved.rank IS NULL THEN 'inserted' WHEN ranks.rank IS NULL THEN 'retired'
                ELSE 'updated' END AS status
    FROM ranks FULL JOIN saved USING (id)""",
    sql.WIKI_RANKS,
    sql.SAVED,
)


def link_validity_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each wiki link's validity periods (SCD Type 2), built from the dump and its changes."""
    valid_changes = usable_changes(read_table(spark, sf_dir, "link_changes"))
    periods = history.build_validity_periods(
        load_wiki_graph(spark, sf_dir), valid_changes
    )
    return write_table(periods, scratch_path(spark, "link-periods"))


LINK_PERIODS_SQL = sql.build_query(
    """SELECT src, dst, (place // 2 + 1)::INTEGER AS period_no, changed_at AS valid_from, valid_to
    FROM (SELECT *, row_number() OVER pair AS place, lead(changed_at) OVER pair AS valid_to
          FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST))
    WHERE present""",
    sql.WIKI,
    sql.CHANGES,
    """moments AS (
    SELECT src, dst, changed_at, arg_max(present, change_id) AS present FROM changes GROUP BY ALL
    UNION ALL SELECT DISTINCT src, dst, NULL, true FROM wiki)""",
    """turns AS (
    SELECT * FROM moments
    QUALIFY present <> lag(present, 1, false)
        OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST))""",
)


def wiki_numbered_edge_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the wiki as an integer-encoded edge list with a lookup table for other graph tools."""
    output_path = scratch_path(spark, "numbered-edges")
    exports.write_numbered_edges(load_wiki_graph(spark, sf_dir), output_path)
    return exports.read_numbered_edges(spark, output_path)


NUMBERED_EDGES_SQL = sql.build_query(
    """SELECT a.number AS src_no, b.number AS dst_no, src, dst, count(*) AS links
    FROM wiki JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst GROUP BY ALL""",
    sql.WIKI,
    """numbers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS number
    FROM (SELECT src AS id FROM wiki UNION SELECT dst FROM wiki))""",
)


def link_aware_partitioning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wiki's pages and links in 30 balanced partitions that co-locate linked pages."""
    output_path = scratch_path(spark, "graph-parts")
    return exports.write_partitioned_graph(
        load_wiki_graph(spark, sf_dir), output_path, SMALL_BUCKET_COUNT
    )


def link_table_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all changes into the wiki's link table in batches and return the result."""
    table = LinkTable(spark, scratch_path(spark, "link-table"))
    table.load(load_wiki_graph(spark, sf_dir))
    changes = read_table(spark, sf_dir, "link_changes")
    for batch_id, batch in enumerate(
        split_in_order(changes, unix_micros("received_at"), 3)
    ):
        table.merge(batch, str(batch_id))
    return table.read()


MERGED_LINKS_SQL = sql.build_query(
    "SELECT src, dst, changed_at AT TIME ZONE 'UTC' AS changed_at FROM current_links",
    sql.WIKI,
    sql.CHANGES,
    sql.CURRENT_LINKS,
)
