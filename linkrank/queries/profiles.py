"""Data quality checks and profiling queries to run on a dataset's links before ranking."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import audits, changes, degrees, hosts, redirects
from linkrank.queries import sql
from linkrank.queries.inputs import load_recrawl_graph, load_web_graph, load_wiki_graph
from linkrank.queries.ranking import SMALL_BUCKET_COUNT, LARGE_BUCKET_COUNT
from linkrank.sources.tables import read_table


def _degrees_sql(edges: str) -> str:
    return f"""
degrees AS (
    SELECT id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
           coalesce(o.others, 0) AS distinct_targets, coalesce(i.others, 0) AS distinct_sources
    FROM (SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS others FROM {edges} GROUP BY 1) o
    FULL JOIN
         (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS others FROM {edges} GROUP BY 1) i
    USING (id)),
directed AS (
    SELECT 'in' AS direction, id, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', id, out_degree FROM degrees)"""


def edge_list_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines in the second crawl that would fail the strict job or produce an empty id."""
    return audits.edge_list_problems(read_table(spark, sf_dir, "web_recrawl_lines"))


LINE_PROBLEMS_SQL = f"""
SELECT line_id, line,
       CASE WHEN f = [''] THEN 'blank' WHEN len(f) = 1 THEN 'one_field'
            WHEN '' IN (f[1], f[2]) THEN 'empty_id' END AS problem,
       len(f) < 2 AS fatal
FROM (SELECT *, {sql.fields("line")} AS f FROM web_recrawl_lines WHERE NOT starts_with(line, '#'))
WHERE problem IS NOT NULL"""


def wiki_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the kept and dropped lines in each wiki shard, broken down by drop reason."""
    return audits.wiki_line_outcomes(read_table(spark, sf_dir, "wiki_link_lines"))


LINE_OUTCOMES_SQL = f"""
SELECT shard, count(*) AS total_lines,
       count(*) FILTER (len(f) < 2) AS too_few, count(*) FILTER (len(f) > 2) AS too_many,
       count(*) FILTER (len(f) = 2 AND f[2] LIKE 'category:%') AS category_links,
       count(*) FILTER (len(f) = 2 AND f[2] LIKE '%:%') - category_links AS other_colon_links,
       count(*) FILTER (len(f) = 2 AND f[2] NOT LIKE '%:%') AS kept
FROM (SELECT shard, {sql.fields("lower(line)")} AS f FROM wiki_link_lines) GROUP BY shard"""


def namespace_link_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the wiki links removed by the namespace (colon) filter, by prefix."""
    return audits.namespace_counts(read_table(spark, sf_dir, "wiki_link_lines"))


NAMESPACE_COUNTS_SQL = sql.build_query(
    """SELECT split_part(dst, ':', 1) AS prefix, count(*) AS links, count(DISTINCT src) AS sources,
           count(DISTINCT dst) AS targets
    FROM wiki_links WHERE contains(dst, ':') GROUP BY 1""",
    sql.WIKI_LINKS,
)


def title_case_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find wiki titles that collide when lowercased, with the most common spelling for display."""
    return audits.case_collisions(read_table(spark, sf_dir, "wiki_link_lines"))


CASE_COLLISIONS_SQL = sql.build_query(
    f"""SELECT {sql.lower("spelling")} AS id, count(*) AS spellings, sum(n)::BIGINT AS mentions,
           first(spelling ORDER BY n DESC, spelling) AS usual_spelling
    FROM (SELECT spelling, count(*) AS n FROM mentioned GROUP BY 1)
    GROUP BY 1 HAVING count(*) > 1""",
    f"""mentioned AS (
    SELECT unnest(f) AS spelling FROM (SELECT {sql.fields("line")} AS f FROM wiki_link_lines)
    WHERE len(f) = 2 AND NOT contains(f[2], ':'))""",
)


def wanted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find wiki link targets that do not exist and therefore leak rank."""
    lines_df = read_table(spark, sf_dir, "wiki_link_lines")
    return audits.missing_pages(lines_df, read_table(spark, sf_dir, "wiki_redirects"))


MISSING_PAGES_SQL = sql.build_query(
    """SELECT dst, count(*) AS links, count(DISTINCT src) AS sources FROM wiki
    WHERE dst NOT IN (SELECT title FROM existing) GROUP BY dst""",
    sql.WIKI,
    f"""existing AS (
    SELECT split_part({sql.lower("line")}, chr(9), 1) AS title FROM wiki_link_lines
    UNION SELECT {sql.lower("from_title")} FROM wiki_redirects)""",
)


def redirect_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each wiki redirect to its final target, flagging chains that end in a cycle."""
    return redirects.resolve_redirects(read_table(spark, sf_dir, "wiki_redirects"))


RESOLVED_REDIRECTS_SQL = sql.build_query("SELECT * FROM resolved", sql.REDIRECTS)


def vertex_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each wiki page's in- and out-degree, flagging dead ends and orphans."""
    return degrees.page_profiles(load_wiki_graph(spark, sf_dir))


PAGE_PROFILES_SQL = sql.build_query(
    """SELECT *, CASE WHEN out_degree = 0 THEN 'dead_end' WHEN in_degree = 0 THEN 'orphan'
                   ELSE 'linked' END AS kind
    FROM degrees""",
    sql.WIKI,
    _degrees_sql("wiki"),
)


def graph_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the crawl's size, duplicates, self-links, dead ends, orphans and max degrees."""
    return degrees.summarize(load_web_graph(spark, sf_dir))


GRAPH_SUMMARY_SQL = sql.build_query(
    """SELECT count(*) AS vertices, (SELECT count(*) FROM web) AS edges,
           (SELECT count(DISTINCT (src, dst)) FROM web) AS distinct_edges,
           (SELECT count(*) FROM web WHERE src = dst) AS self_links,
           count(*) FILTER (out_degree = 0) AS dead_ends,
           count(*) FILTER (in_degree = 0) AS orphans,
           coalesce(max(out_degree), 0) AS max_out_degree,
           coalesce(max(in_degree), 0) AS max_in_degree
    FROM degrees""",
    sql.WEB,
    _degrees_sql("web"),
)


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the wiki's in- and out-degree distributions, with tail shares to show skew."""
    return degrees.degree_distribution(load_wiki_graph(spark, sf_dir))


DEGREE_DISTRIBUTION_SQL = sql.build_query(
    """SELECT direction, degree, count(*) AS vertices, max(tail) AS tail_share
    FROM (SELECT *, cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS tail
          FROM directed)
    GROUP BY direction, degree""",
    sql.WIKI,
    _degrees_sql("wiki"),
)


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find wiki pages that are the source or target of at least 0.1% of all links."""
    return degrees.heavy_hitters(load_wiki_graph(spark, sf_dir))


HEAVY_HITTERS_SQL = sql.build_query(
    """SELECT direction, id, degree AS links FROM directed
    WHERE 1000 * degree >= (SELECT count(*) FROM wiki)""",
    sql.WIKI,
    _degrees_sql("wiki"),
)


def approx_distinct_referrers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct pages linking to each wiki page."""
    return degrees.estimate_referrers(load_wiki_graph(spark, sf_dir))


def bucket_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how evenly the wiki is distributed across 30 and 337 hash buckets."""
    return degrees.bucket_balance(
        load_wiki_graph(spark, sf_dir), [SMALL_BUCKET_COUNT, LARGE_BUCKET_COUNT]
    )


BUCKET_BALANCE_SQL = sql.build_query(
    """SELECT bucket_count, bucket, count(*) FILTER (out_degree > 0) AS sources,
           coalesce(sum(out_degree), 0)::BIGINT AS out_links,
           coalesce(sum(in_degree), 0)::BIGINT AS in_links
    FROM buckets LEFT JOIN placed USING (bucket_count, bucket) GROUP BY bucket_count, bucket""",
    sql.WIKI,
    _degrees_sql("wiki"),
    """buckets AS (
    SELECT n AS bucket_count, unnest(range(n))::INTEGER AS bucket
    FROM (VALUES (30), (337)) t(n))""",
    f"""placed AS (
    SELECT *, 30 AS bucket_count, {sql.bucket("id", 30)} AS bucket FROM degrees
    UNION ALL SELECT *, 337, {sql.bucket("id", 337)} FROM degrees)""",
)


def crawl_link_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links that were added, removed or changed in count between the two crawls."""
    return changes.link_differences(
        load_web_graph(spark, sf_dir), load_recrawl_graph(spark, sf_dir)
    )


LINK_DIFFERENCES_SQL = sql.build_query(
    """SELECT src, dst, coalesce(a.n, 0) AS old_links, coalesce(b.n, 0) AS new_links,
           CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
                ELSE 'recounted' END AS status
    FROM (SELECT src, dst, count(*) AS n FROM web GROUP BY src, dst) a
    FULL JOIN (SELECT src, dst, count(*) AS n FROM recrawl GROUP BY src, dst) b USING (src, dst)
    WHERE a.n IS DISTINCT FROM b.n""",
    sql.WEB,
    sql.RECRAWL,
)


def host_link_exchanges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of crawled hosts with reciprocal links, a common way of inflating rank."""
    return hosts.find_link_exchanges(
        load_web_graph(spark, sf_dir), read_table(spark, sf_dir, "web_urls")
    )


LINK_EXCHANGES_SQL = sql.build_query(
    """SELECT a.src_host AS host_a, a.dst_host AS host_b, a.links AS links_ab, b.links AS links_ba,
           a.mutual AS mutual_pairs
    FROM one_way a JOIN one_way b ON a.src_host = b.dst_host AND a.dst_host = b.src_host
    WHERE a.src_host < a.dst_host""",
    sql.WEB,
    sql.HOSTS,
    "pairs AS (SELECT DISTINCT * FROM crossing)",
    """one_way AS (
    SELECT p.src_host, p.dst_host, count(*) AS links, count(back.src) AS mutual
    FROM pairs p LEFT JOIN pairs back ON back.src = p.dst AND back.dst = p.src GROUP BY 1, 2)""",
)
