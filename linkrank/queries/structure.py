"""Graph structure queries: connected components, distances, communities and page similarity."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import communities, components, cores, similarity, topics
from linkrank.queries import sql
from linkrank.queries.inputs import load_web_graph, load_wiki_graph
from linkrank.sources.tables import read_table


def _reachable_sql(name: str, start: str, edges: str) -> str:
    return f"""
{name}(id) AS ({start} UNION SELECT e.dst FROM {name} JOIN ({edges}) e(src, dst) ON e.src = id)"""


_FORWARD_EDGES = "SELECT src, dst FROM web"
_REVERSED_EDGES = "SELECT dst, src FROM web"

# Extract one large component first to keep the transitive closure of the remaining graph small.
_STRONG_COMPONENTS = ",".join(
    [
        """busiest AS MATERIALIZED (
        SELECT dst AS id FROM web WHERE dst IN (SELECT src FROM web)
        GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)""",
        _reachable_sql("below", "SELECT id FROM busiest", _FORWARD_EDGES),
        _reachable_sql("above", "SELECT id FROM busiest", _REVERSED_EDGES),
        "giant AS MATERIALIZED (SELECT id FROM below JOIN above USING (id))",
        """rest AS MATERIALIZED (
        SELECT DISTINCT src, dst FROM web WHERE dst NOT IN (SELECT id FROM giant))""",
        """closure(a, b) AS (
        SELECT id, id FROM ids WHERE id NOT IN (SELECT id FROM giant)
        UNION SELECT a, dst FROM closure JOIN rest ON src = b)""",
        """strong AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY component) AS component_size
        FROM (SELECT id, min(id) OVER () AS component FROM giant
              UNION ALL
              SELECT x.a, min(x.b) FROM closure x JOIN closure y ON x.a = y.b AND x.b = y.a
              GROUP BY x.a))""",
    ]
)


def weak_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the wiki's weakly connected components. No rank can flow between them."""
    return components.weak_components(load_wiki_graph(spark, sf_dir))


WEAK_COMPONENTS_SQL = sql.build_query(
    "SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest",
    sql.WIKI,
    sql.WIKI_PAGES,
    "neighbours AS MATERIALIZED (SELECT src, dst FROM wiki UNION SELECT dst, src FROM wiki)",
    """smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT dst, min(news.component)
    FROM smallest news JOIN neighbours ON src = news.id
    JOIN recurring.smallest known ON known.id = dst
    WHERE news.component < known.component GROUP BY dst)""",
)


def strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the crawl's strongly connected components, within which rank circulates."""
    return components.strong_components(load_web_graph(spark, sf_dir))


STRONG_COMPONENTS_SQL = sql.build_query(
    "SELECT * FROM strong", sql.WEB, sql.WEB_PAGES, _STRONG_COMPONENTS
)


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each crawled page's k-core number to separate dense cores from the periphery."""
    return cores.core_numbers(load_web_graph(spark, sf_dir))


def rank_traps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the crawl's rank traps: strong components with internal links but no outgoing ones."""
    return components.rank_traps(load_web_graph(spark, sf_dir))


RANK_TRAPS_SQL = sql.build_query(
    """SELECT target AS trap, max(members) AS members,
           count(*) FILTER (origin = target) AS inner_links,
           count(*) FILTER (origin <> target) AS entering_links
    FROM moves WHERE target NOT IN (SELECT origin FROM moves WHERE origin <> target)
    GROUP BY target HAVING inner_links > 0""",
    sql.WEB,
    sql.WEB_PAGES,
    _STRONG_COMPONENTS,
    """moves AS (
    SELECT a.component AS origin, b.component AS target, b.component_size AS members
    FROM web JOIN strong a ON a.id = src JOIN strong b ON b.id = dst)""",
)


def bow_tie_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each crawled page a bow-tie region relative to the largest strong component."""
    return components.bow_tie_regions(load_web_graph(spark, sf_dir))


BOW_TIE_REGIONS_SQL = sql.build_query(
    """SELECT id, CASE WHEN id IN (SELECT id FROM feeding JOIN fed USING (id)) THEN 'core'
                    WHEN id IN (SELECT id FROM feeding) THEN 'in'
                    WHEN id IN (SELECT id FROM fed) THEN 'out'
                    WHEN id IN (SELECT id FROM joined) THEN 'tendril'
                    ELSE 'disconnected' END AS region
    FROM ids""",
    sql.WEB,
    sql.WEB_PAGES,
    _STRONG_COMPONENTS,
    "core AS MATERIALIZED (SELECT id FROM strong ORDER BY component_size DESC, id LIMIT 1)",
    _reachable_sql("fed", "SELECT id FROM core", _FORWARD_EDGES),
    _reachable_sql("feeding", "SELECT id FROM core", _REVERSED_EDGES),
    _reachable_sql(
        "joined", "SELECT id FROM core", f"{_FORWARD_EDGES} UNION {_REVERSED_EDGES}"
    ),
)


def topic_click_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the click depth of every reachable wiki page from each topic's seed pages."""
    return topics.compute_click_depths(
        load_wiki_graph(spark, sf_dir), read_table(spark, sf_dir, "topic_pages")
    )


CLICK_DEPTHS_SQL = sql.build_query(
    "SELECT * FROM visits",
    sql.WIKI,
    sql.WIKI_PAGES,
    sql.TOPIC_SEEDS,
    """visits(topic, id, depth, nearest) USING KEY (topic, id) AS (
    SELECT topic, id, 0, id FROM seeds
    UNION ALL
    SELECT v.topic, dst, v.depth + 1, min(v.nearest)
    FROM visits v JOIN wiki ON src = v.id
    ANTI JOIN recurring.visits seen ON seen.topic = v.topic AND seen.id = dst
    GROUP BY v.topic, dst, v.depth)""",
)


def link_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the crawl using ten iterations of label propagation."""
    return communities.label_propagation(load_web_graph(spark, sf_dir))


COMMUNITIES_SQL = sql.build_query(
    "SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size FROM c10",
    sql.WEB,
    sql.WEB_PAGES,
    "pairs AS (SELECT DISTINCT src, dst FROM web WHERE src <> dst)",
    """voters AS MATERIALIZED (
    SELECT * FROM pairs UNION ALL SELECT dst, src FROM pairs UNION ALL SELECT id, id FROM ids)""",
    "c0 AS (SELECT id, id AS community FROM ids)",
    *[f"""c{n + 1} AS (
        SELECT dst AS id, first(community ORDER BY votes DESC, community) AS community
        FROM (SELECT dst, community, count(*) AS votes FROM voters JOIN c{n} ON id = src
              GROUP BY dst, community)
        GROUP BY dst)""" for n in range(10)],
)


def triangle_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each crawled page's triangle count and clustering coefficient to find link farms."""
    return communities.triangle_counts(load_web_graph(spark, sf_dir))


TRIANGLES_SQL = sql.build_query(
    """SELECT *,
           if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
    FROM (SELECT id, (SELECT count(*) FROM near WHERE src = id) AS neighbours,
                 (SELECT count(*) FROM corners WHERE corner = id) AS triangles
          FROM ids)""",
    sql.WEB,
    sql.WEB_PAGES,
    f"near AS MATERIALIZED (SELECT * FROM ({_FORWARD_EDGES} UNION {_REVERSED_EDGES}) WHERE src <> dst)",
    """corners AS MATERIALIZED (
    SELECT unnest([a.src, b.src, b.dst]) AS corner
    FROM near a JOIN near b ON b.src = a.dst JOIN near c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst)""",
)


def _set_overlaps_sql(edges: str, id_col: str, member_col: str) -> str:
    return f"""
sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT {id_col} AS id, {member_col} AS member FROM {edges})),
compared AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared, least(a.size, b.size) AS smaller,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sets a JOIN sets b ON a.member = b.member AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size)"""


def cocited_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find wiki page pairs with at least three shared referrers and Jaccard similarity >= 0.25."""
    return similarity.find_cocited_pages(load_wiki_graph(spark, sf_dir))


COCITED_PAGES_SQL = sql.build_query(
    "SELECT id_a, id_b, shared, jaccard FROM compared WHERE shared >= 3 AND jaccard >= 0.25",
    sql.WIKI,
    _set_overlaps_sql("wiki", "dst", "src"),
)


def approx_mirror_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find crawled page pairs with at least five targets each and Jaccard similarity >= 0.8."""
    return similarity.find_mirror_pages(load_web_graph(spark, sf_dir)).drop("shared")


MIRROR_PAGES_SQL = sql.build_query(
    "SELECT id_a, id_b, jaccard FROM compared WHERE smaller >= 5 AND jaccard >= 0.8",
    sql.WEB,
    _set_overlaps_sql("web", "src", "dst"),
)
