"""Shared SQL fragments for the DuckDB reference queries, which are independent of Spark."""


def build_query(select: str, *ctes: str) -> str:
    """Build a query from a ``select`` statement and the CTEs it depends on."""
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + select


def lower(expr: str) -> str:
    """Return SQL that lowercases ``expr`` with full Unicode case mapping.

    DuckDB's built-in ``lower`` does not special-case the dotted capital I or the final sigma.
    """
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    cased = r"\p{Lu}\p{Ll}"
    return rf"lower(regexp_replace({dotted_i_expr}, '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g'))"


def fields(line: str) -> str:
    """Return SQL that splits a line into tab-separated fields, ignoring trailing tabs."""
    return f"string_split(rtrim({line}, chr(9)), chr(9))"


def comparable(score: str) -> str:
    """Return SQL that rounds a score to the six decimal places used to sort pages."""
    return f"round({score} + 1e-11, 6)"


def bucket(key: str, num_buckets: int | str) -> str:
    """Return SQL that computes a key's bucket using Java's ``String.hashCode``."""
    code_units = f"""flatten(list_transform(regexp_extract_all({key}, '(?s).'), lambda c:
        CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
             ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END))"""
    signed_hash = f"""list_reduce([0] || {code_units}::BIGINT[], lambda h, unit:
        ((31 * h + unit + 2147483648) & 4294967295) - 2147483648)"""
    return f"(abs({signed_hash}) % {num_buckets})::INTEGER"


def edge_list_cte(name: str, table: str) -> str:
    """Build the CTE ``name`` containing a crawl's edges and each line's ``third`` field."""
    return f"""
{name} AS MATERIALIZED (
    SELECT line_id, f[1] AS src, f[2] AS dst, f[3] AS third
    FROM (SELECT line_id, {fields("line")} AS f FROM {table} WHERE NOT starts_with(line, '#'))
    WHERE len(f) >= 2)"""


def pagerank_ctes(
    edges: str,
    iterations: int,
    name: str = "ranks",
    *,
    weight: str = "1",
    start: str = "1",
    reset: str = "0.15",
    damping: str = "0.85",
    graph: str = "0",
) -> str:
    """Build the CTEs ``name`` (final ranks), ``name_links`` and ``name_steps`` (all iterations).

    ``start`` may reference ``src``, and ``reset`` may reference ``dst``. Edges with different
    ``graph`` values are ranked separately.
    """
    return f"""
{name}_links AS MATERIALIZED (
    SELECT {graph} AS g, src, dst,
           ({weight})::DOUBLE / sum({weight}) OVER (PARTITION BY {graph}, src) AS share
    FROM {edges}),
{name}_steps(step, g, id, rank) AS (
    SELECT DISTINCT 0, g, src, ({start})::DOUBLE FROM {name}_links
    UNION ALL
    SELECT step + 1, s.g, dst, ({reset})::DOUBLE + {damping}::DOUBLE * sum(rank * share)
    FROM {name}_steps s JOIN {name}_links l ON l.g = s.g AND l.src = s.id
    WHERE step < {iterations} GROUP BY step, s.g, dst),
{name} AS (SELECT id, rank FROM {name}_steps WHERE step = {iterations})"""


WIKI_LINKS = f"""
wiki_links AS MATERIALIZED (
    SELECT line_id, shard, f[1] AS src, f[2] AS dst
    FROM (SELECT line_id, shard, {fields(lower("line"))} AS f FROM wiki_link_lines)
    WHERE len(f) = 2)"""

WIKI = WIKI_LINKS + ",\nwiki AS (SELECT * FROM wiki_links WHERE NOT contains(dst, ':'))"
WEB = edge_list_cte("web", "web_link_lines")
RECRAWL = edge_list_cte("recrawl", "web_recrawl_lines")

WIKI_RANKS = WIKI + "," + pagerank_ctes("wiki", 5)
WEB_RANKS = WEB + "," + pagerank_ctes("web", 10)

WIKI_PAGES = "\nids AS (SELECT src AS id FROM wiki UNION SELECT dst FROM wiki)"
WEB_PAGES = "\nids AS (SELECT src AS id FROM web UNION SELECT dst FROM web)"

SAVED = r"""
saved AS (
    SELECT regexp_extract(line, '(?s)^\((.*),[^,]*\)$', 1) AS id,
           max(regexp_extract(line, ',([^,]*)\)$', 1)::DOUBLE) AS rank, count(*) AS line_count
    FROM saved_rank_lines
    WHERE regexp_full_match(line, '(?s)\(.*,[0-9]+\.[0-9]+(E-?[0-9]{1,2})?\)')
    GROUP BY 1)"""

CHANGES = f"""
changes AS (
    SELECT DISTINCT change_id, changed_at, received_at, change_type = 'add' AS present,
           {lower("src")} AS src, {lower("dst")} AS dst
    FROM link_changes
    WHERE change_type IN ('add', 'remove') AND changed_at IS NOT NULL AND src IS NOT NULL
      AND NOT contains(dst, ':')),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY src, dst) AS changes FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)
"""

CURRENT_LINKS = """
current_links AS (
    SELECT src, dst, changed_at
    FROM (SELECT DISTINCT src, dst FROM wiki) FULL JOIN latest USING (src, dst)
    WHERE coalesce(present, true))"""

HOSTS = f"""
hosts AS (
    SELECT page_id AS id, {lower("regexp_extract(url, '://([^/:?#]*)', 1)")} AS host
    FROM web_urls),
crossing AS (
    SELECT src, dst, a.host AS src_host, b.host AS dst_host
    FROM web JOIN hosts a ON a.id = src JOIN hosts b ON b.id = dst
    WHERE a.host <> b.host AND a.host <> '' AND b.host <> '')"""

REDIRECTS = f"""
redirects AS MATERIALIZED (
    SELECT {lower("from_title")} AS from_title, min({lower("to_title")}) AS to_title
    FROM wiki_redirects WHERE to_title IS NOT NULL GROUP BY 1),
ended(from_title, final_title, hops) AS (
    SELECT from_title, to_title, 1 FROM redirects
    WHERE to_title NOT IN (SELECT from_title FROM redirects)
    UNION ALL
    SELECT r.from_title, final_title, hops + 1
    FROM redirects r JOIN ended e ON r.to_title = e.from_title),
resolved AS (
    SELECT from_title, final_title, hops, hops IS NULL AS loops
    FROM redirects LEFT JOIN ended USING (from_title))"""

TOPIC_SEEDS = f"""
seeds AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY topic) AS base
    FROM (SELECT DISTINCT topic, {lower("title")} AS id FROM topic_pages WHERE topic IS NOT NULL)
    WHERE id IN (SELECT id FROM ids))"""
