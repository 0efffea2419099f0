"""Shared SQL fragments and CTEs for the DuckDB statements, written to follow the definitions directly."""


def article_text_condition(text: str) -> str:
    """Build a SQL predicate that excludes stubs and redirects."""
    return f"length(trim({text}, ' ')) >= 50 AND NOT starts_with(upper(trim({text}, ' ')), '#REDIRECT')"


def _unicode_lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB does not special-case the dotted capital I or final sigma."""
    return rf"lower(regexp_replace(replace(coalesce({text}, ''), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def token_list(text: str) -> str:
    """Build a SQL expression for the tokens of a text, in order."""
    return f"regexp_extract_all({_unicode_lower(text)}, '[a-z0-9_]{{2,}}')"


def token_set(text: str) -> str:
    """Build a SQL expression for the sorted distinct tokens of a text."""
    return f"list_sort(list_distinct({token_list(text)}))"


def word_set(text: str) -> str:
    """Build a SQL expression for the sorted distinct whitespace-delimited words of a text."""
    return rf"list_sort(list_distinct(regexp_extract_all({_unicode_lower(text)}, '[^\pZ\t-\r\x1c-\x1f\x85]+')))"


def overlapping_pairs(
    left_table: str, right_table: str, join_condition: str = "a.id < b.id"
) -> str:
    """Build a subquery of pairs sharing an element across two ``(id, elements)`` tables, with Jaccard distances."""
    return f"""(
        SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_common, a.n + b.n - count(*) AS n_union,
               1 - n_common::DOUBLE / n_union AS jaccard_dist
        FROM (SELECT id, len(elements) AS n, unnest(elements) AS element FROM {left_table}) a
        JOIN (SELECT id, len(elements) AS n, unnest(elements) AS element FROM {right_table}) b
          ON a.element = b.element AND {join_condition}
        GROUP BY a.id, b.id, a.n, b.n
    )"""


def overlapping_or_empty_pairs(table: str) -> str:
    """Build an :func:`overlapping_pairs` self-join that also includes pairs of empty sets, at distance 0."""
    return f"""(
        FROM {overlapping_pairs(table, table)}
        UNION ALL
        SELECT a.id, b.id, 0, 0, 0 FROM {table} a JOIN {table} b ON a.id < b.id
        WHERE len(a.elements) = 0 AND len(b.elements) = 0
    )"""


def build_cluster_ctes(thresholds: str) -> str:
    """Build the CTEs ``links`` (edges from all stored pairs) and ``clustered`` (connected components per threshold)."""
    return f"""RECURSIVE links AS (
        SELECT least(page_id_a, page_id_b) AS low, greatest(page_id_a, page_id_b) AS high, min(jaccard_dist) AS dist
        FROM run_pairs WHERE page_id_a <> page_id_b GROUP BY ALL
    ),
    steps AS (
        SELECT max_distance, unnest([low, high]) AS page_id, unnest([high, low]) AS partner
        FROM links JOIN unnest([{thresholds}]::DOUBLE[]) AS limits(max_distance) ON dist < max_distance
    ),
    reach(max_distance, page_id, origin) AS (
        SELECT max_distance, page_id, page_id FROM steps GROUP BY ALL HAVING page_id < min(partner)
        UNION
        SELECT max_distance, partner, origin FROM reach JOIN steps USING (max_distance, page_id) WHERE origin < partner
    ),
    clustered AS (
        SELECT max_distance, page_id, min(origin) AS cluster_id,
               count(*) OVER (PARTITION BY max_distance, min(origin)) AS cluster_size
        FROM reach GROUP BY max_distance, page_id
    )"""


ARTICLES_CTE = f"""articles AS (
    SELECT id, title, shard, revision[1].text AS text, {token_set("revision[1].text")} AS elements,
           coalesce(revision[1].contributor.username, revision[1].contributor.ip) AS contributor
    FROM raw_pages WHERE ns = 0 AND {article_text_condition("revision[1].text")}
)"""
