"""DuckDB statements for the queries in :mod:`twinsift.queries.articles`."""

from twinsift.queries.inputs_sql import ARTICLES_CTE, token_list

ARTICLE_EXTRACT = f"WITH {ARTICLES_CTE} SELECT id AS page_id, title, text FROM articles"

PAGE_FILTER_FUNNEL = """
    SELECT shard,
           CASE WHEN ns IS DISTINCT FROM 0 THEN 'other_namespace'
                WHEN text IS NULL THEN 'no_text'
                WHEN length(trim(text, ' ')) < 50 THEN 'too_short'
                WHEN starts_with(upper(trim(text, ' ')), '#REDIRECT') THEN 'redirect'
                ELSE 'article' END AS outcome,
           count(*) AS n_pages, sum(coalesce(length(text), 0))::BIGINT AS n_chars
    FROM (SELECT shard, ns, revision[1].text AS text FROM raw_pages) GROUP BY ALL
"""

ARTICLE_SAMPLE = f"""
    WITH {ARTICLES_CTE}
    SELECT sample_fraction, id AS page_id, title
    FROM articles, unnest([0.01, 0.05, 0.1, 0.5, 1]::DOUBLE[]) AS fractions(sample_fraction)
    WHERE ('0x' || left(md5('42:' || id), 15))::BIGINT % 1000000 < sample_fraction * 1000000
"""

ARTICLE_TOKENS = f"""
    WITH {ARTICLES_CTE}
    SELECT id AS page_id, {token_list("text")} AS tokens, len(elements)::INT AS n_distinct FROM articles
"""

TOKEN_DOCUMENT_FREQUENCY = f"""
    WITH {ARTICLES_CTE}
    SELECT token, count(*) AS n_articles, count(*) / (SELECT count(*) FROM articles) AS article_share,
           row_number() OVER (ORDER BY count(*) DESC, token) AS frequency_rank
    FROM (SELECT unnest(elements) AS token FROM articles) GROUP BY token
"""
