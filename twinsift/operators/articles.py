"""Filter pages down to articles and sample them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from twinsift.frames import require_columns
from twinsift.settings import SEED, ArticleFilter

REDIRECT_MARKER = "#REDIRECT"
SAMPLE_RESOLUTION = 1_000_000


def _in_namespace(rule: ArticleFilter) -> Column:
    return (
        F.col("ns").isNotNull()
        if rule.namespace is None
        else F.col("ns").eqNullSafe(rule.namespace)
    )


def _text_rejection_conditions(rule: ArticleFilter) -> dict[str, str]:
    """Map each reason for rejecting a ``text`` to its SQL predicate, in order of precedence."""
    conditions = {
        "no_text": "text IS NULL",
        "too_short": f"length(trim(text)) < {rule.min_text_length}",
    }
    if rule.drop_redirects:
        conditions["redirect"] = (
            f"startswith(upper(left(trim(text), {len(REDIRECT_MARKER)})), '{REDIRECT_MARKER}')"
        )
    return conditions


def has_article_text(rule: ArticleFilter = ArticleFilter()) -> Column:
    """Return whether ``text`` is present and is neither a stub nor a redirect. The result is never null."""
    return ~F.expr(" OR ".join(_text_rejection_conditions(rule).values()))


def is_article(rule: ArticleFilter = ArticleFilter()) -> Column:
    """Return whether a row's ``ns`` and ``text`` qualify it as an article. The result is never null."""
    return _in_namespace(rule) & has_article_text(rule)


def is_article_edit(rule: ArticleFilter = ArticleFilter()) -> Column:
    """Return whether the page is an article after a change feed row is applied."""
    return (F.col("change_kind") != "delete") & is_article(rule)


def with_first_revision(pages: DataFrame) -> DataFrame:
    """Return parsed pages with typed ``page_id``, ``title`` and ``ns``, plus ``first_revision`` and its ``text``.

    ``revision`` may be a struct or an array of structs. Its ``text`` may be a string, or the struct that schema
    inference produces for an XML element with attributes.
    """
    require_columns(pages, ["id", "title", "ns", "revision"])
    dtype = pages.schema["revision"].dataType
    is_array = isinstance(dtype, ArrayType)
    schema = dtype.elementType if is_array else dtype
    if not isinstance(schema, StructType) or "text" not in schema.names:
        raise ValueError(
            f"revision must be a struct with a text, or a list of such, not {dtype.simpleString()}"
        )
    revision = F.get("revision", 0) if is_array else F.col("revision")
    text = (
        revision["text"]["_VALUE"]
        if isinstance(schema["text"].dataType, StructType)
        else revision["text"]
    )
    return pages.withColumns(
        {
            "page_id": F.col("id").try_cast("long"),
            "title": F.col("title").cast("string"),
            "ns": F.col("ns").try_cast("int"),
            "first_revision": revision,
            "text": text.cast("string"),
        }
    )


def extract_articles(
    pages: DataFrame,
    rule: ArticleFilter = ArticleFilter(),
    extra: Sequence[Column | str] = (),
) -> DataFrame:
    """Filter pages to articles and select ``page_id``, ``title``, the untrimmed ``text`` and any ``extra`` columns."""
    return (
        with_first_revision(pages)
        .filter(is_article(rule))
        .select("page_id", "title", "text", *extra)
    )


def first_contributor() -> Column:
    """Return the first author's username, or else IP address, as an ``extra`` column for :func:`extract_articles`."""
    return F.coalesce(
        "first_revision.contributor.username", "first_revision.contributor.ip"
    ).alias("contributor")


def compute_filter_funnel(
    pages: DataFrame, group_col: str, rule: ArticleFilter = ArticleFilter()
) -> DataFrame:
    """Count the pages and characters dropped by each filter condition, and those retained, per ``group_col`` value."""
    outcome = F.when(~_in_namespace(rule), "other_namespace")
    for reason, condition in _text_rejection_conditions(rule).items():
        outcome = outcome.when(F.expr(condition), reason)
    return (
        with_first_revision(pages)
        .groupBy(group_col, outcome.otherwise("article").alias("outcome"))
        .agg(
            F.count("*").alias("n_pages"),
            F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("n_chars"),
        )
    )


def _sampling_hash(seed: int) -> Column:
    """Hash the seed and page id to a deterministic integer in ``[0, SAMPLE_RESOLUTION)``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("page_id").cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % SAMPLE_RESOLUTION


def sample_articles(
    articles: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each article with probability ``fraction``; a fraction of 1 or more keeps all rows.

    Sampling hashes the page id, so it is stable across repartitioning and task retries, and a smaller sample is
    a subset of every larger one.
    """
    return (
        articles
        if fraction >= 1
        else articles.filter(_sampling_hash(seed) < fraction * SAMPLE_RESOLUTION)
    )


def build_nested_samples(
    articles: DataFrame, fractions: Sequence[float], seed: int = SEED
) -> DataFrame:
    """Build samples for several fractions in a single scan, labelled by ``sample_fraction``."""
    return (
        articles.withColumn("draw", _sampling_hash(seed))
        .withColumn(
            "sample_fraction",
            F.explode(F.lit([float(fraction) for fraction in fractions])),
        )
        .filter(F.col("draw") < F.col("sample_fraction") * SAMPLE_RESOLUTION)
        .select("sample_fraction", *articles.columns)
    )
