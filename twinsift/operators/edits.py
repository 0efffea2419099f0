"""Track changes to each page's token set across versions in the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import with_jaccard_distance, join_group_aggregates
from twinsift.functions.text import token_codes
from twinsift.operators.ordering import number_rows, with_previous
from twinsift.runtime import materialize

# Sort key for a page's edits, independent of arrival order.
EDIT_ORDER = ("edited_at", "rev_id")


def versions(edits: DataFrame) -> DataFrame:
    """Return the edits with non-null text, with their token sets as ``elements``."""
    return edits.filter("text IS NOT NULL").select(
        "page_id", *EDIT_ORDER, token_codes("text").alias("elements")
    )


def compute_version_distances(edits: DataFrame) -> DataFrame:
    """Compute added and removed token counts and the Jaccard distance between consecutive versions of each page."""
    lagged = with_previous(
        materialize(versions(edits)), ["page_id"], EDIT_ORDER, ["rev_id", "elements"]
    )
    # A duplicate delivery sorts next to its original, so its rev_id equals previous_rev_id.
    return with_jaccard_distance(
        lagged.filter("rev_id != previous_rev_id"), "elements", "previous_elements"
    ).selectExpr(
        "rev_id",
        "page_id",
        "previous_rev_id",
        "size(elements) - n_common AS n_added",
        "size(previous_elements) - n_common AS n_removed",
        "jaccard_dist",
    )


def number_versions(history: DataFrame) -> DataFrame:
    """Add ``version_no``, a zero-based sequence number over the given versions of each page."""
    numbered = number_rows(history, ["page_id", *EDIT_ORDER], "place")
    numbered = join_group_aggregates(
        numbered,
        numbered.groupBy("page_id").agg(F.min("place").alias("first_place")),
        "page_id",
    )
    return numbered.selectExpr(*history.columns, "place - first_place AS version_no")


def find_reverts(numbered_versions: DataFrame) -> DataFrame:
    """Find versions that restore a page to an earlier ``set_id``. The input must include ``version_no``."""
    return (
        with_previous(
            numbered_versions,
            ["page_id", "set_id"],
            ["version_no"],
            ["rev_id", "version_no"],
        )
        .selectExpr(
            "rev_id",
            "page_id",
            "previous_rev_id AS restored_rev_id",
            "version_no - previous_version_no - 1 AS n_undone",
        )
        .filter("n_undone > 0")
    )
