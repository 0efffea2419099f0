"""A collection of sets, deduplicated for similarity search.

Searches compare distinct sets, so a text with a million duplicates costs no more than any other. Aggregate reports
use the duplicate counts; :func:`expand_set_pairs` expands set pairs into row pairs for row-level reports.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join, split_unique_keys, with_column_suffix
from twinsift.functions.sets import fingerprint
from twinsift.runtime import materialize_and_count, measured, get_shuffle_partitions

# Sets with more copies than this are treated as skewed, and their pairs are expanded across multiple tasks.
COPIES_PER_BLOCK = 256
# At or above this row count, it is cheaper to identify duplicated sets first and shuffle only those.
MIN_ITEMS_LEFT_IN_PLACE = 10_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Members:
    """A mapping from distinct sets to their source rows.

    ``rows`` holds ``set_id``, the row id and any extra output columns, in that order. ``crowded`` holds the
    ``set_id`` and number of ``blocks`` of each skewed set (over ``COPIES_PER_BLOCK`` rows), or is None without skew.
    """

    rows: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame) -> "Members":
        """Build the mapping from rows whose duplicates have not been counted yet."""
        rows, n_rows = materialize_and_count(rows)
        if n_rows <= COPIES_PER_BLOCK:
            return cls(rows, None)
        copy_counts = rows.groupBy("set_id").agg(F.count("*").alias("copies"))
        skewed_sets, n_skewed = materialize_and_count(_find_skewed_sets(copy_counts))
        return cls(rows, skewed_sets if n_skewed else None)


@dataclass(frozen=True)
class Corpus:
    """Input rows with one set each, together with their deduplicated sets.

    ``items`` holds the input rows plus ``set_id``. ``sets`` has one row per distinct set: ``set_id``, ``scope``,
    ``elements``, its number of ``copies``, and ``first_id``, the minimum id among them.
    """

    items: DataFrame
    sets: DataFrame
    id_column: str
    n_items: int
    n_sets: int
    n_elements: int
    most_copies: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        id_column: str,
        *,
        keep_empty: bool = False,
        per_set: Sequence[str] = (),
    ) -> "Corpus":
        """Group rows by ``elements``, an ascending list of distinct integers.

        If the rows have a non-null ``scope`` column, only sets in the same scope are paired. Empty sets are
        excluded unless ``keep_empty`` is set. ``per_set`` names extra columns to include in ``sets``; they must
        be constant across all copies of a set.
        """
        items, n_items = materialize_and_count(with_set_id(rows))
        return cls.of_items(
            items, n_items, id_column, keep_empty=keep_empty, per_set=per_set
        )

    @classmethod
    def of_items(
        cls,
        items: DataFrame,
        n_items: int,
        id_column: str,
        *,
        keep_empty: bool = False,
        per_set: Sequence[str] = (),
    ) -> "Corpus":
        """Like :meth:`of`, for rows from :func:`with_set_id` that the caller has materialized and counted."""
        rows = items if keep_empty else items.filter(F.size("elements") > 0)
        set_columns = ("scope", "elements", *per_set)
        shuffle_duplicates_only = (
            n_items >= MIN_ITEMS_LEFT_IN_PLACE and _is_well_partitioned(items)
        )
        unique_rows, rows_to_group = (
            split_unique_keys(rows, "set_id")
            if shuffle_duplicates_only
            else (None, rows)
        )
        grouped = rows_to_group.groupBy("set_id").agg(
            *(F.first(name).alias(name) for name in set_columns),
            F.count("*").alias("copies"),
            F.min(id_column).alias("first_id"),
        )
        if shuffle_duplicates_only:
            grouped = grouped.union(
                unique_rows.select("set_id", *set_columns, F.lit(1), id_column)
            )
        sets, metrics = measured(
            grouped,
            n_sets=F.count("*"),
            n_elements=F.sum(F.size("elements")),
            most_copies=F.max("copies"),
        )
        _log.info("collapsed %d rows into %s", n_items, metrics)
        return cls(items, sets, id_column, n_items, **metrics)

    def part(self, condition: str) -> "Corpus":
        """Filter the sets to search by a SQL condition. Counts are not recomputed and become upper bounds."""
        return replace(self, sets=self.sets.filter(condition))

    def members(self, *extra_columns: str) -> Members:
        """Return the mapping from sets to row ids, including ``extra_columns``."""
        rows = self.items.select("set_id", self.id_column, *extra_columns)
        return Members(
            rows,
            (
                _find_skewed_sets(self.sets)
                if self.most_copies > COPIES_PER_BLOCK
                else None
            ),
        )

    def pairs_of_copies(self) -> DataFrame:
        """Return a self-pair for each duplicated set, using the search result schema."""
        suffixed_columns = (
            f"{name} AS {name}_{side}" for side in "ab" for name in self.sets.columns
        )
        return self.sets.filter("copies > 1").selectExpr(
            *suffixed_columns,
            "size(elements) AS n_common",
            "size(elements) AS n_union",
            "0.0D AS jaccard_dist",
        )


def _is_well_partitioned(items: DataFrame) -> bool:
    """Check whether there are enough partitions to use most cores. If not, a full shuffle also improves parallelism."""
    return (
        2 * items.rdd.getNumPartitions()
        > items.sparkSession.sparkContext.defaultParallelism
    )


def _find_skewed_sets(sets: DataFrame) -> DataFrame:
    skewed_sets = sets.filter(f"copies > {COPIES_PER_BLOCK}")
    return skewed_sets.selectExpr(
        "set_id", f"ceil(copies / {COPIES_PER_BLOCK}) AS blocks"
    )


def with_set_id(rows: DataFrame) -> DataFrame:
    """Add ``set_id``, a fingerprint of ``scope`` and ``elements``, and a constant ``scope`` if the column is missing."""
    scoped = rows if "scope" in rows.columns else rows.withColumn("scope", F.lit(0))
    return scoped.withColumn("set_id", fingerprint("scope", "elements"))


def with_pair_count(set_pairs: DataFrame) -> DataFrame:
    """Add ``n_pairs``, the number of row pairs represented by each set pair from a single corpus."""
    n_pairs = (
        "if(set_id_a = set_id_b, copies_a * (copies_a - 1) div 2, copies_a * copies_b)"
    )
    return set_pairs.withColumn("n_pairs", F.expr(n_pairs))


def _join_members(pairs: DataFrame, members: Members, side: str) -> DataFrame:
    """Join member rows to one side of the pairs, salting skewed sets to spread them across tasks."""
    rows = with_column_suffix(members.rows, side)
    join_key = f"set_id_{side}"
    if members.crowded is None:
        return pairs.join(rows, join_key)
    block_counts = members.crowded.withColumnRenamed("set_id", join_key)
    n_blocks = F.coalesce("blocks", F.lit(1))
    salted = rows.join(block_counts, join_key, "left").withColumn(
        "block", F.pmod(F.xxhash64(rows.columns[1]), n_blocks)
    )
    replicated = pairs.join(block_counts, join_key, "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    # The join has small inputs but a large output, so repartition explicitly to prevent partition coalescing.
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    replicated, salted = (
        df.drop("blocks").repartition(n_partitions, join_key, "block")
        for df in (replicated, salted)
    )
    return replicated.join(force_shuffle_join(salted), [join_key, "block"]).drop(
        "block"
    )


def expand_across(
    set_pairs: DataFrame, members_a: Members, members_b: Members
) -> DataFrame:
    """Expand each set pair into the cross product of its member rows, with columns suffixed ``_a`` and ``_b``."""
    return _join_members(_join_members(set_pairs, members_a, "a"), members_b, "b")


def order_pair_sides(pairs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Swap the sides of the named columns where needed, so that side ``a`` has the smaller value of ``names[0]``."""
    return pairs.withColumns(
        {
            f"{name}_{side}": F.expr(
                f"if({names[0]}_a <= {names[0]}_b, {name}_{side}, {name}_{other})"
            )
            for name in names
            for side, other in ("ab", "ba")
        }
    )


def expand_set_pairs(
    set_pairs: DataFrame, members: Members, side_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand set pairs from a single corpus into unique row pairs, with the smaller id on side ``a``.

    ``side_columns`` names columns of ``set_pairs``, without suffix, that must be swapped along with the members.
    """
    id_column, *extra_columns = members.rows.columns[1:]
    pairs = expand_across(set_pairs, members, members).filter(
        f"set_id_a != set_id_b OR {id_column}_a < {id_column}_b"
    )
    return order_pair_sides(pairs, [id_column, *extra_columns, *side_columns])
