"""Greedy leader clustering: in ascending id order, a page becomes a leader unless it is linked to an earlier leader."""

from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.graph.components import (
    ClusteredLinks,
    solve_remaining_locally,
    assign_slices,
)
from twinsift.operators.graph.links import symmetrize_links
from twinsift.runtime import materialize_and_count, materialize, store

_FOLLOWER_SCHEMA = "follower bigint"


def _find_followers_local(links: pd.DataFrame) -> pd.DataFrame:
    sorted_links = links.sort_values("high")
    followers = set()
    for low, high in zip(sorted_links["low"].tolist(), sorted_links["high"].tolist()):
        if low not in followers:
            followers.add(high)
    return pd.DataFrame({"follower": list(followers)})


def _find_followers_in_slice(links: pd.DataFrame) -> pd.DataFrame:
    """Find the followers one slice can confirm. A page is a confirmed leader once all lower-id neighbors are followers."""
    sorted_links = links.sort_values("high")
    followers = set()
    follower_counts = Counter()
    for low, high, n_smaller in zip(
        *(sorted_links[name].tolist() for name in ("low", "high", "n_smaller"))
    ):
        if low in followers:
            follower_counts[high] += 1
        elif follower_counts[low] == n_smaller:
            followers.add(high)
    return pd.DataFrame({"follower": list(followers)})


def _find_followers_distributed(links: DataFrame, links_per_task: int) -> DataFrame:
    """Find followers in passes over id-ordered slices, deferring pages that depend on unresolved pages in earlier slices."""
    follower_dfs, n_remaining = [], links.count()
    while n_remaining > links_per_task:
        predecessor_counts = materialize(
            links.groupBy("high").count().toDF("low", "n_smaller")
        )
        slices = assign_slices(
            links.join(predecessor_counts, "low", "left").fillna(0),
            n_remaining,
            links_per_task,
            "high",
            "low",
        )
        follower_dfs.append(
            store(
                slices.groupBy("slice")
                .applyInPandas(_find_followers_in_slice, _FOLLOWER_SCHEMA)
                .distinct()
            )
        )
        for endpoint in ("low", "high"):
            links = links.join(follower_dfs[-1].toDF(endpoint), endpoint, "left_anti")
        links, n_remaining = materialize_and_count(links, store)
    return reduce(
        DataFrame.union,
        follower_dfs,
        solve_remaining_locally(links, _find_followers_local, _FOLLOWER_SCHEMA),
    )


def leaders(clustered: ClusteredLinks) -> DataFrame:
    """Assign each page to its nearest linked leader, breaking ties by lowest id. Leaders map to themselves at distance 0."""
    followers = clustered.solve(
        _find_followers_local, _find_followers_distributed, _FOLLOWER_SCHEMA
    )
    leader_links = symmetrize_links(clustered.links).join(
        followers.toDF("partner"), "partner", "left_anti"
    )
    candidates = leader_links.selectExpr(
        "partner AS leader_id",
        "inline(array(struct(node AS page_id, dist AS leader_dist), struct(partner AS page_id, 0.0D AS leader_dist)))",
    )
    closest = candidates.groupBy("page_id").agg(
        F.min(F.struct("leader_dist", "leader_id")).alias("closest")
    )
    return closest.select("page_id", "closest.leader_id", "closest.leader_dist")
