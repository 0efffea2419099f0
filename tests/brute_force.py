"""Pure-Python reference implementations for computing expected test results. They favor clarity over speed."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import combinations
from xml.etree import ElementTree

import pyarrow.parquet as pq

WORD = 0xFFFFFFFF


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_article(ns: int | None, text: str | None) -> bool:
    trimmed = (text or "").strip(" ")
    return (
        ns == 0 and len(trimmed) >= 50 and not trimmed.upper().startswith("#REDIRECT")
    )


def tokens(text: str | None) -> frozenset[str]:
    return frozenset(re.findall("[a-z0-9_]{2,}", (text or "").lower()))


@cache
def murmur3(token: str, seed: int = 42) -> int:
    """Compute the 32-bit MurmurHash3 (x86 variant) of a token."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & WORD

    data, state = token.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & WORD, 15)
            * 0x1B873593
            & WORD
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & WORD
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & WORD
    return state


def features(text: str | None, num_features: int = 262144) -> frozenset[int]:
    return frozenset(murmur3(token) % num_features for token in tokens(text))


def jaccard_distance(a: frozenset, b: frozenset) -> float:
    n_common = len(a & b)
    return 1 - n_common / (len(a) + len(b) - n_common) if a or b else 0.0


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: float = 0.3
) -> dict[tuple[int, int], float]:
    """Return the pairs of non-empty sets whose Jaccard distance is strictly below ``threshold``."""
    non_empty_keys = sorted(key for key, elements in sets.items() if elements)
    return {
        (a, b): dist
        for a, b in combinations(non_empty_keys, 2)
        if (dist := jaccard_distance(sets[a], sets[b])) < threshold
    }


def in_sample(page_id: int, fraction: float, seed: int = 42) -> bool:
    return (
        int(hashlib.md5(f"{seed}:{page_id}".encode()).hexdigest()[:15], 16) % 1_000_000
        < fraction * 1_000_000
    )


def first_revision_text(page: dict) -> str | None:
    return ((page["revision"] or [None])[0] or {}).get("text")


def load_article_texts(data_dir: str) -> dict[int, str]:
    return {
        page["id"]: first_revision_text(page)
        for page in table(data_dir, "raw_pages")
        if is_article(page["ns"], first_revision_text(page))
    }


def _parse_integer(text: str | None, bits: int) -> int | None:
    valid = text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text)
    return (
        int(text)
        if valid and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def parse_page(xml: str | bytes) -> dict | None:
    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None
    if page.tag != "page":
        return None
    return {
        "id": _parse_integer(page.findtext("id"), 64),
        "title": page.findtext("title") or None,
        "ns": _parse_integer(page.findtext("ns"), 32),
        "revision": [
            {
                "id": _parse_integer(r.findtext("id"), 64),
                "text": r.findtext("text") or None,
            }
            for r in page.findall("revision")
        ],
    }


@cache
def dump_articles(data_dir: str) -> dict[int, dict]:
    pages = filter(
        None,
        (parse_page(record["page_xml"]) for record in table(data_dir, "dump_pages")),
    )
    articles = [
        page
        for page in pages
        if page["id"] is not None and is_article(page["ns"], first_revision_text(page))
    ]
    return {
        page["id"]: page
        for page in sorted(articles, key=lambda page: page["revision"][0]["id"])
    }


def dump_features(data_dir: str, fraction: float = 1.0) -> dict[int, frozenset]:
    return {
        page_id: features(first_revision_text(page))
        for page_id, page in dump_articles(data_dir).items()
        if in_sample(page_id, fraction)
    }


@cache
def dump_pairs(data_dir: str, fraction: float = 1.0) -> dict[tuple[int, int], float]:
    return find_similar_pairs(dump_features(data_dir, fraction))


class ReferenceGraph:
    """Undirected, distance-weighted graph with textbook implementations of the graph algorithms under test."""

    def __init__(self, pairs):
        self.partners = defaultdict(dict)
        for a, b, dist in pairs:
            if a != b:
                self.partners[a][b] = self.partners[b][a] = min(
                    dist, self.partners[a].get(b, dist)
                )
        self.links = sorted(
            (dist, a, b)
            for a, neighbors in self.partners.items()
            for b, dist in neighbors.items()
            if a < b
        )
        self.cluster_of, self.hops = {}, {}
        for start in sorted(self.partners):
            queue = [] if start in self.hops else [(start, 0)]
            for node, hops in queue:
                if node not in self.hops:
                    self.cluster_of[node], self.hops[node] = start, hops
                    queue.extend(
                        (neighbor, hops + 1) for neighbor in self.partners[node]
                    )
        self.members = defaultdict(list)
        for node, cluster in self.cluster_of.items():
            self.members[cluster].append(node)

    def clusters(self):
        return [
            (node, cluster, len(self.members[cluster]))
            for node, cluster in self.cluster_of.items()
        ]

    def cohesion(self):
        for cluster, nodes in self.members.items():
            distances = [
                dist for a in nodes for b, dist in self.partners[a].items() if a < b
            ]
            density = len(distances) / (len(nodes) * (len(nodes) - 1) / 2)
            yield cluster, len(nodes), len(distances), density, sum(distances) / len(
                distances
            ), max(map(self.hops.get, nodes))

    def leaders(self):
        leader_ids = set()
        for node in sorted(self.partners):
            if leader_ids.isdisjoint(self.partners[node]):
                leader_ids.add(node)
        for node, neighbors in self.partners.items():
            dist, leader = min(
                (
                    (dist, neighbor)
                    for neighbor, dist in neighbors.items()
                    if neighbor in leader_ids
                ),
                default=(0.0, node),
            )
            yield node, leader, dist

    def cores(self):
        remaining, core_number = set(self.partners), 0
        while remaining:
            low_degree_nodes = {
                node
                for node in remaining
                if len(remaining.intersection(self.partners[node])) <= core_number
            }
            yield from (
                (node, len(self.partners[node]), core_number)
                for node in low_degree_nodes
            )
            remaining -= low_degree_nodes
            core_number += not low_degree_nodes

    def forest(self):
        components = {node: {node} for node in self.partners}
        for dist, a, b in self.links:
            if components[a] is not components[b]:
                smaller, larger = sorted((components[a], components[b]), key=len)
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
                yield a, b, dist, self.cluster_of[a]
