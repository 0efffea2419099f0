"""The Python stages of the searches use bounded memory, regardless of batch or tile size."""

import tracemalloc
from collections.abc import Callable
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa

from twinsift import runtime
from twinsift.functions import ragged
from twinsift.functions.ragged import pack
from twinsift.operators.graph import components
from twinsift.operators.similarity import buckets, closest, screening, shared_keys
from twinsift.sources import dumps

MB = 1 << 20


def measure_peak_memory(func: Callable) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_paired_sketch_batch(n_sets: int, n_keys: int, n_words: int) -> pa.RecordBatch:
    """Build a batch of set summaries in which each consecutive pair has identical keys and sketches."""
    rng = np.random.default_rng(1)

    def make_paired_lists(length: int) -> pa.Array:
        return pack(
            rng.integers(1, 2**63, (n_sets // 2, length)).repeat(2, axis=0).ravel(),
            np.full(n_sets, length),
        )

    return pa.record_batch(
        {
            "handle": np.arange(n_sets),
            "size": np.full(n_sets, 100, np.int32),
            "max_distance": np.full(n_sets, 0.3),
            "sketch": make_paired_lists(n_words),
            "keys": make_paired_lists(n_keys),
            "reaches": pack(
                np.full(n_sets * n_keys, 100, np.int32), np.full(n_sets, n_keys)
            ),
        }
    )


def test_split_by_cell_bounds_output_batch_size():
    batches = buckets._split_by_cell(500, [make_paired_sketch_batch(2000, 99, 64)])
    batch_sizes = [(batch.nbytes, len(batch["keys"].flatten())) for batch in batches]
    assert sum(n_keys for _, n_keys in batch_sizes) == 2000 * 99
    assert max(n_bytes for n_bytes, _ in batch_sizes) < 4 * MB


def test_tile_bucketing_uses_bounded_memory():
    def assign_single_tile(batch):
        zeros = pa.array(np.zeros(len(batch), np.int32))
        return batch.append_column("tile", zeros).append_column("side", zeros)

    tile = list(
        map(
            assign_single_tile,
            buckets._split_by_cell(1, [make_paired_sketch_batch(20_000, 50, 4)]),
        )
    )
    result, peak = measure_peak_memory(
        lambda: pa.Table.from_batches(
            screening.screen_tiles(screening.ListedKeys, tile)
        )
    )
    pairs = sorted(zip(result["handle_a"].to_pylist(), result["handle_b"].to_pylist()))
    assert pairs == [(handle, handle + 1) for handle in range(0, 20_000, 2)]
    assert peak < 40 * MB


def test_band_key_routing_uses_bounded_memory():
    sketches = make_paired_sketch_batch(10_000, 71, 1)
    n_routed, peak = measure_peak_memory(
        lambda: sum(
            len(batch["keys"].flatten())
            for batch in shared_keys._route_keys(50, [sketches])
        )
    )
    assert n_routed == 710_000 and peak < 24 * MB


def test_shared_key_filtering_uses_bounded_memory():
    routed_batches = list(
        shared_keys._route_keys(1, [make_paired_sketch_batch(14_000, 71, 1)])
    )
    n_shared, peak = measure_peak_memory(
        lambda: sum(
            len(batch["keys"].flatten())
            for batch in shared_keys._filter_shared_keys(routed_batches)
        )
    )
    assert n_shared == 14_000 * 71 and peak < 24 * MB


def test_worker_releases_memory_after_each_tile():
    (sketches,) = buckets._split_by_cell(1, [make_paired_sketch_batch(2000, 50, 8)])
    tiles = sketches.append_column(
        "tile", pa.array([0] * 1000 + [1] * 1000)
    ).append_column("side", pa.array([0] * 2000))
    retained_bytes = []
    baseline = pa.total_allocated_bytes()
    with patch.object(
        screening,
        "release_memory",
        lambda: retained_bytes.append(pa.total_allocated_bytes() - baseline),
    ):
        assert (
            sum(map(len, screening.screen_tiles(screening.ListedKeys, [tiles]))) == 1000
        )
    assert len(retained_bytes) == 2 and max(retained_bytes) < MB / 4


def test_worker_releases_memory_after_sketching_and_routing():
    sketches = make_paired_sketch_batch(6000, 50, 8)
    retained_bytes = []
    chains = sketches.set_column(
        4, "keys", pack(np.arange(6000 * 50, dtype=np.int32) * 64, np.full(6000, 50))
    )
    baseline = pa.total_allocated_bytes()
    with patch.object(
        runtime,
        "release_memory",
        lambda: retained_bytes.append(pa.total_allocated_bytes() - baseline),
    ):
        assert sum(map(len, buckets._split_by_cell(1, [sketches]))) == 6000
        assert sum(map(len, buckets._split_chains(2, 1, [chains]))) == 6000
    assert retained_bytes == [0, 0]
    with patch.object(ragged, "release_memory") as mock_release:
        assert (
            len(
                ragged.apply_in_batches(
                    lambda batch: screening._build_sketches(batch, 0.1),
                    sketches["keys"],
                )
            )
            == 6000
        )
    mock_release.assert_called_once()


def test_block_top_k_uses_bounded_memory():
    block = [
        {"id": key, "set_id": b"%d" % key, "elements": [-2, -1, key]}
        for key in range(2048)
    ]
    fields = {"id": pa.int64(), "set_id": pa.binary(), "elements": pa.list_(pa.int64())}
    block_pairs = pa.record_batch(
        dict.fromkeys(
            ["asking", "offered"], pa.array([block], pa.list_(pa.struct(fields)))
        )
    )
    result, peak = measure_peak_memory(
        lambda: pa.Table.from_batches(closest._find_top_k_in_blocks(1, [block_pairs]))
    )
    assert result["set_id"] == result["other"] and result[
        "other_id"
    ].to_pylist() == list(range(2048))
    assert peak < 100 * MB


def test_local_connected_components_use_bounded_memory():
    def generate_edge_batches():
        rng = np.random.default_rng(2)
        for _ in range(100):
            low = rng.integers(0, 50_000, 10_000)
            high = low // 500 * 500 + rng.integers(0, 500, 10_000)
            yield pa.record_batch(
                {"low": low, "high": high, "low_priority": -low, "high_priority": -high}
            )

    (result,), peak = measure_peak_memory(
        lambda: list(components._find_local_roots(generate_edge_batches()))
    )
    roots = sorted(zip(result["node"].to_pylist(), result["root"].to_pylist()))
    assert roots == [(node, node // 500 * 500 + 499) for node in range(50_000)]
    assert peak < 24 * MB


def test_dump_page_assembly_uses_bounded_memory():
    fragment = b"><text>" + b"word " * 2000 + b"</text></page>"
    fragments = pa.record_batch(
        {"path": ["dump.xml"] * 6000, "offset": [1] * 6000, "piece": [fragment] * 6000}
    )
    n_pages, peak = measure_peak_memory(
        lambda: sum(
            len(pages.drop_null())
            for pages in dumps._assemble_page_batches(Mock(), [fragments])
        )
    )
    assert n_pages == 6000 and peak < fragments.nbytes / 2
