"""Test that optimized block-level operations match their straightforward equivalents."""

import gc

import numpy as np
import pytest

from ratemill.llm.blocks import map_partition_rows, pack, unpack
from ratemill.llm.keys import HashIndex, stable_argsort


@pytest.mark.parametrize("n_rows", [0, 1, 4096])
@pytest.mark.parametrize("bits", [0, 3, 20, 32])
def test_stable_argsort_matches_lexsort_across_key_widths(n_rows, bits):
    rng = np.random.default_rng(0)
    columns = rng.choice(rng.integers(1 << bits, size=9, dtype=np.uint32), (3, n_rows))
    assert stable_argsort(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 5000])
def test_hash_index_finds_exactly_the_indexed_keys(n_keys):
    lookup_keys = np.random.default_rng(0).integers(
        1 << 64, size=10_000, dtype=np.uint64
    )
    lookup_keys[:2] = 0, (1 << 64) - 1
    keys = np.sort(lookup_keys[:n_keys])
    indices, is_found = HashIndex(keys).find(lookup_keys)
    assert np.flatnonzero(is_found).tolist() == list(range(n_keys))
    assert keys[indices[is_found]].tolist() == lookup_keys[:n_keys].tolist()


@pytest.mark.parametrize("n_records", [0, 1, 40_000])
def test_pack_omits_all_zero_byte_planes(n_records):
    records = np.arange(n_records, dtype="<u8") << 8
    block = pack(records)
    assert block[3:] == [b""] * 5
    assert unpack(block, records.dtype).tolist() == records.tolist()


def test_partition_task_has_few_gc_tracked_objects(spark):
    def count_gc_objects(rows):
        yield from ((len(gc.get_objects()),) for _ in rows)

    assert (
        map_partition_rows(spark.range(1), count_gc_objects, "n bigint").first().n
        < 25_000
    )
