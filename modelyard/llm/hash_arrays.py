"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Keys are partitioned into shards, one file each, so tasks write in parallel and none holds the full map.
A shard has four arrays. The *directory* holds the start offset of each bucket (keys with the same
leading bits), so the sorted *remainders* only store the next 32 bits. With at most 32 keys per bucket
on average, the false positive rate is below one in 10**8 lookups; an ``exact`` map stores all bits.
Rows of counts repeat often, so they are dictionary-encoded as short *codes* into the distinct *rows*.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from modelyard.llm.batches import group_indices_by_value
from modelyard.llm.mapped_files import mmap_arrays, write_arrays
from modelyard.llm.words import hash_rows

# Operating systems limit memory maps per process, so shards beyond this limit are remapped on each use.
MAX_CACHED_SHARDS = 8_192

_KEYS_PER_ENTRY_BITS = 5


@dataclass(frozen=True)
class ShardedHashMap:
    """A sharded hash map stored in ``folder``, with ``width`` counts per key."""

    folder: str
    n_shards: int
    width: int
    exact: bool = False
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(1)) % np.uint64(self.n_shards)

    def write_shard(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write keys sorted in ascending order and their counts, one column per key. Idempotent."""
        prefix_bits = max(1, len(keys).bit_length() - _KEYS_PER_ENTRY_BITS)
        buckets, remainders = self._split(keys, prefix_bits)
        unique_hashes, codes = np.unique(hash_rows(counts), return_inverse=True)
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[codes] = np.arange(len(codes))
        arrays = {
            "directory": _downcast(
                np.searchsorted(buckets, np.arange(2**prefix_bits + 1))
            ),
            "remainders": remainders,
            "codes": _downcast(codes),
            "rows": _downcast(counts[:, unique_indices].T.ravel()),
        }
        write_arrays(self.folder, _shard_filename(shard), arrays)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of counts for each key, or zeros for a missing key."""
        result = np.zeros((len(keys), self.width), np.int64)
        for shard, indices in group_indices_by_value(self.shard_of(keys)):
            directory, remainders, codes, rows = self._map(shard)
            if not len(codes):
                continue
            buckets, targets = self._split(
                keys[indices], len(directory).bit_length() - 1
            )
            pos = directory.take(buckets).astype(np.intp)
            last = directory.take(buckets + 1).astype(np.intp) - 1
            has_keys = pos <= last
            for power in reversed(range(int((last - pos).max()).bit_length())):
                probe = np.minimum(pos + 2**power, last)
                pos += (probe - pos) * (remainders.take(probe) <= targets)
            hits = np.flatnonzero(
                has_keys & (remainders.take(pos, mode="clip") == targets)
            )
            result[indices[hits]] = rows.reshape(-1, self.width).take(
                codes.take(pos[hits]), axis=0
            )
        return result

    def _split(
        self, keys: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        remainders = (
            keys
            if self.exact
            else (keys >> np.uint64(32 - prefix_bits)).astype(np.uint32)
        )
        return (keys >> np.uint64(64 - prefix_bits)).astype(np.intp), remainders

    def _map(self, shard: int) -> list[np.ndarray]:
        if shard in self._mapped:
            return self._mapped[shard]
        arrays = [
            array.to_numpy()
            for array in mmap_arrays(self.folder, _shard_filename(shard))
        ]
        if len(self._mapped) < MAX_CACHED_SHARDS:
            self._mapped[shard] = arrays
        return arrays


def _shard_filename(shard: int) -> str:
    return f"{shard:06}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
