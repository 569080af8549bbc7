"""Lookup tables in files: every key is found again, and no other."""

import numpy as np
import pytest

from vinylgraph.llm.compact_arrays import CompactArrays, write_compact
from vinylgraph.llm.hash_arrays import shard_of
from vinylgraph.llm.text_arrays import word_hashes


@pytest.mark.parametrize("bits", [0, 3, 17])
@pytest.mark.parametrize("whole", [False, True])
def test_values_by_key(tmp_path, bits, whole):
    keys = np.unique(np.random.default_rng(7).integers(0, 2**64, 5000, dtype=np.uint64))
    near = keys[:50] ^ np.uint64(1 << (20 if bits < 17 else 10))  # equal in the bits that are searched by
    table = np.unique(np.concatenate([keys[::2], near]))
    value = (table & np.uint64(0xFFFF)).astype(np.int64)
    paths = {}
    for shard in np.unique(shard_of(table, bits)).tolist():
        own = shard_of(table, bits) == shard
        paths[shard] = write_compact(str(tmp_path), "t", bits, table[own], value[own], value[own] + 1, whole=whole)
    found = CompactArrays(paths, bits, 2, whole).find(np.append(keys, near))
    known = np.isin(np.append(keys, near), table)
    want = (np.append(keys, near) & np.uint64(0xFFFF)).astype(np.int64)
    assert (found[0] == np.where(known, want, 0)).all()
    assert (found[1] == np.where(known, want + 1, 0)).all()


def test_keys_without_values(tmp_path):
    keys = np.array([5, 1 << 40, 2**64 - 1], np.uint64)
    table = CompactArrays({0: write_compact(str(tmp_path), "t", 0, keys)}, 0, 0)
    assert table.contains(np.array([2**64 - 1, 1 << 41, 1 << 40], np.uint64)).tolist() == [True, False, True]
    empty = CompactArrays({0: write_compact(str(tmp_path), "e", 0, keys[:0])}, 0, 0)
    assert not empty.contains(keys).any()


def test_words_of_all_lengths_hash_by_their_bytes():
    words = [b"a" * n for n in range(1, 130)] + [b"abcdefgh1", b"abcdefgh2", b"abcdefgh1"]
    ends = np.cumsum([len(w) for w in words])
    hashes = word_hashes(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert len(set(hashes.tolist())) == len(words) - 1
    assert hashes[-1] == hashes[-3]
