import numpy as np
import pyarrow as pa

from tessera.llm.arrays import RangeHash, slices, utf8, whole_groups, word_runs, words


def test_whole_groups_keep_groups_together():
    rng = np.random.default_rng(2)
    for groups in (1, 3, 200):
        keys = np.sort(rng.integers(0, groups, 1000))
        batches = pa.table({"k": keys, "v": np.arange(1000)}).to_batches(max_chunksize=70)
        parts = [t.column("k").to_numpy() for t in whole_groups(iter(batches), "k", rows=50)]
        assert np.concatenate(parts).tolist() == keys.tolist()
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
        assert groups < 200 or max(map(len, parts)) <= 60
    assert [*whole_groups(iter([]), "k")] == []


def test_words_and_runs_respect_texts():
    column = pa.array(["x", " a  b\tc ", None, "", "a b c d", " é"])[1:]
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["a", "b", "c", "a", "b", "c", "d", " é"]
    assert first.tolist() == [0, 3, 3, 3, 7, 8]
    runs, at = word_runs(RangeHash(data)(starts, ends), first, 3)
    assert at.tolist() == [0, 1, 1, 1, 3, 4] and runs[0] == runs[1] != runs[2]


def test_slices_bound_bytes():
    batch = pa.record_batch({"text": ["a" * n for n in (5, 5, 30, 1, 0, 9)]})
    assert [b.num_rows for b in slices(iter([batch]), "text", 10)] == [2, 1, 3]
