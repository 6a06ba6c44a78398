import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import repeated_spans
from tessera.llm.chunk_dedup import borders, remove_repeated_chunks
from tessera.llm.exact_dedup import deduplicate
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.repeated_spans import common_prefixes, remove_repeated_spans, suffix_array
from tessera.llm.arrays import RangeHash
from tests.llm.conftest import prose

ODD = [None, "", " ", "a", "a", "aaaa " * 900, "é字\U0001F600" * 300, prose(1, 3000)]


def test_chunk_borders_follow_content():
    text = prose(2, 2000).encode()
    cut = lambda b: {bytes(b[a:e]) for ends in [borders(np.frombuffer(b, np.uint8), 40, 32, 1024)]
                     for a, e in zip([0, *ends], ends)}
    before, after = cut(text), cut(text[:5000] + b"inserted words" + text[5000:])
    assert len(after - before) <= 5 < len(before)
    assert b"".join(b"x" * (e - a) for a, e in [(0, borders(np.frombuffer(text, np.uint8), 40, 32, 1024)[-1])]) == b"x" * len(text)


def test_repeated_chunks_stay_once(documents):
    shared = prose(3, 120)
    texts = [prose(4, 80) + " " + shared, prose(5, 90) + " " + shared + " " + prose(6, 20), prose(7, 200), *ODD]
    rows = {r["id"]: r for r in remove_repeated_chunks(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["n_removed"] == 0 < rows[0]["n_repeated"]
    assert rows[1]["n_removed"] > len(shared) // 2 and rows[1]["n_spans"] == 1
    assert rows[2]["n_repeated"] == 0 and rows[2]["kept"] == bytearray(texts[2].encode())
    assert rows[3]["kept"] == bytearray() and rows[3]["n_bytes"] == 0
    for i, t in enumerate(texts):
        assert len(rows[i]["kept"]) + rows[i]["n_removed"] == len((t or "").encode())


def test_copies_with_short_ends_go_whole(documents):
    ends = [prose(100 + i, 60) + " the end" for i in range(20)]
    texts = [*ends, "short text", *ends, "short text", "the end"]
    rows = {r["id"]: r for r in remove_repeated_chunks(documents(texts)).collect()}
    for i, t in enumerate(texts):
        assert rows[i]["kept"] == bytearray(b"" if t in texts[:i] else t.encode()), i


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(documents, weak):
    """With a digest of one character many texts clash, and only the full comparison tells them apart."""
    texts = ["a b", "ab", "a  b", "ac", None, "", " \n", "x" * 5000, "x" * 5000, " ab"]
    digest = (lambda t: F.left(t, F.lit(1))) if weak else (lambda t: F.sha2(t.cast("binary"), 256))
    rows = deduplicate(documents(texts), digest=digest).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == want
    assert all(r["doc"]["digest"] == "x" and r["doc"]["text"] == texts[r["id"]] for r in rows)
    if not weak:
        assert {r["digest"] for r in rows if r["id"] < 3} == {hashlib.sha256(b"ab").hexdigest()}


def test_exact_state_covers_earlier_documents(documents, scratch):
    deduplicate(documents(["same", "one"]), folder=scratch)
    rows = deduplicate(documents(["sa me", "two"], ids=[7, 8]), folder=scratch).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in rows} == {0: (7, 2), 7: (7, 2), 1: (1, 1), 8: (8, 1)}


def test_exact_keeps_one_of_repeated_rows(documents):
    rows = deduplicate(documents(["same", "same"], ids=[3, 3])).collect()
    assert sorted(r["kept"] for r in rows) == [False, True]


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 30, 200):
        for letters in (1, 2, 4):
            text = rng.integers(1, 1 + letters, n).astype(np.uint8)
            raw = text.tobytes()
            array = suffix_array(text, n)
            assert array.tolist() == sorted(range(n), key=lambda i: raw[i:])
            shared = common_prefixes(RangeHash(text), array, n, n)
            for a, b, k in zip(array[:-1], array[1:], shared[1:]):
                assert raw[a:a + k] == raw[b:b + k] and raw[a + k:a + k + 1] != raw[b + k:b + k + 1]


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_spans_equal_brute_force(documents, crowd):
    length, common = 40, prose(8, 6)[:36]
    texts = [prose(10 + i, 30) + common + prose(40 + i, 30) for i in range(12)]
    texts += [texts[0][20:140] + "!", texts[1] + texts[1][:60], *ODD]
    seen = {}
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    rows = {r["id"]: r for r in remove_repeated_spans(documents(texts), length, 16, crowd).collect()}
    assert len(rows) == len(texts)
    for i, b in enumerate(raw):
        gone = [False] * len(b)
        for a in range(len(b) - length + 1):
            if seen[b[a:a + length]] > 1:
                gone[a:a + length] = [True] * length
        assert rows[i]["kept"] == bytearray(c for c, g in zip(b, gone) if not g), i
        assert rows[i]["n_spans"] == sum(g and not h for g, h in zip(gone, [False, *gone]))


def test_passage_in_many_documents_is_never_sorted_at_once(documents, monkeypatch):
    def bounded(text, depth):
        assert len(text) < 200_000
        return suffix_array(text, depth)

    monkeypatch.setattr(repeated_spans, "suffix_array", bounded)
    common = prose(9, 20)[:50]
    texts = [prose(1000 + i, 8)[:30].ljust(30, "-") + common + prose(9000 + i, 8)[:30] for i in range(6000)]
    rows = remove_repeated_spans(documents(texts), 40, 16, 100).collect()
    assert len(rows) == 6000 and all(r["n_removed"] >= 50 for r in rows)


def test_near_duplicates_equal_brute_force(documents):
    base, texts = prose(60, 150).split(), []
    for i in range(30):
        words = list(base)
        for j in range(i % 6):
            words[(i * 7 + j * 31) % 150] = f"edit{i}{j}"
        texts.append(" ".join(words))
    texts += [texts[3], prose(61, 150), "one two", "one  two", "one two three", *ODD]
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(near(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if j == i or near(sets[i], sets[j])) for i in range(len(texts))]
    for block in (1000, 8):
        rows = near_duplicates(documents(texts), block=block).collect()
        assert {r["id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (label[i], links[i]) for i in range(len(texts))}


@pytest.mark.parametrize("operator", [remove_repeated_chunks, deduplicate, remove_repeated_spans, near_duplicates])
def test_empty_table(documents, operator):
    assert operator(documents([])).collect() == []
