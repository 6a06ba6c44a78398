import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm.licence_texts import find_licences, known_licences
from tessera.llm.packing import byte_encoder, pack, piece_lengths
from tessera.llm.perplexity import classify, discounts, gather, rows_of, scatter
from tessera.llm.personal_data import find_personal_data
from tessera.llm.source_mix import capped_shares, mix_sources, seats
from tessera.llm.vector_tree import _compare, search, shelve
from tests.llm.conftest import prose

STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def strict_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(STRICT.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_personal_data_has_all_strict_spans(documents):
    """All addresses and numbers here are made up for the test."""
    texts = [None, "", "mail a.b@c-d.example.org now", "a@b.c_d@e.f x@y a@b.c.", "\U0001F600é 10.0.0.256 10.0.0.25 1.2.3.4.5.6.7.8 0001.2.3.4",
             "4539 1488-0343 6467 and 4539148803436468", "+1 (555) 010-9999, +12 3 +1234567890123456", "7" * 3000, "a" * 30000 + "@",
             "1 " * 4000, "1.1.1.1\n+1 555 010 9999 ... a@b.co", *[f"call +1 555 010 {i:04} or u{i}@mail.example.com from 10.0.{i}.1" for i in range(60)],
             *[f"order 12-{i:03} 4455 item 1.2.{i}" for i in range(60)]]
    for r in find_personal_data(documents(texts)).collect():
        assert [tuple(s) for s in r["base"]] == strict_spans(texts[r["id"]]), r["id"]
        taken = [(s["start"], s["stop"]) for s in [*r["base"]]]
        assert all(s["stop"] <= a or b <= s["start"] for s in r["added"] for a, b in taken)


def test_personal_data_in_loose_forms(documents):
    """All addresses and numbers here are made up for the test."""
    loose = ["(555) 010-9999", "1 555 010 9999", "0044 20 7946 0958", "jo.doe [at] example [dot] org", "jo(at)mail.example(dot)com",
             "10[.]0[.]0[.]25", "4539.1488.0343.6467"]
    texts = [f"Please contact {x}. Then wait." for x in loose]
    texts += ["It was 2024-01-15 10:30 then.", "Years 1990-1995 and 1996.", "Items 12 14 18 22 35 40.", "Sum 1 250 000 000 in all.", "Pay 12 @ 3.50 each."]
    rows = {r["id"]: r for r in find_personal_data(documents(texts)).collect()}
    found = {i: [texts[i][s["start"]:s["stop"]] for s in rows[i]["added"]] for i in rows}
    assert found == {i: [loose[i]] if i < len(loose) else [] for i in range(len(texts))}


def test_seats_go_to_highest_quotients():
    rng = np.random.default_rng(3)
    for _ in range(60):
        votes, total = rng.integers(0, 50, rng.integers(1, 8)).astype(float), int(rng.integers(0, 40))
        want = np.zeros(len(votes), int)
        for _ in range(total if votes.sum() else 0):
            want[np.argmax(votes / (2 * want + 1))] += 1
        assert seats(votes, total).tolist() == want.tolist()


def test_shares_are_capped():
    assert capped_shares([10, 90, 0], [5, 2, 1], 3).tolist() == [30, 70, 0]
    assert capped_shares([100, 100], [1, 3], 3).tolist() == [50, 150]


def test_mix_meets_targets(documents):
    texts = [prose(i, 20 + i % 90) for i in range(400)] + [None, "", "  "]
    sources = [["b", "a", None, "c"][i % 4 if i % 3 else 0] for i in range(len(texts))]
    docs = documents(texts, sources)
    rows = mix_sources(docs, shard_words=3000).collect()
    assert len(rows) == len(texts) and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs, shard_words=3000).collect()), key=str)
    for source in {*sources}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 64
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own) and sum(r["size"] for r in own) == own[0]["source_size"]


def test_packing_round_trip(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "  \n\n x", "<|endoftext|> don't é字\U0001F600\t1234", "see <|endoftext|> here<|endoftext|>", "<|endoftext|", "a" * 5000, *[prose(i, 10 + 37 * i) for i in range(60)]]
    rows = pack(documents(texts), byte_encoder(path)).collect()
    sequences = {}
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["id"] == i), key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == ids.tobytes() and {r["doc_tokens"] for r in own} == {len(ids)}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 2048


def test_pieces_fill_sequences():
    assert piece_lengths(5000, 2048, 64) == [2048, 2048, 512, 256, 128, 8]
    assert piece_lengths(1, 2048, 64) == [1]


def test_pair_codes_are_reversible():
    pairs = np.random.default_rng(5).integers(0, 1 << 36, 1000, dtype=np.uint64)
    before, word = gather(scatter(pairs))
    assert ((before.astype(np.uint64) << np.uint64(18)) | word.astype(np.uint64)).tolist() == pairs.tolist()
    assert discounts(np.array([0, 100, 40, 20, 10])).tolist() == pytest.approx([0, 5 / 9, 2 - 5 / 6, 3 - 10 / 9])


def test_rows_of_chosen_ids(spark):
    rows = spark.range(5000).selectExpr("id", "'t' as text")
    for bits in (8, 16, 22):
        found = rows_of(rows, spark.range(0, 9000, 7).select("id"), bits)
        assert sorted(r["id"] for r in found.collect()) == [*range(0, 5000, 7)]


def test_quality_tells_held_out_prose_from_noise(spark, documents):
    """Sentences from a small vocabulary against words in random order of letters, both made up."""
    words = prose(1, 60).split()
    rng = np.random.default_rng(7)
    follow = {w: rng.choice(words, 4) for w in words}

    def sentence():
        out = [str(rng.choice(words))]
        for _ in range(80):
            out.append(str(rng.choice(follow[out[-1]])))
        return " ".join(out)

    texts = [sentence() for _ in range(400)] + [prose(1000 + i, 80) for i in range(50)] + [None, "", " "]
    docs = documents(texts)
    trusted = spark.range(300)
    rows = {r["id"]: r for r in classify(docs, trusted).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i]["accepted"] for i in range(300, 400)) >= 97
    assert not any(rows[i]["accepted"] for i in range(400, 453))
    assert rows[451]["perplexity"] is None
    assert all(r["accepted"] == (r["perplexity"] is not None) for r in classify(docs, trusted.where("false")).collect())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 4000)] + 0.4 * rng.normal(size=(4000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (5005, [float("inf")] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in search(rows, rows.where("vec_id % 20 = 0"), leaf_rows=64).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    exact, hits = vectors.astype(float), 0
    for q, got in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len({i for i, _ in got.values()} & set(np.lexsort((np.arange(4000), -scores))[:20].tolist()))
        assert sorted(got) == [*range(1, 21)] and all(abs(scores[i] - s) < 1e-9 for i, s in got.values())
    assert len(found) == 200 and hits >= 0.9 * 20 * 200
    few = rows.where("vec_id < 3 or vec_id >= 5000")
    assert search(few, few).count() == 6 and search(few.where("vec_id > 4999"), few).count() <= 1


def test_licences(spark, documents):
    mit = known_licences(spark).where("licence = 'MIT'").head()["text"]
    changed = "MIT LICENCE\nCopyright (c) 2020 Some Holder\nAll rights reserved.\n" + mit.split("\n", 1)[1].replace('"', "'").upper()
    rows = {r["id"]: r["licence"] for r in find_licences(documents([mit, changed, mit + " more", None, "", "...", "Licensed under CC BY-NC 4.0"])).collect()}
    assert rows == {0: "MIT", 1: "MIT", 2: None, 3: None, 4: None, 5: None, 6: "CC-BY-NC-4.0-notice"}


@pytest.mark.parametrize("operator", [find_personal_data, mix_sources, find_licences, lambda d: classify(d, d.select("id")),
                                      lambda d: pack(d, len)])
def test_empty_table(documents, operator):
    assert operator(documents([])).collect() == []


def test_pipeline_stages(spark, documents, scratch):
    texts = [prose(i % 50, 60) for i in range(80)] + [prose(3, 60) + " end", None, ""]
    docs = documents(texts, [f"s{i % 3}" for i in range(len(texts))])
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, scratch)
        if name != "pack":
            assert after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        sizes.append(docs.count())
    assert sizes[:3] == [81, 51, 50]


@pytest.mark.parametrize("queries,leaf_rows", [(5, 256), (40, 8)])
def test_every_query_gets_all_its_neighbours(spark, queries, leaf_rows):
    """Few queries over many tight clusters leave most leaves without one; tiny leaves hold fewer rows than asked for."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))[rng.integers(0, 400, 10_000)] + rng.normal(size=(10_000, 16)) * 0.01
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = search(rows, rows.where(f"vec_id < {queries}"), leaf_rows=leaf_rows).groupBy("query_id").count().collect()
    assert len(found) == queries and {r["count"] for r in found} == {20}


def test_visitors_pass_a_shelf_batch_by_batch():
    """Only one shelf is held, whatever the number of its visitors; equal scores go to the smaller id."""
    assert shelve({0: 3, 1: 4, 2: 25, 3: 2}, 10) == {0: range(0, 1), 1: range(0, 1), 2: range(1, 4), 3: range(4, 5)}
    read = []

    def batches():
        for shelf, asks, first in [(0, False, 0), (0, False, 50), (0, True, 10), (0, True, 200), (1, False, 300), (1, True, 10)]:
            read.append(shelf)
            v = pa.array([[1.0, float(i % 5)] for i in range(first, first + 50)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([shelf] * 50, pa.int32()), pa.array([asks] * 50), pa.array(range(first, first + 50)), v],
                                             names=["shelf", "asks", "id", "v"])

    found = _compare(batches(), 3)
    first = next(found).to_pylist()
    assert read == [0, 0, 0] and [r["query"] for r in first] == [*range(10, 60)]
    assert first[4] == {"query": 14, "found": [{"down": -17.0, "id": i} for i in (4, 9, 19)]}
    rest = [r for b in found for r in b.to_pylist()]
    assert len(rest) == 100 and {r["query"] for r in rest[:50]} == {*range(200, 250)}
    assert rest[-1]["query"] == 59 and [x["id"] for x in rest[-1]["found"]] == [304, 309, 314]
