import random
import re
from collections import Counter

import pytest

from tessera.llm.phrase_counts import collocations


def brute_force(rows, least, top):
    """Collocations of ``(text, lang)`` rows by counting every phrase in dictionaries."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        inside = [b for (other, q), b in counts.items() if other == lang and len(q) > len(p) and b >= least
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        score, _, l, r = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                             for k in range(1, len(p)))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, own in found.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(own)[:top]))


@pytest.mark.parametrize("parts", [1, 9])
def test_collocations_equal_brute_force(documents, parts):
    draw = random.Random(8)
    words = ["the", "The", "of", "é", "\U0001F600", "z", "a|b", "x-y", *[f"w{i}" for i in range(12)]]
    texts = [None, "", " \t", ".", "the the the the the the the", "the of z\r\nthe of z\x0bthe of z"] + [
        "".join(draw.choices(words, [9, 3, 6] + [1] * 17)[0] + draw.choice([" "] * 7 + ["  ", "\t", ". ", ",", "\n"])
                for _ in range(draw.randint(1, 60))) for _ in range(150)]
    docs = documents(texts).selectExpr("*", "case when doc_id % 5 = 0 then null when doc_id % 5 = 1 then '' else lang end as tongue")
    rows = [(t, {0: None, 1: ""}.get(i % 5, "en")) for i, t in enumerate(texts)]
    got = sorted(map(tuple, collocations(docs, least=4, top=60, parts=parts, lang_col="tongue").collect()))
    assert got == brute_force(rows, 4, 60) and len(got) > 100


def test_repeated_rows_long_texts_and_empty_tables(documents):
    text = "new york city. " * 40_000
    rows = collocations(documents([text, text], ids=[1, 1])).collect()
    assert [(r["phrase"], r["a"], r["n"], r["score"]) for r in rows] == [("new york city", 80_000, 240_000, 1_000_000)]
    assert collocations(documents([])).count() == 0
    assert collocations(documents([None, ""])).count() == 0
