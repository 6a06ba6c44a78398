import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.perplexity import VOCABULARY, count_pairs, discounts, perplexities
from tests.llm.conftest import prose


def plain_model(trusted):
    """Interpolated modified Kneser-Ney over word pairs, from dictionaries; returns the probability of a word after another."""
    pairs = Counter()
    for text in trusted:
        words = [None, *text.split()]
        pairs.update(zip(words, words[1:]))
    after, before = defaultdict(list), Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        after[v].append(n)
    cut, low = (discounts(np.array([sum(n == i for n in counts.values()) for i in range(5)])) for counts in (pairs, before))
    left = sum(low[min(n, 3)] for n in before.values())

    def probability(v, w):
        word = (before[w] - low[min(before[w], 3)] + left / VOCABULARY) / len(pairs)
        if v not in after:
            return word
        total, n = sum(after[v]), pairs[v, w]
        return (n - cut[min(n, 3)]) / total + sum(cut[min(n, 3)] for n in after[v]) / total * word
    return probability


def test_perplexity_equals_plain_model(documents):
    trusted = [" ".join(prose(i % 5, 30).split()[i % 7:]) + " the of the end" for i in range(40)]
    texts = trusted[:5] + ["the of the of the", "end the never seen", "the", prose(2, 30)]
    probability = plain_model(trusted)
    counts = count_pairs(documents(trusted), 16)
    found = {r["id"]: r["perplexity"] for r in perplexities(documents(texts).selectExpr("doc_id as id", "text"), counts, 16).collect()}
    for i, text in enumerate(texts):
        words = [None, *text.split()]
        logs = [math.log(probability(v, w)) for v, w in zip(words, words[1:])]
        assert found[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-3), i
