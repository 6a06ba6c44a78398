import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string, size long"


def prose(seed: int, words: int) -> str:
    """Made-up text of words that hardly repeat by chance."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture()
def documents(spark):
    """Build documents from texts; ids count from 0.  The last columns have names that the operators use inside."""
    def build(texts, sources=None, ids=None):
        rows = [(ids[i] if ids else i, t, "en", sources[i] if sources else "web", len(t or ""), -5, "x", -7)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)
    return build
