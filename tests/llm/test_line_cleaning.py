import random
import re

from tessera.llm.line_cleaning import clean_lines
from tests.llm.conftest import prose

WORD = r"[^\x20\x09-\x0D]+"


def measured(text, run=8):
    """Brute force: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + run]) for i in range(len(words) - run + 1)]
    seen = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(run)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_measures_equal_brute_force(documents):
    draw = random.Random(4)
    texts = [None, "", " \n\t\r\n ", "a", "a b c d e f g h", "é字\U0001F600 x\x0bx\x0cx\n\nx\nx\r\nx", "a " * 500, prose(1, 60) + "\n" + prose(1, 60)]
    texts += ["".join(draw.choice("ab \n#|") for _ in range(draw.randint(1, 400))) for _ in range(150)]
    texts += [" ".join(prose(draw.randint(0, 3), draw.randint(5, 20)) for _ in range(6)) for _ in range(40)]
    rows = clean_lines(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measured(texts[r["id"]])
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, r["id"]
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r["kept"] and r["base_failed"])


def test_failing_lines_go_before_documents_are_judged(documents):
    """Menus and notices here are made up for the test."""
    good = [prose(i, 40).capitalize() + "." for i in range(3)]
    menu, notice = "Home | News | Sports | About us | Contact", "We use cookies. Accept all cookies to continue."
    shout, symbols = "BUY!! NOW!! IT!! IS!! CHEAP!!", "the$$$ of%%% and### to&&&"
    texts = ["\n".join(good), "\n".join([menu, good[0], notice, good[1], shout, good[2], symbols]),
             "\n".join([menu] * 2 + [" | ".join(prose(7, 60).split()), good[0]]), "One > two and | three words " + good[0]]
    rows = {r["id"]: r for r in clean_lines(documents(texts)).collect()}
    assert rows[0]["cleaned"] == texts[0] and rows[1]["cleaned"] == texts[0] and rows[3]["cleaned"] == texts[3]
    assert [rows[i]["kept"] for i in range(4)] == [True, True, False, True]


def test_long_texts_repeated_rows_and_empty_tables(documents):
    long = prose(3, 400_000)
    rows = clean_lines(documents([long, long, "x" * 3_000_000], ids=[5, 5, 6])).drop("cleaned").collect()
    assert sorted(r["n_words"] for r in rows) == [1, 400_000, 400_000]
    assert {r["n_repeat_words"] for r in rows} == {0}
    assert clean_lines(documents([])).count() == 0
