"""Personal data: candidate spans scored by boosted trees, all in Spark SQL expressions.

High-recall generators propose spans that may overlap.  Spans that meet the strict
format of their kind are always found.  Rewritten into looser forms they also teach
gradient-boosted trees, from format and context, what personal data looks like beside
dates, amounts and other numbers; a threshold calibrated on held-out examples then
selects further spans that the strict formats miss.  The trees are turned into one SQL
expression, so a document is read, scored and reported in a single projection without
any shuffle.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict format of each kind.  Possessive runs keep the search linear on long runs of letters or digits.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser proposals of each kind: spelled-out addresses, spaced or bracketed dots, long digit groups.
#: A dot with a space on one side only ends a sentence and no address goes on after it.
LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[\w.%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[\w-]++(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?)[\w-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\x20?(?:\.|\[\.\]|\(\.\))\x20?[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20./_-]{1,3}+[0-9]{2,7}+){2,4}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00|\()?[0-9][\x20()./0-9-]{6,24}[0-9](?![0-9A-Za-z])",
}

#: Words before a span that name its kind.
CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|payment|ip|host|address)\b[^\n]{0,12}$"

SPAN = "struct<start:bigint,stop:bigint,text:string,before:string,after:string>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with start, stop (code points) and the text around them."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("m"), F.slice(gaps, 1, F.size(found)).alias("gap"),
                         F.slice(gaps, 2, F.size(found)).alias("next"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        stop = begin + F.length(x["m"])
        span = F.struct(begin.alias("start"), stop.alias("stop"), x["m"].alias("text"),
                        F.right(x["gap"], F.lit(24)).alias("before"), F.left(x["next"], F.lit(4)).alias("after"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled and summed by digit, add up to a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def valid(kind: str, text: Column) -> Column:
    """Whether a match of the strict pattern also meets its kind's rule on parts, digit count or check digit."""
    n = F.length(digits(text))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(text, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                       & (F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)),
        "card": F.when(n.between(14, 19), luhn(digits(text))).otherwise(False),
        "phone": n.between(10, 15),
    }[kind]


#: What a text must contain to hold any span of a kind, strict or loose.
SIGN = {"email": r"(?i)@|[(\[]at[)\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}


def signed(kind: str) -> Column:
    """The text, or null where it can't hold the kind, which spares the search; see ``with_signs``."""
    return F.when(F.col("has_digit" if SIGN[kind] == "[0-9]" else "has_at"), F.col("text"))


def with_signs(texts: DataFrame) -> DataFrame:
    return texts.select("id", "text", F.col("text").rlike(SIGN["email"]).alias("has_at"),
                        F.col("text").rlike(SIGN["ip"]).alias("has_digit"))


def strict_spans(text: Column, kind: str) -> Column:
    return F.filter(matches(text, STRICT[kind]), lambda m: valid(kind, m["text"]))


#: Dates, which look like phone and card numbers otherwise.
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])"


def fits(kind: str, text: Column) -> Column:
    """Whether a loose span meets its kind's rule once it is brought to the strict form."""
    n = F.length(digits(text))
    if kind == "email":
        plain = F.regexp_replace(F.regexp_replace(text, r"(?i)\x20?[(\[]at[)\]]\x20?", "@"), r"(?i)\x20?[(\[]dot[)\]]\x20?", ".")
        return F.regexp_replace(plain, r"\x20", "").rlike(r"@.*\.[A-Za-z]{2,}$")
    if kind == "ip":
        return valid(kind, F.regexp_replace(text, r"[^0-9.]", ""))
    return valid(kind, text) if kind == "card" else n.between(9, 15)


def features(kind: str, s: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers."""
    text, n = s["text"], F.length(digits(s["text"]))
    flag = lambda c: c.cast("double")
    group = lambda pattern: F.length(F.regexp_extract(text, pattern, 1)).cast("double")
    return [F.lit(float(KINDS.index(kind))), F.length(text).cast("double"), n.cast("double"),
            F.regexp_count(text, F.lit(r"[^0-9A-Za-z]+")).cast("double"),
            F.regexp_count(text, F.lit(r"\.")).cast("double"), flag(fits(kind, text)), flag(text.rlike(DATE)),
            flag(text.contains("@")), flag(text.rlike(r"\s{2}|[/_\[\]]")), flag(s["before"].rlike(CONTEXT)),
            flag(s["before"].rlike(r"[0-9A-Za-z=#\"']$")), flag(s["after"].rlike(r"^[0-9A-Za-z=#\"']")),
            group(r"^[^0-9]*([0-9]+)"), group(r"([0-9]+)[^0-9]*$"), flag(text.rlike(r"^(?:\(|00)")),
            flag(text.rlike(r"[^\s][.]\s|\s[.][^\s]"))]


N_FEATURES = 16


def loosened(kind: str, text: Column) -> list[Column]:
    """Looser ways to write a strict span."""
    if kind == "email":
        return [F.regexp_replace(F.regexp_replace(text, r"\.(?=[^@]*$)", dot), "@", at) for at, dot in (
            (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", "."), ("[at]", "[dot]"), ("@", " [dot] "), (" @ ", "."), (" @ ", " . "))]
    if kind == "ip":
        return [F.regexp_replace(text, r"\.", dot) for dot in ("[.]", "(.)", " . ", " [.] ")]
    if kind == "card":
        return [F.regexp_replace(digits(text), "([0-9]{4})(?=[0-9]{2})", f"$1{gap}") for gap in (".", "/", "_", "  ", " - ")]
    return [F.regexp_replace(text, *change) for change in (
        (r"^\+", ""), (r"^\+", "00"), (r"^\+[0-9]{1,3}[\x20.-]+", ""), (r"^\+[0-9]{1,3}[\x20.-]+", "0"))]


def invented(spark: SparkSession, n: int = 600) -> DataFrame:
    """``kind, text, before, after, personal``: strict spans, and numbers and phrases that only look like loose ones.

    All are made up from random digits and letters.  They teach the trees where documents hold few examples.
    """
    draw = random.Random(7)
    d = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randint(2, 9)))
    part = lambda: str(draw.randint(0, 255))
    date = lambda: draw.choice([f"{draw.randint(1900, 2099)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}",
                                f"{draw.randint(1, 28)}.{draw.randint(1, 12)}.{draw.randint(1900, 2099)}"])

    def card() -> str:
        body = draw.choice("3456") + d(14)
        twice = [int(c) * (1 + (i + 1) % 2) for i, c in enumerate(reversed(body))]
        return body + str(-sum(x - 9 * (x > 9) for x in twice) % 10)

    def phone() -> str:
        country, gap = draw.choice(["1", "44", "49", "358"]), draw.choice(" -.")
        return f"+{country} " + draw.choice([f"({d(3)}) {d(3)}-{d(4)}", gap.join((d(3), d(3), d(4))), f"{d(2)} {d(4)} {d(4)}", f"{d(3)} {d(7)}"])

    personal = {"email": lambda: f"{word()}{draw.choice(['', '.' + word(), d(2)])}@{word()}.{draw.choice(['', word() + '.'])}{draw.choice(['com', 'org', 'net', 'de'])}",
                "ip": lambda: ".".join(part() for _ in range(4)), "card": card, "phone": phone}
    other = {"email": [lambda: f"{word()} @ {d(1)}.{d(2)}", lambda: f"{d(2)} @ {d(2)}.{d(2)}", lambda: f"{word()} (at) {d(2)}.{d(1)}"],
             "ip": [lambda: ". ".join(str(draw.randint(1, 40)) for _ in range(4)), lambda: " . ".join(str(draw.randint(200, 999)) for _ in range(4)),
                    lambda: " .".join(d(2) for _ in range(4))],
             "card": [lambda: f"{date()[:4]} {d(2)} {d(2)} {d(4)}", lambda: f"{d(4)}.{d(2)} {d(4)}.{d(2)}", lambda: "/".join(d(4) for _ in range(4)),
                      lambda: f"{d(4)} {d(5)} {d(3)} {d(4)}", lambda: " ".join(str(draw.randint(1900, 2099)) for _ in range(4))],
             "phone": [date, lambda: f"{date()} {d(2)}", lambda: f"{date()} - {date()}", lambda: f"978-{d(1)}-{d(3)}-{d(5)}-{d(1)}",
                       lambda: " ".join(d(2) for _ in range(draw.randint(4, 7))), lambda: f"{draw.randint(1, 99)} {d(3)} {d(3)} {d(3)}",
                       lambda: f"{draw.randint(1900, 2099)}-{draw.randint(1900, 2099)}", lambda: d(draw.randint(8, 15)),
                       lambda: f"{d(1)}.{d(draw.randint(7, 12))}", lambda: f"{d(4)} {d(4)} {d(4)}", lambda: f"{d(2)}.{d(2)} {d(2)}.{d(2)} {d(2)}.{d(2)}"]}
    named, plain = ["call ", "contact: ", "mail ", "phone ", "card ", "host "], ["", "on ", "from ", "is ", "see ", "and ", "to ", "order ", "write to "]
    rows = []
    for kind in KINDS:
        for i in range(n):
            rows.append((kind, personal[kind](), draw.choice(named + plain), draw.choice(["", ".", " or", ", "]), True))
            rows.append((kind, other[kind][i % len(other[kind])](), draw.choice(plain * 4 + named), draw.choice(["", ".", " or", ", "]), False))
    return spark.createDataFrame(rows, "kind string, text string, before string, after string, personal boolean").coalesce(1)


def examples(kind: str, s: Column) -> Column:
    """The features of a strict span's looser forms, as far as these are proposed."""
    forms = F.filter(F.array_distinct(F.array(*loosened(kind, s["text"]))), lambda t: t.rlike(f"^(?:{LOOSE[kind]})$") & ~t.startswith("+"))
    return F.transform(forms, lambda t: F.struct(F.lit(True).alias("personal"), F.array(*features(
        kind, {"text": t, "before": s["before"], "after": s["after"]})).alias("x")))


def proposals(strict: dict[str, Column]) -> Column:
    """All loose spans that overlap no strict span of any kind, with kind, features and whether they fit their kind."""
    every = F.concat(*strict.values())

    def proposed(kind: str) -> Column:
        free = F.filter(matches(signed(kind), LOOSE[kind]), lambda s: ~F.exists(
            every, lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"])))
        return F.transform(free, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
            F.array(*features(kind, s)).alias("x"), fits(kind, s["text"]).alias("fits")))

    return F.concat(*[proposed(k) for k in KINDS])


def numbered(kind: str) -> Column:
    """The spans in the column of a kind, in a form that sorts by start, then kind."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("n"),
                                                s["stop"].alias("stop")))


def tree_score(model: GBTClassificationModel, x: Column) -> Column:
    """The boosted trees' margin as one expression over the feature array."""

    def node(n) -> Column:
        if n.subtreeDepth() == 0:
            return F.lit(float(n.prediction()))
        split = n.split()
        return F.when(x[split.featureIndex()] <= float(split.threshold()), node(n.leftChild())).otherwise(node(n.rightChild()))

    return reduce(lambda a, b: a + b, [node(t._call_java("rootNode")) * float(w)
                                       for t, w in zip(model.trees, model.treeWeights)])


def fit(known: DataFrame, precision: float = 0.99, trees: int = 10, depth: int = 5) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees over known examples, and the lowest margin that reaches ``precision`` on a held-out fifth.

    ``known`` has the examples' features ``x`` and whether they are ``personal``.
    Returns None when no margin is precise enough.
    """
    rows = (known.select(F.col("personal").cast("double").alias("label"), "x", F.rand(7).alias("r"))
            .select("label", "r", *[F.col("x")[i].alias(f"x{i}") for i in range(N_FEATURES)]))
    rows = VectorAssembler(inputCols=[f"x{i}" for i in range(N_FEATURES)], outputCol="features").transform(rows).select(
        "label", "r", "features").checkpoint()
    train, held = rows.where("r < 0.8"), rows.where("r >= 0.8")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, maxBins=32).fit(train)
    scored = held.select("label", tree_score(model, vector_to_array("features")).alias("s"))
    levels = sorted(scored.groupBy("s").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect(),
                    key=lambda r: -r["s"])
    good = n = 0
    best = None
    for r in levels:
        good, n = good + r["good"], n + r["n"]
        if good >= precision * n:
            best = r["s"]
    return None if best is None else (model, best)


def _found(texts: DataFrame) -> DataFrame:
    """``id``, the strict spans of each kind, and all proposals as ``p``."""
    found = with_signs(texts).select("*", *[strict_spans(signed(k), k).alias(k) for k in KINDS])
    return found.select("id", *KINDS, proposals({k: F.col(k) for k in KINDS}).alias("p"))


def known_examples(texts: DataFrame) -> DataFrame:
    """``personal, x``: looser forms of all strict spans, and proposals that can't be of their kind, in the texts and invented."""
    found = _found(texts)
    none = F.filter("p", lambda c: ~c["fits"])
    loose = lambda kind: F.flatten(F.transform(kind, lambda s: examples(kind, s)))
    own = found.select(F.explode(F.concat(*[loose(k) for k in KINDS],
                                          F.transform(none, lambda c: F.struct(F.lit(False).alias("personal"), c["x"].alias("x"))))).alias("e"))
    more = invented(texts.sparkSession)
    s = {c: F.col(c) for c in ("text", "before", "after")}
    made = [more.where((F.col("kind") == k) & F.col("personal")).select(F.explode(examples(k, s)).alias("e")) for k in KINDS]
    made += [more.where((F.col("kind") == k) & ~F.col("personal") & F.col("text").rlike(f"^(?:{LOOSE[k]})$"))
             .select(F.struct(F.lit(False).alias("personal"), F.array(*features(k, s)).alias("x")).alias("e")) for k in KINDS]
    return reduce(DataFrame.unionByName, made, own).select("e.*")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.99) -> DataFrame:
    """``id, base, added`` of every document: arrays of ``kind, start, stop``, ends exclusive, in code points.

    ``base`` has the spans of the strict formats, ``added`` those that the trees
    select besides; an added span overlaps no base span and no better added one.
    Both are in order of start, then kind as in ``KINDS``.  Null and empty texts
    have none.  The trees learn, and their threshold is calibrated, from the spans of
    all documents and some invented ones.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = fit(known_examples(texts), precision)
    found = _found(texts)
    base = F.array_sort(F.concat(*[numbered(k) for k in KINDS]))
    names = F.array(*[F.lit(k) for k in KINDS])
    named = lambda spans: F.transform(spans, lambda s: F.struct(names[s["n"]].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    if model is None:
        added = F.slice(base, 1, 0)
        return found.select("id", named(base).alias("base"), named(added).alias("added"))
    trees, least = model
    scored = found.select("id", base.alias("base"), F.filter(F.transform(
        "p", lambda c: F.struct(
            c["start"].alias("start"), F.array_position(names, c["kind"]).cast("int").alias("n"), c["stop"].alias("stop"),
            tree_score(trees, c["x"]).alias("s"))), lambda c: c["s"] >= least).alias("a"))
    better = lambda d, c: (d["s"] > c["s"]) | ((d["s"] == c["s"]) & (F.struct(d["start"], -d["stop"], d["n"]) < F.struct(c["start"], -c["stop"], c["n"])))
    free = F.filter("a", lambda c: ~F.exists("a", lambda d: (d["start"] < c["stop"]) & (c["start"] < d["stop"]) & better(d, c)))
    added = F.array_sort(F.transform(free, lambda c: F.struct(c["start"].alias("start"), (c["n"] - 1).cast("int").alias("n"), c["stop"].alias("stop"))))
    return scored.select("id", named(F.col("base")).alias("base"), named(added).alias("added"))
