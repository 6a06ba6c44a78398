"""Loading JSON documents into typed collections.

A submission is ``seq, index_name, doc_id, body``.  The collection mapping
declares ``name`` an exact string; ``age`` (long), ``isMan`` (boolean) and
``birthday`` (date) have the types their documents imply; other fields are
not checked.  Bodies are parsed once into Spark's ``VARIANT`` type, so field
types are inspected without a schema and without Python.

Validation order, the first failure being the reason: ``malformed`` (null,
empty, not exactly one JSON object), ``bad_name``, ``bad_age`` (not an
integer, an integral number or a string of optional sign and digits),
``bad_is_man`` (not true/false), ``bad_birthday`` (not a real ``yyyy-MM-dd``
date).  Missing and null fields pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import positions, running_total

DOC_COLUMNS = ["seq", "index_name", "doc_id", "name", "age", "is_man", "birthday"]
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# a date optionally followed by an ISO time, as dynamic date detection accepts
DATE_TIME_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                   r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


def _valid_date(s: Column) -> Column:
    return s.rlike(DATE_SHAPE) & F.try_to_date(s, "yyyy-MM-dd").isNotNull()


def one_json_value(body: Column) -> Column:
    """Whether the text is one JSON value and nothing else (null is not).

    Spark's parsers stop after the first value.  Inside an array only text
    that closes the array could still hide behind the value, inside an object
    only text that closes the object; no text does both.
    """
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    held = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(listed & held, F.lit(False))


def parse_submissions(subs: DataFrame) -> DataFrame:
    """Add typed fields and ``reason`` (null when accepted) to every submission."""
    body = F.col("body")
    v = F.try_parse_json(body)
    d = subs.withColumn("_v", v).withColumn(
        "_ok_json", one_json_value(body) & F.coalesce(_kind(F.col("_v")).startswith("OBJECT"),
                                                              F.lit(False)))
    vv = F.col("_v")
    name_k, age_k, man_k, bday_k = (_kind(_field(vv, f)) for f in ("name", "age", "isMan", "birthday"))
    age_str = F.try_variant_get(vv, "$.age", "string")
    numeric = age_k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | age_k.startswith("DECIMAL")
    real = F.try_variant_get(vv, "$.age", "double")
    age_from_num = (F.when(age_k.isin("DOUBLE", "FLOAT") & (real == F.floor(real)), real.try_cast("bigint"))
                    .when(numeric & age_str.rlike(r"^-?[0-9]+(\.0*)?\z"), F.split_part(age_str, F.lit("."), F.lit(1)).try_cast("bigint")))
    age_from_str = F.when((age_k == "STRING") & age_str.rlike(r"^[+-]?[0-9]+\z"), age_str.try_cast("bigint"))
    age = F.coalesce(age_from_num, age_from_str)
    bday = F.try_variant_get(vv, "$.birthday", "string")
    reason = (F.when(~F.col("_ok_json"), "malformed")
              .when(_present(name_k) & (name_k != "STRING"), "bad_name")
              .when(_present(age_k) & age.isNull(), "bad_age")
              .when(_present(man_k) & (man_k != "BOOLEAN"), "bad_is_man")
              .when(_present(bday_k) & ~((bday_k == "STRING") & _valid_date(bday)), "bad_birthday"))
    return (d.withColumn("reason", reason)
            .withColumn("name", F.try_variant_get(vv, "$.name", "string"))
            .withColumn("age", age)
            .withColumn("is_man", F.try_variant_get(vv, "$.isMan", "boolean"))
            .withColumn("birthday", F.when(bday_k == "STRING", F.try_to_date(bday, "yyyy-MM-dd")))
            .drop("_v", "_ok_json"))


def generated_id(load: Column | int, seq: Column) -> Column:
    """Id for a document submitted without one: unique per load and submission."""
    load = F.lit(load) if isinstance(load, int) else load
    return F.concat(F.lit("auto-"), load.cast("string"), F.lit("-"), seq.cast("string"))


def stored_documents(loaded: DataFrame) -> DataFrame:
    """Resolve loads into stored documents.

    ``loaded`` holds accepted submissions with ``load`` (a load number).
    Documents with a caller id keep only their latest (load, seq) version;
    id-less documents each stay, under a generated id.  The replacement is an
    aggregation with a map-side step, so a document retried very often is
    still combined within each task first.
    """
    with_id = loaded.where(F.col("doc_id").isNotNull())
    latest = (with_id.groupBy("index_name", "doc_id")
              .agg(F.max_by(F.struct(*[c for c in DOC_COLUMNS if c not in ("index_name", "doc_id")]),
                            F.struct("load", "seq")).alias("d"))
              .select("index_name", "doc_id", "d.*"))
    anon = (loaded.where(F.col("doc_id").isNull())
            .withColumn("doc_id", generated_id(F.col("load"), F.col("seq"))))
    return latest.select(*DOC_COLUMNS).unionByName(anon.select(*DOC_COLUMNS))


def bulk_report(parsed: DataFrame, stored_before: DataFrame, size: int) -> DataFrame:
    """What bulk requests of ``size`` submissions each do to their collection.

    ``parsed`` holds the submissions with ``reason``; ``stored_before`` the
    collections' documents before the first request.  A document whose
    caller id is stored already, or came earlier in these requests, is
    replaced; any other is created.
    """
    ids = ["index_name", "doc_id"]
    accepted = parsed.where("reason IS NULL AND doc_id IS NOT NULL")
    firsts = (accepted.groupBy(*ids).agg(F.min("seq").alias("seq"))
              .join(stored_before.select(*ids), ids, "left_anti").select("index_name", "seq", F.lit(True).alias("is_first")))
    created = F.col("reason").isNull() & (F.col("doc_id").isNull() | F.col("is_first").isNotNull())
    numbered = positions(parsed.select("index_name", "seq", "doc_id", "reason"), "index_name", "seq")
    requests = (numbered.join(firsts, ["index_name", "seq"], "left")
                .groupBy("index_name", F.floor(F.col("pos") / size).alias("request_no"))
                .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("reason").isNotNull()).alias("n_failed"),
                     F.count_if(created).alias("n_created")))
    before = stored_before.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_before"))
    return (running_total(requests, "index_name", "request_no", "n_created", "n_new").join(before, "index_name", "left")
            .select("index_name", "request_no", "n_docs", "n_failed", "n_created",
                    (F.col("n_docs") - F.col("n_failed") - F.col("n_created")).alias("n_replaced"),
                    (F.col("n_failed") == 0).alias("ok"),
                    (F.col("n_new") + F.coalesce("n_before", F.lit(0))).alias("n_stored")))


def is_array(value: str) -> Column:
    return F.schema_of_variant(value).startswith("ARRAY")


def first_elements(fields: DataFrame) -> DataFrame:
    """``seq, index_name, field, val, text`` with the first non-null element in place of each array."""
    items, texts = F.try_variant_get("val", "$", "array<variant>"), F.from_json("text", "array<string>")
    at = F.array_position(F.transform(items, lambda x: F.schema_of_variant(x) != "VOID"), F.lit(True)).cast("int")
    first = lambda values, own: F.when(is_array("val"), F.get(values, at - 1)).otherwise(F.col(own)).alias(own)
    return fields.select("seq", "index_name", "field", first(items, "val"), first(texts, "text"))


def infer_mapping(subs: DataFrame, declared: dict[str, str] | None = None) -> DataFrame:
    """``index_name, field, type, first_seq``: declared types win, others come from data.

    A field takes the type of its first non-null value in ``seq`` order: an
    integer is ``long``, another number ``double``, ``boolean``, a string
    holding a date (optionally with an ISO time) ``date``, other strings
    ``string``, ``object``, and an array the type of its first non-null
    element.  Only bodies that are one well-formed JSON object count.
    """
    declared = {"name": "string"} if declared is None else declared
    body = F.col("body")
    parsed = subs.where(one_json_value(body)).select("seq", "index_name", F.try_parse_json(body).alias("v"),
                                   F.from_json(body, "map<string,string>").alias("raw"))
    parsed = parsed.where(F.schema_of_variant("v").startswith("OBJECT"))
    fields = parsed.select("seq", "index_name", "raw",
                           F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "val"))
    typed = fields.select("seq", "index_name", "field", F.col("val"), F.col("raw")[F.col("field")].alias("text"))
    typed = first_elements(typed)
    while not typed.where(is_array("val")).isEmpty():  # arrays within arrays, checkpointed as each level refers to the last several times
        typed = first_elements(typed.checkpoint())

    def classify(k: Column, s: Column, raw: Column) -> Column:
        is_num = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
        integer = raw.rlike(r"^-?[0-9]+\z")
        date = (s.rlike(DATE_TIME_SHAPE) & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull())
        return (F.when(k.isNull() | (k == "VOID"), None)
                .when(is_num & integer, "long").when(is_num, "double")
                .when(k == "BOOLEAN", "boolean")
                .when((k == "STRING") & date, "date").when(k == "STRING", "string")
                .when(k.startswith("OBJECT"), "object"))

    t = classify(F.schema_of_variant("val"), F.try_variant_get("val", "$", "string"), F.col("text"))
    valued = typed.withColumn("type", t)
    decl = F.create_map(*[x for k, v in declared.items() for x in (F.lit(k), F.lit(v))])
    inferred = (valued.where(F.col("type").isNotNull() & ~F.col("field").isin(*declared))
                .groupBy("index_name", "field")
                .agg(F.min_by("type", "seq").alias("type"), F.min("seq").alias("first_seq")))
    declared_rows = (valued.where(F.col("field").isin(*declared)).select("index_name", "field").distinct()
                     .select("index_name", "field", decl[F.col("field")].alias("type"),
                             F.lit(None).cast("long").alias("first_seq")))
    return inferred.unionByName(declared_rows)
