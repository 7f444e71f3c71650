"""Find personal data, and the words that give it away.

Patterns find addresses and numbers themselves.  Words can disclose them
too: a term that is hardly ever written except next to one particular
address tells a reader which address was there, even once it is masked.
Counting how often terms occur near a value and in the whole corpus gives
the share of the value's information that a term reveals; terms above one
threshold are generalised to the kind of value, above another removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import let, rows_with_ids, stored, text_key

# Each pattern starts where a run of its characters starts or where the last
# match ended, and never gives back what it took, so matching is linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of these has none of the pattern beside it.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

TERM = r"[\p{L}][\p{L}\p{N}]{2,}"
# Code points on either side of a value in which words count as near it.
NEAR = 80
_BLOCK = 128
_SPAN = "array<struct<kind:string,start:int,end:int,value:string,near:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"),
        "card": count.between(16, 19) & F.when(count.between(16, 19), F.call_function("luhn_check", digits)),
        "phone": count.between(8, 15),
        "term": F.lit(True),
    }[kind]


def _spans(text: Column, kind: str, pattern: Column) -> Column:
    """Every match of ``pattern`` with its place in code points and what is around it."""

    def placed(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]

        def step(acc: Column, i: Column) -> Column:
            value, before, after = F.get(found, i), F.get(gaps, i), F.get(gaps, i + 1)
            start = acc["at"] + F.char_length(before)
            end = start + F.char_length(value)
            near = F.concat(F.right(before, F.lit(NEAR)), F.lit(" "), F.left(after, F.lit(NEAR)))
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                value.alias("value"), near.alias("near"),
            )
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        # Appending copies an array, so long lists of matches grow in blocks.
        def block(acc: Column, first: Column) -> Column:
            numbers = F.sequence(first, F.least(first + _BLOCK - 1, F.size(found) - 1))
            start = F.struct(acc["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
            return let(
                F.aggregate(numbers, start, step),
                lambda b: F.struct(b["at"].alias("at"), F.concat(acc["blocks"], F.array(b["spans"])).alias("blocks")),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(_BLOCK))
        return F.flatten(F.aggregate(firsts, start, block)["blocks"])

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = let(
        found,
        lambda f: F.when(F.size(f) == 0, F.array().cast(_SPAN)).otherwise(
            let(F.struct(f.alias("found"), F.split(text, pattern).alias("gaps")), placed)
        ),
    )
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def find_values(docs: DataFrame) -> DataFrame:
    """``doc_id, values, text_key``: the personal values in each whole text, by kind and place.

    Matches of one kind do not overlap, the leftmost wins; a match that
    fails its test (parts of an address up to 255, 16 to 19 digits with a
    right check digit, 8 to 15 digits) is dropped.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [
        F.when(text.rlike(_HINTS[kind]), _spans(text, kind, F.lit(pattern))).otherwise(F.array().cast(_SPAN))
        for kind, pattern in PATTERNS.items()
    ]
    return docs.select("doc_id", F.concat(*kinds).alias("values"), text_key().alias("text_key"))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def disclosing_terms(
    docs: DataFrame, found: DataFrame, generalise: float = 0.9, remove: float = 0.95, min_contexts: int = 3
) -> DataFrame | None:
    """Terms that reveal a personal value: ``term, kind, disclosure, removed``.

    ``disclosure`` is PMI(value, term) / I(value): 0 if a term says nothing
    about the value, 1 if it occurs only near it.  A value and a term must
    meet in ``min_contexts`` different surroundings, since copies of one
    text are no evidence.  All values of a kind together count as one more
    value, so that a term found beside many rare ones is seen as well.  All
    documents count towards a term's frequency.  None if no value and term
    meet that often.
    """
    mentions = found.select(F.explode("values").alias("v")).select(
        F.col("v.kind").alias("kind"),
        F.explode(F.array(F.lower("v.value"), F.lit(""))).alias("value"),
        F.col("v.near").alias("near"),
    )
    contexts = mentions.groupBy("kind", "value", "near").agg(F.count(F.lit(1)).alias("times"))
    values = contexts.groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("contexts"), F.sum("times").alias("mentions")
    ).filter(F.col("contexts") >= min_contexts)
    pairs = stored(
        # Summed up by term first: all values of a kind are one, which has most of the surroundings.
        contexts.select("kind", "value", "times", F.explode(F.array_distinct(_terms(F.col("near")))).alias("term"))
        .groupBy("kind", "value", "term")
        .agg(F.count(F.lit(1)).alias("contexts"), F.sum("times").alias("together"))
        .filter(F.col("contexts") >= min_contexts)
        .join(values.drop("contexts"), ["kind", "value"]),
        "disclosing-pairs",
    )
    if pairs.isEmpty():
        return None
    counts = stored(
        docs.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("times")),
        "term-counts",
    )
    total = counts.agg(F.sum("times")).first()[0]
    given_term = F.least(F.col("together") / F.col("times"), F.lit(1.0))
    information = -F.log(F.col("mentions") / F.lit(float(total)))
    return (
        pairs.join(counts, "term")
        .withColumn("disclosure", 1 + F.log(given_term) / information)
        .filter(F.col("disclosure") >= generalise)
        .groupBy("term")
        .agg(F.max_by("kind", F.struct("disclosure", "kind")).alias("kind"), F.max("disclosure").alias("disclosure"))
        .withColumn("removed", F.col("disclosure") >= remove)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal values and disclosing terms of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  ``values`` are the spans of
    ``find_values``; ``terms`` are those of disclosing terms outside any
    value, in order of place, with ``near`` telling what to write instead:
    the kind of value, or nothing for a term to remove.  Every row has one
    in the result, also where rows repeat or share an id.

    Columns: ``doc_id, values, terms``.
    """
    found = stored(find_values(docs), "personal-values")
    none = F.array().cast(_SPAN)
    disclosing = disclosing_terms(docs, found)
    if disclosing is None:
        return found.select("doc_id", "values", none.alias("terms"))
    disclosing = stored(disclosing.withColumn("term_id", F.xxhash64("term")), "disclosing-terms")
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.explode(F.array_distinct(_terms(text))).alias("term"))
    words = rows_with_ids(words.withColumn("term_id", F.xxhash64("term")), "term_id", disclosing.select("term_id"))
    hits = stored(
        words.join(disclosing.drop("term_id"), "term").groupBy("doc_id").agg(
            F.sort_array(F.collect_set("term")).alias("own"),
            F.map_from_entries(F.array_distinct(F.collect_list(F.struct(
                "term", F.when(F.col("removed"), "").otherwise(F.col("kind")))))).alias("instead"),
        ),
        "documents-with-terms",
    )
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("own", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = (
        rows_with_ids(docs.select("doc_id", text.alias("text")), "doc_id", hits.select("doc_id"))
        .join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .dropDuplicates(["doc_id", "text"])
        .select(F.col("doc_id").alias("term_doc"), text_key().alias("term_text"), "instead", _spans(F.col("text"), "term", pattern).alias("terms"))
    )
    outside = F.filter("terms", lambda t: ~F.exists(
        "values", lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
    # An id may have several texts, each with its own places.
    told = F.transform(outside, lambda t: t.withField("near", F.element_at("instead", F.lower(t["value"]))))
    same = F.col("doc_id").eqNullSafe(F.col("term_doc")) & (F.col("text_key") == F.col("term_text"))
    return found.join(terms, same, "left").select(
        "doc_id", "values", F.coalesce(told, none).alias("terms")
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every value replaced by its kind, and disclosing terms by theirs or nothing.

    ``found`` is the result of ``find_personal_data`` for ``docs``, whose
    ids must be unique.  Where two values overlap, the first is named and
    the rest of both is left out.
    """
    def name(s: Column) -> Column:
        kind = F.when(s["kind"] == "term", s["near"]).otherwise(s["kind"])
        return F.when(kind == "", "").otherwise(F.concat(F.lit("["), F.upper(kind), F.lit("]")))

    spans = F.array_sort(F.transform(F.concat("values", "terms"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), name(s).alias("name"))))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substr(F.col("text"), acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        kept = F.when(s["start"] < acc["at"], F.array().cast("array<string>")).otherwise(F.array(gap, s["name"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["parts"], kept).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substr(F.col("text"), acc["at"] + 1)))
    personal = found.filter(F.size("values") + F.size("terms") > 0).withColumnRenamed("doc_id", "found_id")
    joined = docs.join(personal, F.col("doc_id") == F.col("found_id"), "left")
    text = F.when(F.col("found_id").isNull(), F.col("text")).otherwise(cut)
    return joined.withColumn("text", text).select(*docs.columns)
