"""Find personal data: four fixed kinds, and identifiers that stand where those do.

Emails, network addresses, card and phone numbers are matched by pattern and checked. They then seed a
bootstrap: the word before or after a seed together with the seed's shape forms a lexical pattern. The shape
tells kinds of characters and roughly how many digits there are, not how they are grouped. Candidates are words
with a digit or an @, joined with groups of digits that follow after single spaces; those that fit a pattern are
its instances. Patterns and instances score each other in rounds: a pattern scores the mean of its instances, an
instance the best of its patterns. Candidates that no check accepts but that high-scoring patterns surround are
added, such as mistyped card numbers, phone numbers without a country code and local mail addresses. Everything
runs as SQL functions; offsets count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the checks before a match keep the time linear on long runs of digits or letters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])){3}$"
TOKEN = r"(?<![^ \x09-\x0D])[^0-9@ \x09-\x0D]*+[0-9@][^ \x09-\x0D]*+(?: \(?[0-9]{2,}+[0-9().-]*+(?![0-9A-Za-z]))*+"
#: Shapes write runs of digits by their length: as long as a card number, a phone number, a part of one, or shorter.
DIGIT_RUNS = {"[0-9]{20,}+": "X", "[0-9]{14,}+": "C", "[0-9]{10,}+": "P", "[0-9]{7,}+": "S", "[0-9]++": "9"}
CONTEXT_CHARS = 40


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All matches as structs (``start``, ``value``, ``before``, ``after``); the last two are the text next to it."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    steps = F.zip_with(steps, F.slice(gaps, 2, F.size(gaps)), lambda step, after: F.struct(
        step["gap"].alias("gap"), step["value"].alias("value"), after.alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string,before:string,after:string>>").alias("out"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        match = F.struct(begin.alias("start"), step["value"].alias("value"), F.right(step["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                         F.left(step["after"], F.lit(CONTEXT_CHARS)).alias("after"))
        return F.struct((begin + F.length(step["value"])).alias("at"), F.concat(state["out"], F.array(match)).alias("out"))

    found = F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), start, add, lambda state: state["out"])
    return F.when(possible, found).otherwise(start["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Checked matches of the four kinds as structs (``start``, ``order``, ``end``, ``kind``, ``value``, ``before``, ``after``)."""
    def phone(m: Column) -> Column:
        return F.length(_digits(m["value"])).between(10, 15)

    digit = text.rlike("[0-9]")
    kinds = [(EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)), (IP, digit, lambda m: m["value"].rlike(BYTE_PARTS)),
             (CARD, digit, lambda m: _luhn(m["value"])), (PHONE, F.contains(text, F.lit("+")), phone)]

    def spans(order: int) -> Column:
        pattern, possible, valid = kinds[order]
        return F.transform(F.filter(_matches(text, pattern, possible), valid), lambda m: F.struct(
            m["start"], F.lit(order).alias("order"), (m["start"] + F.length(m["value"])).alias("end"),
            F.lit(KINDS[order]).alias("kind"), m["value"], m["before"], m["after"]))

    return F.sort_array(F.concat(*map(spans, range(len(KINDS)))))


def _shape(value: Column) -> Column:
    """Kinds of characters in ``value`` without its outer punctuation; every mail address is an @."""
    inner = F.regexp_replace(value, r"^[^0-9A-Za-z]+|[^0-9A-Za-z]+$", "")
    shape = F.regexp_replace(F.regexp_replace(inner, "[A-Za-z]+", "a"), "[ ()+-]+", "")
    for digits, size in DIGIT_RUNS.items():
        shape = F.regexp_replace(shape, digits, size)
    return F.when(F.contains(inner, F.lit("@")), "@").otherwise(shape)


def _contexts(match: Column) -> Column:
    """The patterns around a match: its shape with the word before it and with the word after it."""
    shape = _shape(match["value"])
    before = F.lower(F.regexp_extract(match["before"], r"([^ \x09-\x0D]++)[ \x09-\x0D]*$", 1))
    after = F.lower(F.regexp_extract(match["after"], r"^[^ \x09-\x0D]*[ \x09-\x0D]+([^ \x09-\x0D]++)", 1))
    return F.filter(F.array(F.when(before != "", F.concat(before, F.lit(" "), shape)),
                            F.when(after != "", F.concat(shape, F.lit(" "), after))), lambda p: p.isNotNull())


def text_key(text: Column) -> Column:
    """Tells different texts apart: two hashes with different seeds."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id``, ``text_key``, ``spans``, ``tokens``): checked spans, and all candidates for others.

    A null text is empty; an empty table gives no rows."""
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = rows.select("id", text_key(F.col("text")).alias("text_key"), base_spans(F.col("text")).alias("spans"),
                        _matches(F.col("text"), TOKEN, F.col("text").rlike("[0-9@]")).alias("tokens"))
    return stored(found, "personal-data")


def discovered_spans(found: DataFrame, rounds: int = 3, least_seeds: int = 3, least_score: float = 0.7) -> DataFrame:
    """Spans beyond the checked ones: rows (``text_key``, ``more``), one per text that has some.

    A pattern counts if ``least_seeds`` different seeds show it, and a token is added if it scores ``least_score``.
    """
    def instances(column: str, kind: Column) -> DataFrame:
        return found.select("text_key", F.explode(column).alias("m"), "spans").select(
            "text_key", "m", "spans", F.regexp_replace("m.value", "[^0-9A-Za-z)]+$", "").alias("value"), kind.alias("kind"), F.explode(_contexts(F.col("m"))).alias("pattern"))

    seeds = instances("spans", F.col("m.kind")).select("pattern", "value", "kind").distinct()
    patterns = seeds.groupBy("pattern").agg(F.count_distinct("value").alias("seeds"), F.mode("kind", True).alias("kind")) \
        .where(F.col("seeds") >= least_seeds)
    others = instances("tokens", F.lit(None).cast("string")).where(~F.exists(
        "spans", lambda s: (s["start"] < F.col("m.start") + F.length("m.value")) & (s["end"] > F.col("m.start"))))
    others = stored(others.join(patterns.select("pattern", F.col("kind").alias("as_kind")), "pattern")
                    .select("text_key", "m.start", "value", "pattern", "as_kind").distinct(), "personal-data-candidates")

    edges = others.select("pattern", "value").distinct()
    scores = edges.select("value").distinct().withColumn("score", F.lit(0.0))
    for _ in range(rounds):
        doubts = edges.join(scores, "value").groupBy("pattern").agg(F.count("*").alias("others"), F.sum("score").alias("gained"))
        trusted = patterns.join(doubts, "pattern").select(
            "pattern", ((F.col("seeds") + F.col("gained")) / (F.col("seeds") + F.col("others"))).alias("trust"))
        scores = stored(edges.join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("score")), "personal-data-scores")
    accepted = scores.where(F.col("score") >= least_score).select("value")
    spans = others.join(accepted, "value").groupBy("text_key", "start", "value").agg(F.min("as_kind").alias("kind"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    return spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        "start", order.alias("order"), (F.col("start") + F.length("value")).alias("end"), "kind"))).alias("more"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _every_span(spans: Column) -> Column:
    """Checked and discovered spans (column ``more``) together, in order."""
    plain = F.transform(spans, lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"]))
    return F.sort_array(F.concat(plain, F.coalesce("more", F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the checked spans, and all spans."""
    found = scan(read_corpus(spark, data_dir))
    rows = found.select("id", "text_key", "spans").join(discovered_spans(found), "text_key", "left")
    return rows.select(F.col("id").alias("doc_id"), *map(_count, KINDS), F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                       _written(_every_span(F.col("spans"))).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``<email>``.

    Overlapping spans leave one mark. Null texts stay null; all other columns stay as they are.
    """
    more = stored(discovered_spans(scan(docs, id_col, text_col)), "personal-data-discovered")
    texts = docs.select(F.struct("*").alias("doc"), docs[text_col].alias("text"))
    # Discovered spans hold a digit or an @, so only texts with one have to meet them; the others are never shuffled.
    numbered = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    met = texts.where(numbered).withColumn("text_key", text_key(F.col("text"))).join(more, "text_key", "left").drop("text_key")
    rows = met.unionByName(texts.where(~numbered), allowMissingColumns=True) \
        .select("doc", "text", _every_span(base_spans(F.col("text"))).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def mark(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    marked = F.aggregate("spans", start, mark, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, marked).otherwise(F.col("text"))
    return rows.withColumn("redacted", text).select(F.col("doc").withField(text_col, F.col("redacted")).alias("doc")).select("doc.*")
