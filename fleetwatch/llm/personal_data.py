"""Find personal data by form, and learn from it in which contexts unknown identifiers stand.

E-mail and IP addresses, card and phone numbers are found by their form. These seeds then teach
the contexts that announce them: a word such as ``Phone:`` is a good pattern if an identifier
nearly always follows it. Patterns and the values behind them form a graph. In each round a pattern
is scored by the values that follow it, and a value by the best pattern in front of it, so a value
known from one context vouches for another context, until no more patterns pass the limit. These then mark
values that no form describes, such as a phone number without its country code.

Numbers that a form rules out, such as one as long as a card number that fails its check, speak against a
pattern. Other unknown numbers don't, as long as they are no more than the known ones.

Defined results: a null text is empty; repeated rows get equal results, and so do equal texts; an
empty table gives an empty result; columns other than the named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch, matched

KINDS = ("email", "ip", "card", "phone")
#: Each form, written so that no part of a text is tried twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a form to be looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
_GROUP = r"""[(]?[0-9][0-9()/-]*+(?=[.,;:!?"']*+(?:[ \t-\r]|$))"""
#: Groups of digits with single spaces between them, or a word with a digit or an at sign: what may be an identifier.
IDENTIFIER = rf"(?<![^ \t-\r])(?:{_GROUP}(?: {_GROUP})++|[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+)"
#: An unknown value of this form may be personal data: six to eleven digits, not those of an address.
LIKELY = r"@|^(?![0-9]+(?:\.[0-9]+){3})[^A-Za-z0-9+]*+(?:[0-9][^A-Za-z0-9]*+){6,11}$"
MIN_IDENTIFIER_CHARS = 5
#: A pattern needs this many different values behind it ...
MIN_VALUES = 5
#: ... and this share of its occurrences must announce a known value. Those before likely ones are left out, up to the number of known ones.
MIN_CONFIDENCE = 0.8

SPAN = "array<struct<start:int,kind:int,end:int>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    digits = F.split(F.reverse(_digits(number)), "")
    values = F.transform(digits, lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    size = F.length(_digits(match))
    return F.when(size.between(12, 19), _passes_luhn(match)).otherwise(False) if kind == "card" else size.between(9, 15)


def _located(text: Column, pattern: str, valid) -> Column:
    """``start, end, found`` of all valid matches in order, from the lengths of what lies between them."""
    gaps = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m"))
    )
    none = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,found:string,before:string>>)").alias("all"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["m"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("found"), _last_word(x["gap"]).alias("before"))
        keep = F.when(x["m"].isNotNull(), valid(x["m"])).otherwise(False)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["all"], F.array(found))).otherwise(done["all"]).alias("all"))

    return F.aggregate(gaps, none, step, lambda done: done["all"])


def _last_word(text: Column) -> Column:
    return F.lower(F.regexp_extract(F.right(text, F.lit(60)), r"([^ \t-\r]+)[ \t-\r]+$", 1))


def formal_spans(text: Column) -> Column:
    """Spans of personal data recognised by form: ``start, kind, end`` in order."""
    return F.array_sort(F.concat(*[_spans_of(text, number) for number in range(len(KINDS))]))


def _spans_of(text: Column, number: int) -> Column:
    kind = KINDS[number]
    located = _located(text, PATTERNS[kind], lambda m: _valid(kind, m))
    spans = F.transform(located, lambda x: F.struct(x["start"], F.lit(number).alias("kind"), x["end"]))
    hinted = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(HINTS[kind])
    return F.when(hinted, spans).otherwise(F.expr(f"CAST(array() AS {SPAN})"))


def with_tokens(texts: DataFrame) -> DataFrame:
    """Adds ``base`` (spans by form), ``seeds`` (the same with their values) and ``tokens``, words that may be identifiers.

    Seeds and tokens come with the word before them.
    """
    found = texts.withColumn("base", formal_spans(F.col("text")))
    located = _located(F.col("text"), IDENTIFIER, lambda m: F.length(m) >= MIN_IDENTIFIER_CHARS)
    tokens = F.when(F.col("text").rlike("[0-9@]"), located)

    def seed(span: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(span["start"] - 59, F.lit(1)), F.least(span["start"], F.lit(60)))
        value = F.xxhash64(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]))
        return F.struct(_last_word(before).alias("before"), value.alias("value"), span["kind"].alias("kind"))

    return found.withColumn("seeds", F.transform("base", seed)).withColumn("tokens", tokens)


def learned_patterns(found: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``pattern, kind`` of the words that nearly always announce personal data of that kind."""
    edges = found.filter("before <> ''").groupBy(F.col("before").alias("pattern"), "value").agg(
        F.count(F.lit(1)).alias("times"), F.max("kind").alias("kind"), F.max("likely").alias("likely")
    )
    edges = scratch.save(edges)
    supported = scratch.save(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).filter(F.col("values") >= MIN_VALUES).select("pattern"))
    words = texts.select(F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("pattern"))
    occurs = words.join(scratch.small(supported), "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("occurs"))
    graph = scratch.save(edges.join(occurs, "pattern"))
    seeds = graph.filter("kind IS NOT NULL").select("value", F.col("kind").alias("of"), F.lit(1.0).alias("score"))
    known, learned = _best(seeds, "value", "score"), 0
    while True:
        undecided = graph.filter("likely").join(known, "value", "left_anti").groupBy("pattern").agg(F.sum("times").alias("undecided"))
        scored = graph.join(known, "value").join(undecided, "pattern", "left").groupBy("pattern", "occurs", "undecided", "of").agg(
            F.sum(F.col("times") * F.col("score")).alias("hits"), F.count(F.lit(1)).alias("values")
        )
        decided = F.col("occurs") - F.least(F.coalesce("undecided", F.lit(0)), F.col("hits"))
        confident = scored.withColumn("score", F.col("hits") / decided).filter((F.col("score") >= MIN_CONFIDENCE) & (F.col("values") >= MIN_VALUES))
        patterns = scratch.save(_best(confident, "pattern", "score"))
        # A value vouched for by confident patterns never makes another less confident, so their number only grows.
        before, learned = learned, patterns.count()
        if learned <= before:
            return patterns.select("pattern", "of")
        reached = graph.join(patterns, "pattern").select("value", "of", F.least("score", F.lit(1.0)).alias("score"))
        known = _best(reached.unionByName(seeds), "value", "score")


def _best(rows: DataFrame, key: str, score: str) -> DataFrame:
    """Per key the kind ``of`` the highest score; the first kind of equal ones."""
    best = F.max(F.struct(F.col(score).alias("score"), (-F.col("of")).alias("of"))).alias("best")
    return rows.groupBy(key).agg(best).select(key, (-F.col("best.of")).alias("of"), "best.score")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``base``, the spans found by form, and ``spans``, which adds those found by context.

    A span has ``start`` and ``end`` in code points, end exclusive, and ``kind``, an index into ``KINDS``.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    content = F.xxhash64("text").alias("content")
    rows = scratch.save(with_tokens(texts).select("id", content, F.monotonically_increasing_id().alias("row"), "base", "seeds", "tokens"))
    each = rows.select("row", "base", F.explode("tokens").alias("t")).select("row", "t.*", "base")
    unseen = each.filter(~F.exists("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start"))))
    seeds = rows.select(F.explode("seeds").alias("s")).select("s.*", F.lit(False).alias("likely"))
    unknown = unseen.select("before", F.xxhash64("found").alias("value"), F.lit(None).cast("int").alias("kind"), F.col("found").rlike(LIKELY).alias("likely"))
    values = seeds.unionByName(unknown)
    patterns = scratch.save(learned_patterns(values, texts, scratch))
    unseen = unseen.join(scratch.small(patterns), F.col("before") == F.col("pattern"))
    trimmed = F.length(F.rtrim(F.col("found"), F.lit(".,;:!?)\"'")))
    added = unseen.groupBy("row").agg(
        F.collect_set(F.struct("start", F.col("of").alias("kind"), (F.col("start") + trimmed).alias("end"))).alias("added")
    )
    none = F.expr(f"CAST(array() AS {SPAN})")
    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col), "content", "base", F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans")
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as ``[EMAIL]``."""
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = personal_data(docs, id_col, text_col).filter(F.size("spans") > 0)
    spans = scratch.save(found.groupBy(F.col(id_col).alias("id"), "content").agg(F.first("spans").alias("spans")))
    joined = matched(docs, scratch.small(spans), id_col, text_col, "left")
    text = F.col(f"doc.{text_col}")
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        """Copies the text up to a span and names the span; one inside an earlier span adds nothing."""
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["end"] > done["at"], F.concat(before, F.get(labels, span["kind"]))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], label).alias("text"))

    clean = F.aggregate("spans", start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return joined.select(F.col("doc").withField(text_col, F.when(F.col("spans").isNull(), text).otherwise(clean)).alias("doc")).select("doc.*")
