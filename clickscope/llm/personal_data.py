"""Personal data in texts: strict patterns first, then identifiers given away by their context.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form. They are the seeds of a bootstrap that finds other
forms, such as a phone number without country code after "call me at":

1. A loose pattern collects everything shaped like an identifier, with the words
   around it. The words are lexical patterns, the values their instances.
2. A pattern is trusted for a kind as far as its instances are known to be of it.
   A value is trusted as far as trusted patterns vouch for it. A few rounds over
   this graph spread trust from the seeds.
3. Values that end up trusted are marked wherever they occur.

Everything runs in the JVM. Texts are scanned once; only the few identifiers and
their neighbouring words are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Strict patterns. A match starts where the one before ended or where no character before it fits, so long words are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(STRICT)
#: Anything shaped like an e-mail address, an IPv6 address or a number of seven characters or more.
LOOSE = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
         r"|(?<![0-9A-Za-z+:])(?:[0-9A-Fa-f]{1,4}:{1,2}){3,7}[0-9A-Fa-f]{1,4}"
         r"|(?<![0-9A-Za-z])\+?[0-9(][0-9 ().*-]{5,40}[0-9](?![0-9A-Za-z])")
_ADDRESS = r"@|[\[(]at[\])]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Characters before an identifier that its lexical patterns are read from.
CONTEXT = 60
#: A pattern needs so many distinct instances, and patterns and values so much trust (0 to 1), to count.
LEAST_INSTANCES, TRUST = 8, 0.9
ROUNDS = 3
_FOUND = "array<struct<kind: string, skipped: int, value: string, before: string>>"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern is an identifier."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return n.between(9, 15)

    def luhn(i: Column) -> Column:
        digit = F.substring(digits, -i, 1).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    total = F.aggregate(F.transform(F.sequence(F.lit(1), n), luhn), F.lit(0), lambda a, b: a + b)
    return F.when(n.between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def _matches(kind: str, pattern: str, text: Column) -> Column:
    """Every match in a text with its kind, the characters skipped since the last one, and the end of those."""
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0), lambda gap, value: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("skipped"), value.alias("value"),
        F.when(F.lit(kind == "loose"), F.substring(gap, -CONTEXT, CONTEXT)).alias("before")))
    some = text.rlike({"email": "@", "phone": r"\+", "loose": rf"[0-9]|{_ADDRESS}"}.get(kind, "[0-9]"))
    return F.when(some, F.filter(found, lambda m: m.value.isNotNull()).cast(_FOUND)).otherwise(F.array().cast(_FOUND))


def _identifiers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, kind, value, before, start, end) of all strict and loose matches, and one row without a kind per text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    patterns = {**STRICT, "loose": LOOSE}
    found = F.concat(F.array(F.lit(None).cast(_FOUND[6:-1])), *(_matches(k, p, F.col("text")) for k, p in patterns.items()))
    found = texts.select("row", "id", F.posexplode(found).alias("at", "m")).select("row", "id", "at", "m.*")
    size = F.length("value")
    end = F.sum(F.col("skipped") + size).over(Window.partitionBy("row", "kind").orderBy("at"))
    return found.withColumn("end", end).withColumn("start", F.col("end") - size).drop("at", "skipped")


def _any_strict(value: Column, whole: bool) -> Column:
    """The kind of a valid strict match in a value (or null), which is the whole value if so asked."""
    def one(kind: str) -> Column:
        hits = F.regexp_extract_all(value, F.lit(STRICT[kind]), 0)
        return F.when(F.exists(hits, lambda v: ((v == value) | F.lit(not whole)) & _valid(kind, v)), kind)
    return F.coalesce(*(one(kind) for kind in KINDS))


def trusted_values(loose: DataFrame) -> DataFrame:
    """(value, kind) of the identifiers in other than strict form that their contexts give away.

    loose holds (value, before): everything shaped like an identifier, and the text before it.
    """
    words = F.filter(F.split(F.lower("before"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    last = F.reverse(F.slice(F.reverse(words), 1, 2))
    patterns = F.array(F.element_at(last, -1), F.array_join(last, " "))
    links = saved(loose.withColumn("words", words).where(F.size("words") > 0)
                  .select("value", F.explode(F.array_distinct(patterns)).alias("pattern")).distinct())
    instances = links.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_INSTANCES)
    seeds = saved(links.select("value").distinct().withColumn("kind", _any_strict(F.col("value"), whole=True))
                  .where("kind is not null").withColumn("trust", F.lit(1.0)))
    trusted = seeds
    for _ in range(ROUNDS):
        vouched = links.join(trusted, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("known"))
        sure = saved(vouched.join(instances, "pattern").withColumn("trust", F.col("known") / F.col("n"))
                     .where(F.col("trust") >= TRUST).select("pattern", "kind", "trust"))
        found = (links.join(sure, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("trust"))
                 .where((F.col("kind") == "email") == F.col("value").rlike(_ADDRESS)))
        trusted = saved(seeds.union(found.join(seeds, "value", "left_anti")))
    return trusted.where(_any_strict(F.col("value"), whole=False).isNull()).select("value", "kind")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row of docs: array<struct<kind, start, end, strict>>, by kind and start.

    Kinds are email, ip, card and phone, in this order. start and end count
    characters from 0, end exclusive. strict tells the usual forms from those
    found by context. Spans of different kinds may overlap. A null or empty text
    has no spans. Ids may be null or repeated, and other columns are ignored.
    """
    found = saved(_identifiers(docs, id_col, text_col))
    loose = found.where("kind = 'loose'")
    more = loose.drop("kind").join(trusted_values(loose.select("value", "before")), "value").withColumn("strict", F.lit(False))
    valid = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _valid(kind, F.col("value"))).otherwise(rest), KINDS, F.lit(True))
    strict = found.where("kind is null or kind != 'loose'").where(valid).withColumn("strict", F.lit(True))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("order"), "start", "end", "strict", "kind"))
    return (strict.unionByName(more).groupBy("row", "id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select(F.col("id").alias(id_col), F.transform("spans", lambda s: F.struct(
                s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict"))).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: strict spans counted by kind and hashed, and all spans listed."""
    found = personal_data(load_table(spark, data_dir, "documents"))

    def counted(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [counted(kind) for kind in KINDS]
    return found.withColumn("strict", F.filter("spans", lambda s: s.strict)).select(
        "doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
