"""Personal data: known formats, and identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
They then serve as seeds: the words that stand before them become patterns, and a
pattern is trusted by the share of known identifiers among everything that follows
it. Other identifier-like strings after trusted patterns are taken as identifiers too
and count as known in the next round. At last everything that follows the trusted
patterns is read, also spaced digit groups, short codes and plain names, and is taken
where most of what follows the pattern looks like an identifier. Patterns and strings are two sides of a graph
whose links are table rows, scored by joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm.phrases import small, terms
from tallyfit.session import stored
from tallyfit.sources.tables import table_path

# Each pattern finds the same spans as its plain form, in time linear in the text: loops
# never give characters back, and a search never begins inside a run that has failed.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_.-])[A-Za-z_.-]*+[0-9][A-Za-z0-9_.-]{5,}+"  # a digit and five more characters
DIGITS = r"\(?[0-9]++(?![\p{L}_])(?:[ ()./-]{1,3}[0-9]++(?![\p{L}_]))*+(?![.-]?[\p{L}_])"  # groups of digits
VALUE = rf"{DIGITS}|[\p{{L}}\p{{N}}_]++(?:[.-]++[\p{{L}}\p{{N}}_]++)*+"  # or one word of any kind
KINDS = ("email", "ip", "card", "phone")
FOUND = "id"  # the kind of spans found by context

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# The last word before a span and all signs after it, read backwards from the span.
BEFORE = r"^(\s?(?:[^\sA-Za-z]++\s++)*+[^\s]*[A-Za-z][^\s]*)"

ROUNDS = 3
TRUST = 0.8  # least share of known identifiers after a trusted pattern
SUPPORT = 5  # least number of different known identifiers after it
LABEL = 0.5  # least share of a word's places before digits, signs or addresses, for a pattern to take words of any kind

# ``start`` and ``end`` count characters, ``from_byte`` and ``to_byte`` UTF-8 bytes; both ends are exclusive.
SPAN = "struct<kind: string, start: int, end: int, value: string, before: string, from_byte: int, to_byte: int>"
MARK = "\x00"  # put around matches; a NUL in the text is read as another control character
CHUNK = 64  # numbers summed up one by one before their sum is carried on


def bind(value: Column, body) -> Column:
    """``body`` of ``value``, with the value computed once instead of at each use."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Sums of the first 0, 1, 2, ... numbers, in time linear in their count.

    An array that grows by one number is copied each time, so sums are made within
    chunks, whose own sums are few."""
    def sums(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda seen, n: F.array_append(seen, F.element_at(seen, -1) + n))

    def chunk(i: Column) -> Column:
        return F.slice(numbers, i * CHUNK + 1, CHUNK)

    zero = F.lit(0).cast("int")
    chunks = F.sequence(F.lit(0), F.floor((F.greatest(F.size(numbers), F.lit(1)) - 1) / CHUNK).cast("int"))
    whole = F.transform(chunks, lambda i: F.aggregate(chunk(i), zero, lambda seen, n: seen + n))
    each = bind(sums(whole, zero), lambda starts: F.transform(chunks, lambda i: bind(sums(chunk(i), F.get(starts, i)), lambda own: F.slice(own, F.lit(1), F.size(own) - 1))))
    return F.flatten(each)


def matches(text: Column, pattern: str | Column, kind: str, marked: str = f"{MARK}$0{MARK}") -> Column:
    """All leftmost matches that do not overlap, as an array of ``SPAN``.

    ``marked`` replaces a match and says which part of it is the span."""
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("\x01")), pattern, marked), MARK, -1)

    def spans(p: Column) -> Column:
        places = F.struct(p.alias("pieces"), running_sums(F.transform(p, lambda x: F.length(x))).alias("at"), running_sums(F.transform(p, lambda x: F.octet_length(x))).alias("byte"))

        def span(b: Column, i: Column) -> Column:
            value, start, byte = F.get(b["pieces"], i), F.get(b["at"], i), F.get(b["byte"], i)
            before = F.lower(F.reverse(F.regexp_extract(F.reverse(F.get(b["pieces"], i - 1)), BEFORE, 1)))
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"),
                            byte.alias("from_byte"), (byte + F.octet_length(value)).alias("to_byte"))

        return bind(places, lambda b: F.transform(F.sequence(F.lit(1), F.size(b["pieces"]) - 2, F.lit(2)), lambda i: span(b, i)))

    return bind(pieces, lambda p: F.when(F.size(p) > 2, spans(p)).otherwise(F.array().cast(f"array<{SPAN}>")))


def known_formats(text: Column) -> Column:
    """Spans of all kinds by format: e-mail, IP, card, phone, each in text order."""
    nothing = F.array().cast(f"array<{SPAN}>")

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    def some(sign: str, pattern: str, kind: str) -> Column:
        return F.when(text.rlike(sign), matches(text, pattern, kind)).otherwise(nothing)

    n = lambda span: F.length(digits(span))
    return F.concat(some("@", EMAIL, "email"),
                    F.filter(some(ADDRESS, ADDRESS, "ip"), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
                    F.filter(some(CARD, CARD, "card"), lambda s: F.call_function("luhn_check", digits(s))),
                    F.filter(some(r"\+[0-9]", PHONE, "phone"), lambda s: (n(s) >= 8) & (n(s) <= 15)))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """The patterns (``before``) that identifiers follow, from rows of ``before, value, known``.

    In every round a pattern's trust is the share of known strings among the
    different strings after it, and strings after trusted patterns become known."""
    links = found.where("before != ''").groupBy("before", "value").agg(F.max("known").alias("known")).checkpoint()
    for _ in range(ROUNDS):
        sums = links.groupBy("before").agg(F.count(F.lit(1)).alias("n"), F.count_if("known").alias("n_known"))
        trusted = sums.where((F.col("n_known") >= SUPPORT) & (F.col("n_known") >= TRUST * F.col("n"))).select("before").checkpoint()
        new = links.where("not known").join(trusted, "before").select("value", F.lit(True).alias("new")).distinct()
        links = links.join(new, "value", "left").select("before", "value", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")).checkpoint()
    return trusted


def apart(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The rows ``doc_id, s`` of ``spans`` that overlap no span of ``others``."""
    both = others.select("doc_id", "s", F.lit(True).alias("other")).union(spans.select("doc_id", "s", F.lit(False)))
    start, end = F.col("s.start"), F.col("s.end")
    before = Window.partitionBy("doc_id").orderBy(start, F.col("other").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("doc_id").orderBy(start.desc(), F.col("other").desc()).rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumns({"reached": F.max(F.when(F.col("other"), end)).over(before), "next": F.min(F.when(F.col("other"), start)).over(after)})
    return both.where(~F.col("other") & F.coalesce(F.col("reached") <= start, F.lit(True)) & F.coalesce(F.col("next") >= end, F.lit(True))).select("doc_id", "s")


def longest(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The rows ``doc_id, s`` of both tables, but of two that overlap only one: the longer if it covers the other, else that of ``spans``."""
    both = others.select("doc_id", "s", F.lit(True).alias("other")).union(spans.select("doc_id", "s", F.lit(False)))
    before = Window.partitionBy("doc_id").orderBy("s.start", F.col("other").desc()).rowsBetween(Window.unboundedPreceding, -1)
    reached = both.withColumn("reached", F.max(F.when(F.col("other"), F.col("s.end"))).over(before))
    left = reached.where(~F.col("other") & F.coalesce(F.col("reached") <= F.col("s.end"), F.lit(True))).select("doc_id", "s")
    return left.union(apart(others, left))


def labels(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The patterns of ``trusted`` that may be labels, as in ``phone: ``: ``before``.

    The word of a label mostly stands before a digit, a sign or an address, an everyday
    word before other words. Words are counted as they are written, with their signs, so
    one count serves all patterns. Patterns that touch what follows them always stay."""
    followed = F.regexp_replace(F.lower("text"), r"\s++(?=\S*[0-9@]|[^\s\p{L}]++(?!\S))", "\x01 ")
    words = docs.select(F.explode(F.split(followed, r"\s+")).alias("word"))
    words = words.groupBy(F.rtrim("word", F.lit("\x01")).alias("word")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.endswith("word", F.lit("\x01"))).alias("n_before"))
    parts = F.split("before", r"\s+", 2)
    own = trusted.select("before", F.when(F.size(parts) > 1, F.get(parts, F.lit(0))).alias("word"))
    return own.join(words, "word", "left").where(F.col("n").isNull() | (F.col("n_before") >= LABEL * F.col("n"))).select("before")


def holders(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The texts that may hold patterns of ``trusted``, with one expression for a pattern of theirs and what follows it: ``doc_id, text, pattern``.

    Patterns meet texts by the last word of the pattern, so a text is searched only for those it may hold."""
    last = F.element_at(F.filter(terms(F.col("before")), lambda t: t.rlike("[^0-9]")), -1)
    patterns = trusted.select("before", last.alias("term")).where("term is not null")
    words = docs.select("doc_id", F.explode(F.array_distinct(terms(F.lower("text")))).alias("term"))
    held = words.join(small(patterns.checkpoint()), "term").groupBy("doc_id").agg(F.array_sort(F.collect_set("before")).alias("patterns"))
    # Patterns are lower case, so none holds the sign that ends a quotation.
    either = F.array_join(F.transform("patterns", lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E"))), "|")
    held = held.select("doc_id", F.concat(F.lit(r"(?iu)((?<!\S)(?:"), either, F.lit(rf"))({VALUE})")).alias("pattern"))
    return docs.select("doc_id", "text").join(small(held.checkpoint()), "doc_id").dropDuplicates(["doc_id"])


def strings_after(texts: DataFrame) -> DataFrame:
    """The different strings that follow each pattern in texts of :func:`holders`: ``before, value``. The beginning of an e-mail address is none."""
    pattern = F.concat("pattern", F.lit("(?![A-Za-z0-9._%+-]*@)"))
    pieces = F.split(F.regexp_replace(F.replace("text", F.lit(MARK), F.lit("\x01")), pattern, F.lit(f"{MARK}$1{MARK}$2{MARK}")), MARK, -1)
    pairs = bind(pieces, lambda p: F.transform(F.when(F.size(p) > 3, F.sequence(F.lit(1), F.size(p) - 3, F.lit(3))), lambda i: F.struct(
        F.lower(F.get(p, i)).alias("before"), F.get(p, i + 1).alias("value"))))
    return texts.select(F.inline(pairs)).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per row of ``docs``: ``doc_id, spans`` (kinds in order, each in text order).

    Strings after trusted patterns are added as kind ``id`` where they do not overlap a
    span found by format. A pattern takes words of any kind if at least ``TRUST`` of the
    different strings after it have a digit or a known format. A null or empty text has no spans. Rows that repeat a doc_id
    should repeat its text. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast(f"array<{SPAN}>")
    free = F.when(text.rlike(CANDIDATE), matches(text, CANDIDATE, FOUND)).otherwise(nothing)
    found = docs.select("doc_id", known_formats(text).alias("known"), free.alias("free")).transform(stored)
    once = found.where(F.size("known") + F.size("free") > 0).dropDuplicates(["doc_id"])
    known, free = (once.select("doc_id", F.explode(side).alias("s")) for side in ("known", "free"))
    free = apart(free, known).transform(stored)
    sides = known.select("s", F.lit(True).alias("known")).union(free.select("s", F.lit(False)))
    trusted = trusted_patterns(sides.select("s.before", "s.value", "known"))

    # Per pattern, how many different strings follow it and how many look like identifiers. Everyday words
    # may follow a pattern very often, so only the strings are counted before their places are looked for.
    possible = labels(docs, trusted).transform(stored)
    strings = strings_after(holders(docs, possible)).withColumn("like", F.col("value").rlike("[0-9]"))
    strings = strings.union(known.select("s.before", "s.value", F.lit(True)).join(possible, "before", "left_semi")).distinct()
    sure = strings.groupBy("before").agg(F.count_if("like").alias("n_like"), F.count(F.lit(1)).alias("n")).where(F.col("n_like") >= TRUST * F.col("n"))
    sure = sure.select("before").transform(stored)
    after = holders(docs, sure).select("doc_id", F.explode(matches(F.col("text"), F.col("pattern"), FOUND, f"$1{MARK}$2{MARK}")).alias("s"))
    after = apart(after, known)

    def following(spans: DataFrame, patterns: DataFrame) -> DataFrame:
        return spans.withColumn("before", F.col("s.before")).join(patterns.select("before"), "before", "left_semi").select("doc_id", "s")

    more = longest(following(free, trusted), after).groupBy("doc_id").agg(F.array_sort(F.collect_list("s")).alias("more"))
    return found.join(more, "doc_id", "left").select("doc_id", F.concat("known", F.coalesce("more", nothing)).alias("spans"))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Replace the spans of ``found`` in ``text`` by their kind in brackets, as in ``[email]``; all rows and other columns stay.

    Spans that overlap become one, named for the first. A null doc_id or text is left as it is."""
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_found_in"), F.explode("spans").alias("s"))
    order = Window.partitionBy("_found_in").orderBy("s.from_byte", F.col("s.to_byte").desc())
    reached = F.max("s.to_byte").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("s.from_byte") >= reached, F.lit(True)).cast("int")).withColumn("n", F.sum("opens").over(order))
    merged = opened.distinct().groupBy("_found_in", "n").agg(F.min("s.from_byte").alias("from"), F.max("s.to_byte").alias("to"), F.max(F.when(F.col("opens") == 1, F.col("s.kind"))).alias("kind"))
    merged = merged.groupBy("_found_in").agg(F.array_sort(F.collect_list(F.struct("from", "to", "kind"))).alias("_cuts")).transform(stored)

    def piece(b: Column, cut: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get(b["cuts"], i - 1)["to"]).otherwise(0)
        return F.concat(F.substring(b["bytes"], begin + 1, cut["from"] - begin).cast("string"), F.lit("["), cut["kind"], F.lit("]"))

    def clean(b: Column) -> Column:
        last = F.element_at(b["cuts"], -1)["to"]
        rest = F.substring(b["bytes"], last + 1, F.octet_length(b["bytes"])).cast("string")
        return F.concat(F.array_join(F.transform(b["cuts"], lambda cut, i: piece(b, cut, i)), ""), rest)

    text = bind(F.struct(F.col("text").cast("binary").alias("bytes"), F.col("_cuts").alias("cuts")), clean)
    joined = docs.join(merged, F.col("doc_id") == F.col("_found_in"), "left")
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, and digests and places of the spans."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != FOUND)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
