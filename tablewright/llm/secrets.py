"""Passwords, keys and tokens in texts: known forms, and strings too random to be words.

Any long run of letters and digits is a candidate.  Its encoding is inferred from its characters,
and four tests ask whether it could be random in that encoding: chi-squared for even use of the
alphabet, runs for the changes between lower case, upper case and digits, the correlation of
neighbours, and how many neighbours are letters that words often have side by side.  Over the whole corpus, candidates of like length are then tested together: those that
can be told from random at a controlled false-discovery rate are ordinary text, and the rest are
secrets.  All of it is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.spans import ALPHANUMERIC, SPANS, contains_any, find_spans
from tablewright.llm.tables import stored, unused_name
from tablewright.sources.tables import read_table

#: Kind, pattern, group to measure and its least length.
KNOWN = [
    ("assign",
     r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
     2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0123456789abcdef]{16,}", 0, 16),
]
KINDS = [kind for kind, *_ in KNOWN] + ["random"]
#: Candidates for the tests.  Shorter strings don't tell random from text.
SHORTEST = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[{ALPHANUMERIC}+/_-]{{{SHORTEST},}}+(?!\p{{IsLatin}})"
#: Pairs of letters that are frequent in English, German, French or Spanish words.
PAIRS = """
    ac ad ag ai al am an ar as at au be ca ce ch ci co ct de di do ea ed ei el em en er es et eu
    fo ge ha he hi ic id ie il im in io ir is it la le li ll lo ma me mi mo na nd ne ng ni no ns nt
    od ol om on or os ou pa pe po pr qu ra re ri ro sc se si so ss st su ta te th ti to tr ue un ur
    us ut ve vi we
""".split()
#: Odds below this count as this, so that every candidate has a logarithm.
LEAST_ODDS = 1e-300
#: What a text must have for each kind to be looked for.
GATES = {"assign": lambda text: contains_any(F.lower(text), ["passw", "secret", "token", "api"]),
         "access": lambda text: F.contains(text, F.lit("AKIA")),
         "hex": lambda text: text.rlike("[0123456789abcdef]{16}"),
         "random": lambda text: text.rlike(f"[{ALPHANUMERIC}+/_-]{{20}}")}


def wordlike(token: Column) -> Column:
    """How far ``token`` has more of ``PAIRS`` than random letters, as deviations of a normal one.

    The bound of Chernoff on a binomial tail, exp(-deviations ** 2 / 2), holds for short ones too.
    """
    pairs = F.regexp_count(token, F.lit("(?i)[a-z](?=[a-z])")).cast("double")
    common = F.regexp_count(token, F.lit(f"(?i)(?={'|'.join(PAIRS)})[a-z]")).cast("double")
    chance = len(PAIRS) / 26 ** 2
    rare = pairs - common
    excess = (F.when(common > 0, common * F.log(common / (pairs * chance))).otherwise(0.0)
              + F.when(rare > 0, rare * F.log(rare / (pairs * (1 - chance)))).otherwise(0.0))
    return F.when(common > pairs * chance, F.sqrt(2 * F.greatest(excess, F.lit(0.0)))).otherwise(0.0)


def random_odds(token: Column) -> Column:
    """A bound on the chance that a random string looks as unlike random as ``token`` does."""
    codes = F.transform(F.split(token, ""), lambda one: F.ascii(one))
    kind = F.transform(codes, lambda code: F.when(code >= 97, 2).when(code >= 65, 1).otherwise(0))
    n = F.length(token).cast("double")
    hexadecimal = token.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base32 = token.rlike("^[A-Z2-7]+$")
    letters = F.when(hexadecimal, 16.0).when(base32, 32.0).otherwise(64.0)
    change = F.when(hexadecimal, 0.469).when(base32, 0.305).otherwise(0.635)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    squares = total(F.transform(F.array_distinct(codes), lambda code: F.pow(F.size(F.filter(
        codes, lambda other: other == code)).cast("double"), F.lit(2.0))))
    uneven = (letters / n * squares - n - (letters - 1)) / F.sqrt(2 * (letters - 1))
    changes = total(F.transform(kind, lambda one, k: F.when(
        (k > 0) & (one != F.get(kind, F.greatest(k - 1, F.lit(0)))), 1.0).otherwise(0.0)))
    runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
    mean = total(F.transform(codes, lambda code: code.cast("double"))) / n
    spread = total(F.transform(codes, lambda code: F.pow(code - mean, F.lit(2.0))))
    serial = F.sqrt(n) * total(F.transform(codes, lambda code, k: F.coalesce(
        (code - mean) * (F.get(codes, k + 1) - mean), F.lit(0.0)))) / F.greatest(spread, F.lit(1.0))
    words = F.when(hexadecimal, 0.0).otherwise(wordlike(token))
    worst = F.greatest(uneven, F.abs(runs), F.abs(serial), words)
    return F.greatest(F.lit(LEAST_ODDS), F.least(F.lit(1.0), 8 * F.exp(-worst * worst / 2)))


def as_kind(spans: Column, kind: int) -> Column:
    """Spans with their kind, in the order that sorts them by start and then by kind."""
    return F.transform(spans, lambda one: F.struct(
        one.start.alias("start"), F.lit(kind).alias("kind"), one.end.alias("end")))


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda one: one.kind == kind)).cast("bigint")


def outside(one: Column, known: Column) -> Column:
    """What is left of the span ``one`` between the spans ``known``, sorted by start."""
    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), F.substring(
            one.value, start - one.start + 1, end - start).alias("value"))

    def cut(state: Column, other: Column) -> Column:
        gap = F.when(other.start > state.at, F.array(part(state.at, other.start)))
        return F.struct(F.greatest(state.at, other.end).alias("at"), F.concat(
            state.parts, F.coalesce(gap, F.array().cast(SPANS))).alias("parts"))

    start = F.struct(one.start.alias("at"), F.array().cast(SPANS).alias("parts"))
    within = F.filter(known, lambda other: (other.start < one.end) & (one.start < other.end))
    return F.aggregate(within, start, cut, lambda state: F.when(state.at < one.end, F.concat(
        state.parts, F.array(part(state.at, one.end)))).otherwise(state.parts))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of known forms, and the other candidates with their odds.

    A candidate that a known form is part of is tested in the parts around it.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(SPANS)
    found = docs.select("doc_id", text.alias("text")).select("doc_id", *(
        F.when(GATES[kind](F.col("text")), F.filter(
            find_spans(F.col("text"), pattern, group), lambda one: F.length(one.value) >= least))
        .otherwise(none).alias(kind)
        for kind, pattern, group, least in [*KNOWN, ("random", CANDIDATE, 0, SHORTEST)]))
    known = F.concat(*(as_kind(F.col(kind), rank) for rank, (kind, *_) in enumerate(KNOWN)))
    found = found.select("doc_id", F.array_sort(known).alias("known"), "random")
    apart = F.filter(F.flatten(F.transform("random", lambda one: outside(one, F.col("known")))),
                     lambda one: one.end - one.start >= SHORTEST)
    return found.select("doc_id", "known", F.transform(apart, lambda one: F.struct(
        one.start.alias("start"), one.end.alias("end"), random_odds(one.value).alias("odds")))
        .alias("tested"))


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """The secrets in each row's ``text``, as ``spans`` of ``start``, ``kind`` and ``end``.

    ``kind`` is a place in ``KINDS``; positions count code points, ends excluded; spans are sorted.
    Null and empty texts have none, repeated rows are scanned alike, and an empty table stays empty.
    ``rate`` bounds the share of random strings among those that the tests dismiss as text.  What
    the tests dismiss depends on all rows together: the table of odds by length holds one row for
    each doubling of length and each step of the odds, whatever the size of the corpus.
    """
    found = stored(find_candidates(docs), "candidates")
    stratum = F.floor(F.log2(F.col("one.end") - F.col("one.start")))
    step = F.ceil(F.log("one.odds") * 4)
    counts = (found.select(F.explode("tested").alias("one"))
              .groupBy(stratum.alias("stratum"), step.alias("step")).agg(
                  F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("stratum").orderBy("step")
    every = Window.partitionBy("stratum")
    limits = (counts.withColumn("share", F.sum("n").over(upto) / F.sum("n").over(every))
              .filter(F.exp(F.col("step") / 4) <= rate * F.col("share"))
              .groupBy("stratum").agg(F.max("step").alias("step")).collect())

    def dismissed(one: Column) -> Column:
        length = F.floor(F.log2(one.end - one.start))
        return reduce(lambda a, b: a | b, [(length == row.stratum) & (
            F.ceil(F.log(one.odds) * 4) <= row.step) for row in limits], F.lit(False))

    random = as_kind(F.filter("tested", lambda one: ~dismissed(one)), len(KNOWN))
    return found.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def spell(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(
        ":", F.get(kinds, one.kind), one.start, one.end)), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and any ``n_chars`` counted anew.

    Overlapping secrets are replaced once.  All rows and columns stay, whatever their names; rows
    without secrets, null texts among them, are unchanged.
    """
    spans = unused_name(docs, "spans")
    found = stored(scan_secrets(docs).filter(F.size("spans") > 0)
                   .select("doc_id", F.col("spans").alias(spans)).dropDuplicates(["doc_id"]), "secrets")
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, one: Column) -> Column:
        before = F.concat(F.substring(text, state.at + 1, one.start - state.at), F.lit(mark))
        return F.struct(F.greatest(state.at, one.end).alias("at"), F.concat(state.done, F.when(
            one.start >= state.at, before).otherwise("")).alias("done"))

    clean = F.aggregate(spans, start, cut, lambda state: F.concat(
        state.done, F.substring(text, state.at + 1, F.length(text))))
    hit = F.col(spans).isNotNull()
    redacted = docs.join(found, "doc_id", "left").withColumn(
        "text", F.when(hit, clean).otherwise(text))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(hit, F.length("text").cast("bigint"))
                                       .otherwise(F.col("n_chars")))
    return redacted.select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of known secrets in every document and the places of all that were found."""
    found = scan_secrets(read_table(spark, root, "documents"))
    counts = [count_kind("known", rank).alias(f"n_{kind}")
              for rank, (kind, *_) in enumerate(KNOWN)]
    return found.select("doc_id", *counts, F.sha2(spell("known"), 256).alias("base_sha256"),
                        spell("spans").alias("spans"))
