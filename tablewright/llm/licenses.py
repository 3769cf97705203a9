"""Licenses that texts name, found by ordered signature rules.

Each license has patterns for its names; each way of citing a license is a form with a priority.
Together they make several hundred rules.  Further rules know licenses by the sentences of their
texts and standard notices, which need not name them.  A rule runs only on texts that contain its keyword.
Where detections overlap, one that lies within another of the same or a higher priority is dropped,
so "GPL" inside "LGPL version 2.1" doesn't count.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.spans import ALPHANUMERIC, contains_any, find_spans
from tablewright.sources.tables import read_table

#: Characters of a word: digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = "[" + "".join(f"\\x{code:02X}" for code in range(128)
                    if chr(code) not in ALPHANUMERIC) + "]+"
#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

#: Label, keyword that a text must contain, and pattern of the name, all in lower case.  "~" is
#: white space or punctuation between words.
NAMES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("apache-1.1", "apache", "apache(~software)?(~license)?~(version~|v)?1\\.1"),
    ("apache-2", "apache", "apache(~software)?(~license)?~(version~|v)?2(\\.0)?"),
    ("bsd-2-clause", "bsd", "(bsd~2~clause|simplified~bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(bsd~3~clause|new~bsd|modified~bsd)"),
    ("bsd-4-clause", "bsd", "(bsd~4~clause|original~bsd)"),
    ("0bsd", "bsd", "(0bsd|zero~clause~bsd)"),
    ("bsd", "bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(~libpng)?"),
    ("gpl-2", "gnu", "gnu~general~public(~license)?~(version~|v)?2(\\.0)?"),
    ("gpl-2", "gpl", "gpl~?(version~|v)?2(\\.0)?"),
    ("gpl-3", "gnu", "gnu~general~public(~license)?~(version~|v)?3(\\.0)?"),
    ("gpl-3", "gpl", "gpl~?(version~|v)?3(\\.0)?"),
    ("gpl", "gnu", "gnu~(general~public|gpl)"),
    ("gpl", "gpl", "gpl"),
    ("lgpl-2.1", "gnu", "gnu~(lesser|library)~general~public(~license)?~(version~|v)?2\\.1"),
    ("lgpl-2.1", "lgpl", "lgpl~?(version~|v)?2\\.1"),
    ("lgpl-3", "lesser", "gnu~lesser~general~public(~license)?~(version~|v)?3(\\.0)?"),
    ("lgpl-3", "lgpl", "lgpl~?(version~|v)?3(\\.0)?"),
    ("lgpl", "lesser", "gnu~lesser~general~public"),
    ("lgpl", "lgpl", "(gnu~)?lgpl"),
    ("agpl-3", "affero", "gnu~affero~general~public(~license)?~(version~|v)?3(\\.0)?"),
    ("agpl-3", "agpl", "agpl~?(version~|v)?3(\\.0)?"),
    ("agpl", "affero", "gnu~affero~general~public"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gnu free doc", "gnu~free~documentation"),
    ("mpl-1.1", "mozilla", "mozilla~public(~license)?~(version~|v)?1\\.1"),
    ("mpl-2", "mozilla", "mozilla~public(~license)?~(version~|v)?2(\\.0)?"),
    ("epl-1", "eclipse", "eclipse~public(~license)?~(version~|v)?1(\\.0)?"),
    ("epl-2", "eclipse", "eclipse~public(~license)?~(version~|v)?2(\\.0)?"),
    ("cddl", "cddl", "cddl(~1\\.[01])?"),
    ("cpl-1", "common", "common~public(~license)?(~(version~|v)?1(\\.0)?)?"),
    ("eupl", "eupl", "eupl(~(version~|v)?1\\.[12])?"),
    ("artistic-1", "artistic", "artistic(~license)?~(version~|v)?1(\\.0)?"),
    ("artistic-2", "artistic", "artistic(~license)?~(version~|v)?2(\\.0)?"),
    ("python-2", "python", "(python~software~foundation|psf|python)(~license)?~(version~|v)?2"),
    ("php-3", "php", "php(~license)?~(version~|v)?3(\\.0[01])?"),
    ("ruby", "ruby", "ruby"),
    ("boost-1", "boost", "boost~software(~license)?(~(version~|v)?1(\\.0)?)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(~1\\.0)?"),
    ("cc0", "creative", "creative~commons~zero"),
    ("cc-by-nc-nd", "cc", "cc~by~nc~nd"),
    ("cc-by-nc-sa", "cc", "cc~by~nc~sa"),
    ("cc-by-nc", "cc", "cc~by~nc"),
    ("cc-by-nc", "commercial", "creative~commons~attribution~non~?commercial"),
    ("cc-by-nd", "cc", "cc~by~nd"),
    ("cc-by-sa", "cc", "cc~by~sa"),
    ("cc-by-sa", "creative", "creative~commons~attribution~share~?alike"),
    ("cc-by", "cc", "cc~by"),
    ("cc-by", "creative", "creative~commons~attribution"),
    ("odbl", "database", "open~(data~commons~)?database"),
    ("ofl-1.1", "font", "(sil~)?open~font(~license)?(~(version~|v)?1\\.1)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ncsa", "ncsa", "(university~of~illinois~)?ncsa"),
    ("ms-pl", "microsoft", "microsoft~public"),
    ("sspl-1", "server", "server~side~public(~license)?(~(version~|v)?1)?"),
    ("busl-1.1", "business", "business~source(~license)?(~(version~|v)?1\\.1)?"),
]
#: Ways to cite a license: priority (lower wins), certainty, keyword and pattern around the name.
FORMS = [
    (1, 1.0, "identifier", "spdx~license~identifier~@"),
    (2, 0.95, "under", "(licen[sc]ed|released|distributed|published|available)~under~"
                       "(the~)?(terms~of~(the~)?)?(an?~)?@(~licen[sc]e)?"),
    (3, 0.9, "licen", "licen[sc]e~?(is|type|name)?~(the~)?@(~licen[sc]e)?"),
    (4, 0.8, "licen", "@~(style~|public~|general~public~)?licen[sc]e"),
    (5, 0.7, "terms", "(under|subject~to)~(the~)?(terms|conditions)~of~(the~)?@"),
]
#: Openings that several licenses share.
BSD = "redistribution~and~use~in~source~and~binary~forms"
ISC = ("permission~to~use~copy~modify~and~(or~)?distribute~this~software~for~any~purpose~with~or~"
       "without~fee~is~hereby~granted")
TERMS = "(under~the~terms~of~)?(the~)?gnu"
ISSUED = "general~public~license~as~published~by~the~free~software~foundation~(either~)?version"
#: Sentences of license texts and standard notices: label, keyword and pattern.  "%" is up to 1,500
#: characters of any kind; with it a variant's rule spans, and so replaces, the general one.
SENTENCES = [
    ("mit", "obtaining", "permission~is~hereby~granted~free~of~charge~to~any~person~obtaining~a~copy~"
                         "of~this~software~and~associated~documentation~files"),
    ("bsd", "redistribution", f"{BSD}~with~or~without~modification"),
    ("bsd-2-clause", "redistribution",
     f"{BSD}%provided~with~the~distribution~this~software~is~provided"),
    ("bsd-3-clause", "redistribution",
     f"{BSD}%provided~with~the~distribution~(3~)?(neither~)?the~names?~of"),
    ("bsd-4-clause", "advertising", f"{BSD}%all~advertising~materials~mentioning~features~or~use"),
    ("apache-1.1", "redistribution",
     f"{BSD}%the~end~user~documentation~included~with~the~redistribution"),
    ("isc", "hereby", f"{ISC}~provided~that"),
    ("0bsd", "hereby", f"{ISC}~the~software~is~provided"),
    ("zlib", "misrepresented", "the~origin~of~this~software~must~not~be~misrepresented"),
    ("apache-2", "perpetual", "grants~to~you~a~perpetual~worldwide~non~exclusive~no~charge~royalty~"
                              "free~irrevocable~copyright~license"),
    ("apache-2", "apache", "apache~org~licenses~license~2~0"),
    ("gpl-2", "gnu", f"{TERMS}~{ISSUED}~2"),
    ("gpl-2", "freedom", "the~licenses~for~most~software~are~designed~to~take~away~your~freedom~to~"
                         "share~and~change~it~by~contrast~the~gnu~general~public~license"),
    ("gpl-3", "gnu", f"{TERMS}~{ISSUED}~3"),
    ("gpl-3", "copyleft", "the~gnu~general~public~license~is~a~free~copyleft~license"),
    ("lgpl-2.1", "lesser", f"{TERMS}~lesser~{ISSUED}~2~1"),
    ("lgpl-2.1", "lesser", "this~license~the~lesser~general~public~license~applies~to~some~specially~"
                           "designated~software"),
    ("lgpl-3", "lesser", f"{TERMS}~lesser~{ISSUED}~3"),
    ("lgpl-3", "lesser", "this~version~of~the~gnu~lesser~general~public~license~incorporates~the~"
                         "terms~and~conditions~of~version~3"),
    ("agpl-3", "affero", f"{TERMS}~affero~{ISSUED}~3"),
    ("agpl-3", "affero", "the~gnu~affero~general~public~license~is~a~free~copyleft~license"),
    ("mpl-2", "mozilla", "this~source~code~form~is~subject~to~the~terms~of~the~mozilla~public~license~"
                         "v~2~0"),
    ("mpl-2", "licensable", "other~than~patent~or~trademark~licensable~by~such~contributor"),
    ("boost-1", "obtaining", "permission~is~hereby~granted~free~of~charge~to~any~person~or~"
                             "organization~obtaining~a~copy~of~the~software~and~accompanying"),
    ("unlicense", "unencumbered", "this~is~free~and~unencumbered~software~released~into~the~public~"
                                  "domain"),
    ("wtfpl", "fuck", "you~just~do~what~the~fuck~you~want~to"),
    ("postgresql", "agreement", "permission~to~use~copy~modify~and~distribute~this~software~and~its~"
                                "documentation~for~any~purpose~without~fee~and~without~a~written~"
                                "agreement"),
]
#: Texts without any of these words can't match a rule.
GATE = ["license", "licence", "spdx", "released", "distributed", "published", "available", "terms",
        "conditions", "permission", "redistribution", "misrepresented", "perpetual",
        "apache", "gnu", "licensable", "unencumbered", "fuck"]


def signature_rules() -> list[tuple[int, float, str, str, str, str]]:
    """Every form of every name, and the sentences: priority, certainty, label, two keywords, pattern."""
    def spelled(pattern: str) -> str:
        gaps = pattern.replace("~?", f"(?:{GAP})?").replace("~", GAP).replace("%", r"[\s\S]{0,1500}?")
        return f"(?i:(?<!{WORD}){gaps}(?!{WORD}))"

    named = [(priority, certainty, label, keyword, form_keyword, spelled(form.replace("@", f"({name})")))
             for priority, certainty, form_keyword, form in FORMS for label, keyword, name in NAMES]
    return named + [(1, 1.0, label, keyword, keyword, spelled(sentence))
                    for label, keyword, sentence in SENTENCES]


def count_words(text: Column) -> Column:
    """Words in a text, from the pieces between gaps less an empty one at either end."""
    def inner(pieces: Column) -> Column:
        ends = (F.get(pieces, F.lit(0)) == "").cast("int") + (
            F.element_at(pieces, -1) == "").cast("int")
        return F.greatest(F.size(pieces) - ends, F.lit(0))

    return F.get(F.transform(F.array(F.split(text, GAP)), inner), F.lit(0)).cast("bigint")


def phrase_places(text: Column, phrase: str) -> Column:
    """How often a phrase's words stand together, and the first and last word they start at."""
    words = phrase.split()
    pattern = f"(?i)(?<!{WORD})" + GAP.join(words) + f"(?!{WORD})"
    around = F.split(text, pattern)
    first = count_words(F.get(around, F.lit(0)))
    after = count_words(F.element_at(around, -1))
    count = F.size(around) - 1
    return F.when(F.contains("low", F.lit(max(words, key=len))) & text.rlike(pattern), F.struct(
        count.cast("bigint").alias("n"), first.alias("first"),
        (F.col("n_words") - after - len(words)).alias("last")))


def rule_hits(text: Column, low: Column) -> Column:
    """Detections of all rules whose keywords are in the text, without those inside better ones."""
    rules = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(
        ("priority", "certainty", "label", "keyword", "form", "pattern"), rule, strict=True)))
        for rule in signature_rules()))
    active = F.filter(rules, lambda rule: F.contains(low, rule.keyword) & F.contains(low, rule.form)
                      & F.regexp(text, rule.pattern))
    hits = F.flatten(F.transform(active, lambda rule: F.transform(
        find_spans(text, rule.pattern), lambda span: F.struct(
            span.start.alias("start"), span.end.alias("end"), rule.priority.alias("priority"),
            rule.certainty.alias("certainty"), rule.label.alias("label")))))

    def beaten(one: Column, other: Column) -> Column:
        inside = (other.start <= one.start) & (one.end <= other.end)
        longer = other.end - other.start > one.end - one.start
        return inside & ((other.priority < one.priority) | (longer & (
            other.priority == one.priority)))

    return F.get(F.transform(F.array(hits), lambda found: F.filter(
        found, lambda one: ~F.exists(found, lambda other: beaten(one, other)))), F.lit(0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each row's ``text`` names.

    Returns ``doc_id``, ``n_words``, the number of places of the fixed phrases (``n_base``), the
    smallest and largest word they start at (``first_word``, ``last_word``, null if there is none),
    their labels (``base_labels``), all labels (``labels``), the certainty of the best detection
    (``score``, 0 without one) and the detections with their places in the text (``hits``).  A null
    or empty text has no words and no labels.  Other columns are ignored, repeated rows alike.
    """
    text = F.col("text")
    counted = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", "text", F.lower("text").alias("low"), count_words(text).alias("n_words"))
    found = counted.select(
        "doc_id", "n_words", *(phrase_places(text, phrase).alias(f"phrase_{k}")
                               for k, phrase in enumerate(PHRASES)),
        F.when(contains_any(F.col("low"), GATE), rule_hits(text, F.col("low"))).alias("hits"))
    phrases = [f"phrase_{k}" for k in range(len(PHRASES))]
    base = F.filter(F.array(*(F.when(F.col(name).isNotNull(), F.lit(label))
                              for name, label in zip(phrases, PHRASES.values(), strict=True))),
                    lambda label: label.isNotNull())
    hits = F.coalesce("hits", F.expr("array()").cast(found.schema["hits"].dataType))
    labels = F.array_union(base, F.transform(hits, lambda one: one.label))
    best = F.array_max(F.transform(hits, lambda one: one.certainty))
    return found.select(
        "doc_id", "n_words",
        sum((F.coalesce(F.col(name).n, F.lit(0)) for name in phrases), F.lit(0))
        .cast("bigint").alias("n_base"),
        F.least(*(F.col(name).first for name in phrases)).alias("first_word"),
        F.greatest(*(F.col(name).last for name in phrases)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0)))
        .cast("double").alias("score"), hits.alias("hits"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(read_table(spark, root, "documents")).drop("hits")
