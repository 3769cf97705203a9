"""Line-first cleaning: bad lines go, and then documents that lost too much of their text.

A line fails if it isn't a sentence, is a row of links, is site boilerplate, is mostly symbols, or
repeats an earlier line.  Everything is built-in functions over single rows, so the scan needs no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.spans import contains_any
from tablewright.sources.tables import read_table

#: Words end at ASCII white space.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
#: A line is a sentence if it ends in one of these, closing quotes and brackets aside.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
#: Separators between links.  A line with three or more, one for every five words, is navigation.
SEPARATORS = [" | ", " > ", " » ", " · ", " • ", " / "]
#: What sites say around their texts, in lower case.
BOILERPLATE = [
    # English
    "accept cookies", "accept all cookies", "we use cookies", "enable javascript",
    "privacy policy", "terms of use", "terms of service", "all rights reserved",
    "sign up for our", "subscribe to our", "click here to", "back to top", "skip to content",
    "skip to main content",
    # German
    "cookies akzeptieren", "cookies zustimmen", "wir verwenden cookies", "wir nutzen cookies",
    "javascript aktivieren", "aktivieren sie javascript", "datenschutzerklärung",
    "nutzungsbedingungen", "alle rechte vorbehalten", "newsletter abonnieren",
    "abonnieren sie unseren", "klicken sie hier", "zurück nach oben", "zum seitenanfang",
    "zum inhalt springen", "direkt zum inhalt",
    # French
    "accepter les cookies", "accepter tous les cookies", "nous utilisons des cookies",
    "activer javascript", "politique de confidentialité", "conditions d'utilisation",
    "conditions d’utilisation", "mentions légales", "tous droits réservés", "abonnez-vous à notre",
    "inscrivez-vous à notre", "cliquez ici pour", "retour en haut", "aller au contenu",
    # Spanish
    "aceptar cookies", "aceptar las cookies", "aceptar todas las cookies", "utilizamos cookies",
    "usamos cookies", "habilitar javascript", "política de privacidad", "términos de uso",
    "condiciones de uso", "aviso legal", "todos los derechos reservados", "suscríbete a nuestr",
    "suscríbase a nuestr", "haga clic aquí", "haz clic aquí", "volver arriba",
    "saltar al contenido", "ir al contenido",
]


def bad_line(line: Column) -> Column:
    """Whether a line breaks one of the rules."""
    words = F.size(F.split(line, " "))
    links = sum(((F.length(line) - F.length(F.replace(line, F.lit(mark), F.lit(""))))
                 / len(mark) for mark in SEPARATORS), F.lit(0))
    return (~F.substring(line, -8, 8).rlike(SENTENCE_END)
            | (contains_any(line, SEPARATORS) & (links >= 3) & (links * 5 >= words))
            | ((F.length(line) < 300) & F.exists(F.array(F.lower(line)),
                                                 lambda low: contains_any(low, BOILERPLATE)))
            | (line.rlike(SYMBOL) & (F.regexp_count(line, F.lit(SYMBOL)) * 5 > words * 2)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more."""
    def windows(one: Column) -> Column:
        """Hashes of three neighbours each, from the hashes of single words."""
        count = F.greatest(F.size(one) - 2, F.lit(0))
        first, second, third = (F.slice(one, F.lit(k), count) for k in (1, 2, 3))
        return F.zip_with(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)), third,
                          lambda a, b: F.xxhash64(a, b))

    def again(ordered: Column) -> Column:
        """Places of the windows that stand beside an equal one in the sorted list."""
        return F.array_sort(F.filter(F.transform(ordered, lambda one, k: F.when(
            (one.window == F.get(ordered, k + 1).window)
            | ((k > 0) & (one.window == F.get(ordered, F.greatest(k - 1, F.lit(0))).window)),
            one.at)), lambda at: at.isNotNull()))

    def covered(places: Column) -> Column:
        """Words under windows that start at these places."""
        return F.aggregate(F.transform(places, lambda at, k: F.least(
            F.coalesce(F.get(places, k + 1) - at, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, n: total + n)

    def bind(value: Column, use) -> Column:
        """``use(value)``, with ``value`` computed once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    single = F.transform(words, lambda word: F.xxhash64(word))
    return bind(bind(single, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(bind(
            F.sort_array(F.transform(found, lambda window, k: F.struct(
                window.alias("window"), k.alias("at")))),
            lambda ordered: bind(again(ordered), covered))))


def clean_lines(docs: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Clean each row's ``text`` and say whether the row is worth keeping.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the whole text; ``base_failed`` for texts under 50 words or with more than
    half their words in repeated three-word windows; ``kept``, false for those and for texts that
    keep less than ``least_kept`` of the characters of their distinct lines; and ``clean_text``.  A
    null text counts as empty, and so fails.  Repeated rows are judged alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    judged = parts.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.length(F.array_join(F.array_distinct("lines"), "\n")).alias("before"),
        F.array_join(F.filter(F.array_distinct("lines"), lambda line: ~bad_line(line)), "\n")
        .alias("clean_text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.length("clean_text") >= least_kept * F.col("before"))).alias("kept"),
        "clean_text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it passes the line rules."""
    return clean_lines(read_table(spark, root, "documents")).withColumn(
        "clean_chars", F.length("clean_text")).drop("clean_text")
