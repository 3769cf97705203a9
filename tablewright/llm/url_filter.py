"""Deciding by its address alone whether a page may enter the corpus.

Rules name hosts and paths that are always allowed or blocked.  Every other address is judged by a
logistic regression on the runs of characters in its host and path, hashed into a fixed number of
places, so that it knows parts of names rather than names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

#: Verdicts on hosts with their subdomains, and the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}
#: Lengths of the runs of characters, and places that they are hashed into.
RUNS, PLACES = (2, 3), 1 << 16
#: Weight of the penalty on large coefficients.
PENALTY = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path starts ``path``.

    Returns a struct of ``rule`` and ``verdict``, null if none fits.
    """
    choices = []
    for rule in sorted(rules, key=lambda one: (-len(one), one)):
        name, slash, start = rule.partition("/")
        choices.append(F.when(((host == name) | host.endswith("." + name))
                              & path.startswith(slash + start),
                              F.struct(F.lit(rule).alias("rule"),
                                       F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``runs``: the runs of characters of host and path, told apart by their first letter."""
    def runs(text: Column, mark: str, length: int) -> Column:
        found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))
        return F.transform(found, lambda run: F.concat(F.lit(mark), run))

    host, path = F.concat(F.lit("."), "host", F.lit("/")), F.translate("path", UPPER, LOWER)
    parts = [runs(text, mark, length) for text, mark in ((host, "h"), (path, "p"))
             for length in RUNS]
    return urls.withColumn("runs", F.concat(*parts))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the regression to ``labelled``, a small table of ``url`` and ``verdict``.

    Verdicts are ``allow`` and ``block``; rows with others, or without an address, are ignored.
    """
    rows = with_features(labelled.filter(F.col("verdict").isin("allow", "block")).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        (F.col("verdict") == "block").cast("double").alias("blocked")).filter("host <> ''"))
    hashing = HashingTF(inputCol="runs", outputCol="places", numFeatures=PLACES, binary=True)
    regression = LogisticRegression(featuresCol="places", labelCol="blocked", regParam=PENALTY,
                                    standardization=False, probabilityCol="odds")
    return PipelineModel([hashing, regression.fit(hashing.transform(rows.coalesce(1)))])


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES,
               least: float = 0.5) -> DataFrame:
    """Whether each row of ``pages`` (``page_id``, ``url``) may enter the corpus.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or null), ``verdict``
    (the rule's; without one ``block`` if ``score`` is ``least`` or more, else ``allow``) and
    ``score`` (how likely the model finds it that the page should be blocked).  A url that is null
    or has no ``://`` has an empty host and path and is judged by how common blocked urls are in
    ``labelled``.  Repeated rows are judged alike; other columns are ignored; an empty table stays
    empty.  ``rules`` is meant for up to a few hundred entries.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
    scored = train_url_model(labelled).transform(with_features(parts)).withColumn(
        "score", F.get(vector_to_array("odds"), F.lit(1)))
    guess = F.when(F.col("score") >= least, "block").otherwise("allow")
    return scored.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", guess).alias("verdict"),
        "score")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of addresses with their verdicts; the hosts are made up."""
    lines = Path(__file__).with_name("labelled_urls.txt").read_text().splitlines()
    return spark.createDataFrame([line.split(" ", 1) for line in lines], "verdict string, url string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may enter the corpus, by rules and by a model of their addresses."""
    return judge_urls(read_table(spark, root, "pages"), labelled_urls(spark))
