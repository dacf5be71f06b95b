"""URL filter: host and path rules first, boosted trees over lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clintab.session import scratch_path

#: (verdict, host and path prefix); the longest rule that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Host name parts of site kinds that are kept out of training text; URLs are labelled by them.
UNWANTED = (
    "adult", "ads", "bet", "bets", "betting", "casino", "gambling", "lottery", "pharmacy", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx",
)
#: Labelled URLs the trees learn from, about.
TRAINING_ROWS = 20_000
_STEPS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "host_parts", "host_hyphens", "depth", "digits", "entropy", "parameters", "suffix_share"]


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The last two parts of the host."""
    return F.substring_index(host, ".", -2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the host or a parent of it and whose path begins the path; else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits)


def lexical(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url`` and ``host``, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    repeats = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    surprise = F.aggregate(repeats, F.lit(0.0), lambda total, n: total + F.when(n > 0, -n / length * F.log2(n / length)).otherwise(0.0))
    return urls.withColumns({
        "length": length.cast("double"), "host_length": F.length("host").cast("double"),
        "host_parts": count(F.col("host"), ".").cast("double"), "host_hyphens": count(F.col("host"), "-").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"),
        "digits": count(url, "0123456789") / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, surprise).otherwise(0.0), "parameters": count(url, "&=").cast("double"),
        "suffix": suffix_of(F.col("host")),
    })


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES, rows: int = TRAINING_ROWS) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    A fitting rule decides.  Otherwise trees learnt from ``labelled`` (url,
    label 1: unwanted) do; they are fitted to about ``rows`` of it, while the
    share of unwanted URLs of each host suffix comes from all of it.  If it
    holds only one kind of URL, that kind's verdict stands, and ``allow`` if it
    is empty.
    Null URLs and those without ``://`` have an empty host and path and are
    judged by the trees; repeated rows and null ids stay; other columns are ignored.
    """
    parts = lambda df: df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    asked = parts(pages.select("page_id", "url"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for verdict, text in rules for x in (text, verdict)])
    kinds = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if min(kinds.get(0, 0), kinds.get(1, 0)) == 0:
        guess = F.lit("block" if kinds.get(1) else "allow")
        return asked.withColumn("rule", rule).withColumn("verdict", F.coalesce(verdicts[F.col("rule")], guess)).select("page_id", "host", "path", "rule", "verdict")

    share = min(1.0, rows / sum(kinds.values()))
    base = kinds[1] / sum(kinds.values())
    path = scratch_path(pages.sparkSession, "suffixes")
    hosts = labelled.select(suffix_of(host_of(F.col("url"))).alias("suffix"), "label")
    hosts.groupBy("suffix").agg(((F.sum("label") + 10 * base) / (F.count("*") + 10)).alias("suffix_share")).write.parquet(path)
    suffixes = pages.sparkSession.read.parquet(path)
    sample = lexical(parts(labelled.select("url", "label").where(F.pmod(F.xxhash64("url"), F.lit(_STEPS)) < int(share * _STEPS))))
    vectors = lambda df: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.join(suffixes, "suffix", "left").fillna(base, ["suffix_share"])
    )
    trees = GBTClassifier(maxIter=10, maxDepth=3, maxBins=32, stepSize=0.3, seed=1, checkpointInterval=-1)
    model = trees.fit(vectors(sample).select("features", F.col("label").cast("double").alias("label")))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(vectors(lexical(asked))).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], guess).alias("verdict")
    )


def label_by_host(pages: DataFrame, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """url and label of each non-null URL: 1 if a part of its host is an unwanted word, else 0."""
    words = F.split(host_of(F.col("url")), "[.-]")
    return pages.where("url is not null").select("url", F.arrays_overlap(words, F.array(*map(F.lit, unwanted))).cast("int").alias("label"))
