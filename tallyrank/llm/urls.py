"""URL filtering: block and allow rules, and gradient-boosted trees for all other URLs.

URLs that a rule judges are the labelled examples. From them the trees learn
how URLs to block look: lengths, depth, digits, entropy, parameters, and how
often URLs with the same host ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

#: (verdict, host and path prefix)
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
MAX_EXAMPLES = 20_000
FEATURES = ["length", "host_length", "host_labels", "depth", "parameters", "digit_ratio", "mark_ratio", "entropy", "ending_blocked", "ending_seen"]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host with A-Z lower-cased, and path; both empty for a null or a text without `://`."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _PARTS, 2)


def matching_rule(host: F.Column, path: F.Column, rules: list[tuple[str, str]]) -> F.Column:
    """(verdict, rule) of the longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        domain, slash, prefix = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + prefix), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def _share(url: F.Column, pattern: str) -> F.Column:
    return F.length(F.regexp_replace(url, pattern, "")) / F.greatest(F.length(url), F.lit(1))


def lexical_features(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, host, path) with what its URL looks like, and `ending`, the last label of its host."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return pages.withColumns(
        {
            "ending": F.substring_index("host", ".", -1),
            "length": F.length(url),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
            "parameters": F.size(F.split(url, "[?&]")) - 1,
            "digit_ratio": _share(url, "[^0-9]"),
            "mark_ratio": _share(url, "[a-zA-Z0-9]"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
        }
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Per row of `pages`: page_id, host, path, rule and verdict.

    The trees are fitted on at most `max_examples` URLs that rules judge,
    chosen by a hash; statistics of host endings come from all of them. If
    rules judge no URL or all alike, URLs without a rule are allowed.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = lexical_features(judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = (F.col("found.verdict") == "block").cast("double")
    endings = stored(judged.where("found is not null").groupBy("ending").agg(F.avg(blocked).alias("ending_blocked"), F.count("*").cast("double").alias("ending_seen")))
    rows = stored(judged.join(endings, "ending", "left").fillna({"ending_blocked": 0.5, "ending_seen": 0.0}).withColumn("label", blocked))
    order = F.xxhash64("url", "page_id")
    examples = rows.where("found is not null").orderBy(order).limit(max_examples).select("label", *FEATURES)
    result = ["page_id", "host", "path", F.col("found.rule").alias("rule")]
    examples = stored(examples.coalesce(1))
    if examples.select("label").distinct().count() < 2:
        return rows.select(*result, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(assemble.transform(examples))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return trees.transform(assemble.transform(rows)).select(*result, F.coalesce("found.verdict", guess).alias("verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict on the URL of every row of `pages`."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
