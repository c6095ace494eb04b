"""URL verdicts: host and path rules, and gradient-boosted trees where no rule fits.

Built from Spark SQL functions and Spark ML only. The trees see lexical features of the URL, and how often
other URLs under the same domain ending are blocked among the labelled ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved
from tillroll.operators.joins import checked_broadcast

# Rules are a host and the beginning of a path; the value says what happens to URLs under it.
Rules = dict[str, str]
SAMPLE = 20_000  # labelled URLs that the trees learn from, at most
FOLDS = 5  # a URL that the trees learn from sees its ending's statistics from the other folds
FEATURES = (
    "length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters", "labels", "fragment", "secure",
    "suffix_blocked", "suffix_seen",
)


def url_host(url: str = "url") -> Column:
    """From behind the first `://` to the next `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: str = "url") -> Column:
    """From behind the host to the next `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Rules) -> Column:
    """The longest rule that fits columns `host` and `path`, or null.

    A rule fits its host and all hosts below it, on paths that begin as its own does.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        under = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting = F.when(under & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(fitting)
    return fitting


def _with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of `url`, `host` and `path`; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    letters = F.array(*(F.lit(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789-."))
    host_size = F.greatest(F.length("host"), F.lit(1))

    def surprise(letter: Column) -> Column:
        share = (F.length("host") - F.length(F.replace("host", letter, F.lit("")))) / host_size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return urls.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / size,
            "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
            "entropy": F.aggregate(letters, F.lit(0.0), lambda total, letter: total + surprise(letter)),
            "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
            "labels": F.size(F.split("host", r"\.")),
            "fragment": F.contains(url, F.lit("#")).cast("int"),
            "secure": F.startswith(url, F.lit("https:")).cast("int"),
            "suffix": F.substring_index("host", ".", -2),
        }
    )


def _vectors(urls: DataFrame, suffixes: DataFrame, keys: tuple[str, ...] = ("suffix",)) -> DataFrame:
    joined = urls.join(checked_broadcast(suffixes), list(keys), "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)


def _suffix_features(blocked: Column, seen: Column) -> tuple[Column, Column]:
    """Block rate of an ending, drawn towards one half by two imaginary URLs, and how often it is seen."""
    return ((blocked + 1) / (seen + 2)).alias("suffix_blocked"), F.log1p(seen).alias("suffix_seen")


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Trees and domain-ending statistics from `url`, `host`, `path` and `blocked` (0 or 1).

    At most `sample` URLs, picked by hash, train the trees; the statistics cover all labelled URLs. A URL's own label
    never counts in the statistics that the trees see with it, so an ending seen once tells them nothing. Without two
    kinds of labels there are no trees.
    """
    rows = _with_features(labelled).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    folds = saved(rows.groupBy("suffix", "fold").agg(F.sum("blocked").alias("blocked"), F.count("*").alias("seen")), "suffixes")
    totals = folds.groupBy("suffix").agg(F.sum("blocked").alias("all_blocked"), F.sum("seen").alias("all_seen"))
    suffixes = totals.select("suffix", *_suffix_features(F.col("all_blocked"), F.col("all_seen")))
    picked = saved(rows.orderBy(F.xxhash64("url"), "url").limit(sample), "urls")
    if picked.select("blocked").distinct().count() < 2:
        return None, suffixes
    others = _suffix_features(F.col("all_blocked") - F.col("blocked"), F.col("all_seen") - F.col("seen"))
    others = folds.join(totals, "suffix").select("suffix", "fold", *others)
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, stepSize=0.3, seed=5, cacheNodeIds=False)
    seen = _vectors(picked, others, ("suffix", "fold"))
    return trees.fit(seen.select("features", F.col("blocked").cast("double"))), suffixes


def judge_urls(pages: DataFrame, rules: Rules, sample: int = SAMPLE, examples: DataFrame | None = None) -> DataFrame:
    """Allow or block every page's `url`: by the longest fitting rule, else by the trees.

    `rules` maps rules such as `net/` or `example.com/de/` to `allow` or `block`. The trees learn from the URLs that
    rules decide and from `examples`, a table of `url` and `blocked` (0 or 1; rows with a null in either are left out). Returns `page_id`, `host`, `path`, `rule` (null if none fits), `score` (the trees' probability of
    block) and `verdict`, one row per input row. A null URL, or one without `://`, has an empty host and path and is
    judged like any other. An empty table gives no rows. Without labelled URLs of both kinds, the score is 0.5 and what no rule blocks is allowed.
    """
    verdicts = F.create_map(*(F.lit(x) for pair in sorted(rules.items()) for x in pair)) if rules else None
    urls = pages.select("page_id", "url", url_host().alias("host"), url_path().alias("path"))
    urls = urls.withColumn("rule", matching_rule(rules))
    ruled = F.get(F.array(F.lit(None).cast("string")), F.lit(0)) if verdicts is None else F.try_element_at(verdicts, F.col("rule"))
    urls = urls.withColumn("ruled", F.when(F.col("rule").isNotNull(), ruled))
    labelled = urls.where("ruled is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("int").alias("blocked"))
    if examples is not None:
        known = examples.where("url is not null and blocked is not null")
        labelled = labelled.union(known.select("url", url_host(), url_path(), F.col("blocked").cast("int")))
    trees, suffixes = train(labelled, sample)
    scored = _with_features(urls)
    if trees:
        scored = trees.transform(_vectors(scored, suffixes)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("score", F.lit(0.5))
    own = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("ruled", own).alias("verdict"))
