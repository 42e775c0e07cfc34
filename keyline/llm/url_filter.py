"""Block or allow pages by their URL: by rules first, and by a learnt model where no rule fits.

Rules name a host and the beginning of a path.  URLs that a rule decides are
the labelled examples from which gradient-boosted trees learn; the trees then
judge all other URLs by lexical figures: length, depth, share of digits,
entropy, number of parameters, and how common the host's suffix is and how deep
its paths are.  No figure is made from labels.  All of it runs on Spark's own
expressions and its tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.joins import sized_broadcast

#: Rules as "host/path": (verdict); a rule fits its host, all subdomains, and paths that begin with its own.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled URLs that the trees learn from at most.
SAMPLE = 50_000
TREES, DEPTH = 12, 4
FIGURES = ["url_length", "depth", "digits", "entropy", "parameters", "suffix_share", "suffix_depth"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def entropy_of(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    sum_up = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return F.when(n > 0, sum_up).otherwise(0.0)


def judge(pages: DataFrame, rules: dict[str, str] = RULES, sample: int = SAMPLE) -> DataFrame:
    """``host``, ``path``, the fitting ``rule`` and a ``verdict`` (allow or block) for each row of ``pages``.

    A null URL, or one without ``://``, has an empty host and path.  Where the
    rules don't label URLs of both kinds there is nothing to learn, and URLs
    without a rule are allowed.  Repeated rows are judged alike; columns other
    than ``page_id`` and ``url`` are dropped.
    """
    url = F.coalesce("url", F.lit(""))
    rows = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("ruled", F.try_element_at(verdicts, F.col("rule")))
    depth = (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double")
    rows = rows.withColumns({"suffix": F.regexp_extract("host", r"([^.]*)$", 1), "depth": depth})
    totals = rows.agg(F.count("*"), F.count_if(F.col("ruled") == "block"), F.count("ruled")).first()
    suffixes = rows.groupBy("suffix").agg((F.count("*") / max(totals[0], 1)).alias("suffix_share"), F.avg("depth").alias("suffix_depth"))
    known = rows.join(sized_broadcast(suffixes), "suffix").select(
        "page_id", "url", "host", "path", "rule", "ruled", "suffix_share", "suffix_depth", "depth",
        F.length("url").cast("double").alias("url_length"),
        (F.length(F.regexp_replace("url", "[^0-9]", "")) / F.greatest(F.length("url"), F.lit(1))).alias("digits"),
        entropy_of(F.col("url")).alias("entropy"),
        F.when(F.col("url").contains("?"), F.size(F.split(F.regexp_replace("url", r"(?s)^[^?]*\?|#.*$", ""), "&"))).otherwise(0).cast("double").alias("parameters"),
    )
    if 0 < totals[1] < totals[2]:
        vectors = VectorAssembler(inputCols=FIGURES, outputCol="figures")
        examples = known.where("ruled IS NOT NULL").orderBy(F.xxhash64("url", "page_id"), "url", "page_id").limit(sample).withColumn("label", (F.col("ruled") == "block").cast("double"))
        trees = GBTClassifier(featuresCol="figures", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7)
        model = trees.fit(vectors.transform(examples).select("figures", "label").repartition(8))
        known = model.transform(vectors.transform(known))
        learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        learnt = F.lit("allow")
    return known.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the ``pages`` table."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
