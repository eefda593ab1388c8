"""Allowing or blocking URLs by rules for hosts and paths, and by a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# Rule -> verdict. A rule is a host and the start of a path; it holds for all
# subdomains of the host, and the longest that fits a URL decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Kinds of hosts that a crawl for training text leaves out, and kinds that it wants.
BLOCKED_URLS = """
http://cheap-pills.test/order https://www.pills-online.test/en/buy http://discount-pharmacy.test/viagra
https://casino-win.test/en/play http://www.best-casino.test/bonus https://online-casino.test/slots
http://free-bets.test/odds https://sports-bets.test/today http://poker-win.test/table/1
http://spam-farm.test/en/1 https://www.link-farm.test/seo http://seo-spam.test/backlinks
https://ads-track.test/click?id=1 http://ad-tracker.test/pixel https://www.popup-ads.test/banner
http://adult-x.test/video https://xxx-videos.test/free http://www.adult-cams.test/live
https://free-crack.test/keygen http://warez-download.test/serial https://payday-loans.test/apply
""".split()
ALLOWED_URLS = """
https://www.city-news.test/en/2020/05/story http://news.harbour.test/world/article https://blog.gardener.test/roses
https://en.encyclopedia.test/wiki/Ocean http://library.university.test/catalogue/12 https://docs.software.test/guide/install
http://www.museum.test/exhibitions https://weather.test/forecast/north http://m.recipes.test/fr/soup.html
https://journal.science.test/papers/77 http://www.school.test/history https://forum.cycling.test/thread/310
https://blog.traveller.test/es/madrid http://history.test/de/berlin https://www.theatre.test/en/season
http://parliament.test/debates/4 https://stories.test/en/250.html http://research.institute.test/report
https://www.orchestra.test/concerts http://maps.test/rivers https://magazine.test/issue/9/
""".split()
NGRAM_SIZES = (3, 4)
FEATURES = 1 << 14
# Half of the labelled URLs are blocked, but few of a crawl's should be: the model
# blocks only from this chance on.
BLOCK_FROM = 0.8


def url_host(url: str | Column = "url") -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    rest = _after_scheme(url)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    """Empty for null and where there is no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        same = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds ``_features``, the hashed n-grams of ``host`` and ``path``."""
    letters = F.split(F.concat(F.lit("^"), "host", F.lower("path"), F.lit("$")), "")
    known = urls.withColumn("_letters", F.filter(letters, lambda c: c != ""))

    def of_size(size: int) -> Column:
        starts = F.slice("_letters", 1, F.greatest(F.size("_letters") - size + 1, F.lit(0)))
        letter = lambda i: F.element_at("_letters", i)
        return F.transform(starts, lambda _, i: F.concat(*(letter(i + k) for k in range(1, size + 1))))

    ngrams = F.concat(*map(of_size, NGRAM_SIZES))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_features")
    return hashing.transform(known.withColumn("_ngrams", ngrams)).drop("_letters", "_ngrams")


def learn_urls(labelled: DataFrame) -> LogisticRegressionModel:
    """A model of ``labelled`` (url, blocked 0 or 1), a small table with both labels."""
    split = labelled.select(url_host().alias("host"), url_path().alias("path"), F.col("blocked").cast("double"))
    fit = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.01, maxIter=50, threshold=BLOCK_FROM)
    return fit.fit(_with_features(split))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that the library brings."""
    rows = [(url, 1) for url in BLOCKED_URLS] + [(url, 0) for url in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for each of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null if none fits) and verdict, ``allow``
    or ``block``: the rule's or else the model's. Null URLs and those without
    ``://`` have an empty host and path, which no rule fits.
    """
    split = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = reduce(
        lambda column, rule: column.when(F.col("rule") == rule, rules[rule]), rules, F.when(F.lit(False), "")
    )
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    judged = model.setPredictionCol("_blocked").transform(_with_features(ruled))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts, learned).alias("verdict"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, base_dir, "pages"), learn_urls(labelled_urls(spark)))
