"""URL verdicts by host and path rules, and by a logistic regression for all other URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.llm.documents import table
from gtmforge.session import without_summary

# Verdict, host with its subdomains, and the beginning of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Hosts and paths for training: 1 for sites not wanted in a corpus.
LABELLED_URLS = (
    (1, "www.casino-royal.example", "/slots/bonus"),
    (1, "casino-jackpot.example", "/en/12"),
    (1, "play-casino-win.example", "/en/77.html"),
    (1, "best-bets.example", "/odds/today"),
    (1, "free-bets-online.example", "/en/904"),
    (1, "poker-bets.example", "/de/bonus"),
    (1, "cheap-pills.example", "/order/now"),
    (1, "buy-cheap-meds.example", "/pills/53"),
    (1, "pills-online.example", "/fr/88"),
    (1, "adult-videos.example", "/en/cams"),
    (1, "www.adult-xxx.example", "/de/31"),
    (1, "hot-adult-x.example", "/es/9"),
    (1, "ads-server.example", "/click"),
    (1, "track-ads.example", "/pixel/45"),
    (1, "m.ads-tracker.example", "/en/310"),
    (1, "spam-links.example", "/en/6"),
    (1, "link-farm.example", "/seo/farm"),
    (1, "best-spam-farm.example", "/fr/71.html"),
    (0, "www.townlibrary.example", "/en/catalogue"),
    (0, "blog.gardening.example", "/en/4711"),
    (0, "news.riverside.example", "/en/2024.html"),
    (0, "m.weather.example", "/de/17"),
    (0, "university.example", "/fr/cours/3"),
    (0, "docs.software.example", "/en/guide/"),
    (0, "cooking.example", "/es/recetas/8"),
    (0, "www.history.example", "/en/603"),
    (0, "blog.travelnotes.example", "/fr/5520"),
    (0, "museum.example", "/de/ausstellung"),
    (0, "science.example", "/en/papers/12"),
    (0, "m.localpaper.example", "/en/88"),
    (0, "www.school.example", "/es/240.html"),
    (0, "forum.cycling.example", "/de/932"),
    (0, "theatre.example", "/en/programme"),
    (0, "blog.astronomy.example", "/en/19"),
    (0, "www.parliament.example", "/fr/lois/77"),
    (0, "", ""),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/ ? #``, in lower case, and from there to ``? #``.

    Only A-Z are folded.  Both are empty for null and for a URL without ``://``.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_that_fits(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The ``rule`` (host and path) and ``verdict`` of the longest rule that fits, or null."""
    chosen = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def train_url_model(labelled: DataFrame, buckets: int = 4096) -> PipelineModel:
    """Logistic regression on hashed runs of three and four characters of ``host`` and ``path``.

    ``labelled`` also has ``label``, 1 for unwanted.  The model adds ``prediction``.
    """
    stages = []
    for part in ("host", "path"):
        stages.append(RegexTokenizer(inputCol=part, outputCol=f"{part}_chars", pattern="(?s).", gaps=False))
        for n in (3, 4):
            stages += [NGram(n=n, inputCol=f"{part}_chars", outputCol=f"{part}_{n}"),
                       HashingTF(numFeatures=buckets, binary=True, inputCol=f"{part}_{n}", outputCol=f"{part}_{n}_hashed")]
    hashed = [s.getOutputCol() for s in stages if isinstance(s, HashingTF)]
    return without_summary(Pipeline(stages=[*stages, VectorAssembler(inputCols=hashed, outputCol="features"),
                                            LogisticRegression(regParam=0.01, maxIter=50)]).fit(labelled))


def judge_urls(pages: DataFrame, key: str = "page_id", rules: Sequence[tuple[str, str, str]] = RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``key, url``.

    The longest rule that fits decides, else the model, which is trained on
    ``labelled`` (``label, host, path``) or a small table of this module.  Rows
    repeat as given and other columns are ignored.
    """
    spark = pages.sparkSession
    if labelled is None:
        labelled = spark.createDataFrame(LABELLED_URLS, "label int, host string, path string")
    host, path = host_and_path(F.col("url"))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return (train_url_model(labelled).transform(parts)
            .withColumn("chosen", rule_that_fits(F.col("host"), F.col("path"), rules))
            .select(key, "host", "path", "chosen.rule", F.coalesce("chosen.verdict", guess).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of every row of ``pages``."""
    return judge_urls(table(spark, folder, "pages"))
