"""Allow or block web addresses by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path. All of
it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path prefix)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Addresses to learn from, invented for this purpose: gambling, adult, pharmacy, malware and
# link-farm sites on one side, ordinary sites of several languages on the other.
BLOCKED_URLS = """
http://casino-royal.example/slots/42
https://www.casino-bonus.example/en/win
http://m.online-casino.example/jackpot
https://casino-win-big.example/12
http://best-casino-games.example/roulette.html
https://casino-winners.example/en/77/
http://blog.casino-tricks.example/de/5
https://www.winbig-slots.example/free-spins
http://poker-win.example/bonus?ref=1
https://live-poker-room.example/en/903
http://bet-now.example/odds
http://free-bets-today.example/en/18
https://best-bets.example/free
https://sports-betting-win.example/en/12
http://lotto-win.example/tickets/8
https://xxx-videos.example/watch/99
http://hot-sex-cams.example/en/31
https://www.porn-tube.example/v/123
http://adult-dating-xxx.example/join
https://free-porn-pics.example/gallery
http://cheap-viagra.example/order
https://buy-viagra-cialis.example/en/4
http://pills-pharmacy-discount.example/cart
https://replica-watches-cheap.example/rolex
http://free-money-fast.example/claim
https://get-rich-quick.example/start
http://crypto-doubler.example/deposit
https://payday-loans-instant.example/apply
http://download-crack-keygen.example/setup.exe
https://warez-torrent.example/get/77
http://free-iphone-winner.example/claim-prize
https://prize-winner-claim.example/en/5
http://seo-backlinks-cheap.example/buy
https://click-here-win.example/prize
http://www.casino-win.example/en/100
https://m.casino-slots-win.example/fr/200/
http://jackpot-casino.example/es/300.html
https://xxx-casino.example/en/400#top
""".split()
ALLOWED_URLS = """
https://www.library.example/en/catalogue/42
http://city-museum.example/visit
https://news.example/en/2024/politics
http://blog.gardening.example/tomatoes
https://docs.software.example/reference/api.html
http://m.weather.example/de/berlin
https://university.example/research/physics
http://www.recipes.example/soup/12
https://theatre.example/fr/programme
http://history.example/es/siglo/19
https://kids-science.example/volcano
http://forum.cycling.example/thread/991
https://www.hospital.example/departments
http://trains.example/timetable?from=a
https://maps.example/en/route/7
http://encyclopedia.example/en/1299/
https://open-data.example/tables/33
http://parliament.example/en/debates/5155
https://school.example/de/7694/
http://blog.thinker.example/en/3265
https://thorn.example/en/4205#top
http://tinner.example/en/7817?utm_source=feed
https://www.northern.example/en/9623
http://m.thatch.example/fr/5912.html
https://blog.lantern.example/de/64
http://ontario.example/en/3757
https://www.readings.example/fr/3979?page=2&ref=x
http://therein.example/es/5340
https://stationery.example/en/4752/
http://www.handbook.example/en/312.html
https://m.tithe.example/de/7167
http://nation.example/fr/6380/
https://anthem.example/en/1675/
http://reading-room.example/en/578
https://blog.motion.example/en/669#top
http://m.feather.example/en/6158/
https://www.whither.example/fr/7605
http://render.example/en/4803
https://edition.example/en/8085.html
http://blog.shadow.example/es/27
""".split()


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty where it has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    def first_fit(result) -> Column:
        fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(result(v, h, p)))
                for v, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    return first_fit(lambda v, h, p: h + p), first_fit(lambda v, h, p: v)


def with_grams(df: DataFrame, host: str, path: str, out: str, sizes=(3, 4)) -> DataFrame:
    """Add the distinct character n-grams of host and path, marked by where they occur.

    Digits count as one symbol, so that page numbers don't act as features.
    """
    def grams(column: str, mark: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(F.col(column), "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))

    return df.withColumn(out, F.array_distinct(F.concat(
        *[grams(column, mark, n) for column, mark in ((host, "h"), (path, "p")) for n in sizes])))


def train(spark: SparkSession, blocked=BLOCKED_URLS, allowed=ALLOWED_URLS, features: int = 4096) -> PipelineModel:
    """Fit the classifier on a small table of labelled addresses."""
    rows = [(u, 1.0) for u in blocked] + [(u, 0.0) for u in allowed]
    urls = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    host, path = parts(F.col("url"))
    urls = with_grams(urls.select("label", host.alias("host"), path.alias("path")), "host", "path", "url_grams")
    hashing = HashingTF(inputCol="url_grams", outputCol="url_vector", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="url_vector", labelCol="label", regParam=0.02, maxIter=50,
                               probabilityCol="url_chance", rawPredictionCol="url_raw",
                               predictionCol="url_class").fit(hashing.transform(urls))
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, rules=RULES, threshold: float = 0.5, model: PipelineModel | None = None) -> DataFrame:
    """Judge the ``url`` of each page: page_id, host, path, rule, verdict, score.

    ``rule`` is the longest fitting rule (host and path prefix), else null; ``verdict`` is that
    rule's, else ``block`` where the classifier's ``score`` reaches ``threshold``. An address that
    is null or has no ``://`` has an empty host and path, and is allowed. Repeated rows give
    repeated results; other columns of ``pages`` aren't read.
    """
    host, path = parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    scored = (model or train(pages.sparkSession)).transform(with_grams(urls, "host", "path", "url_grams"))
    score = F.when((F.col("host") == "") & (F.col("path") == ""), F.lit(0.0)) \
        .otherwise(vector_to_array("url_chance")[1])
    return (scored.withColumn("score", score)
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") >= threshold, "block").otherwise("allow"))
                    .alias("verdict"), "score"))
