"""Judging urls: host and path rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed character trigrams of host and
path, fitted to a small labelled table.  Features and scores are SQL expressions;
only the labelled table's few rows are read back to fit the weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash slots of the trigrams; the model is one weight for each.
SLOTS = 2048


class Rule(NamedTuple):
    """Urls on ``host`` or a subdomain whose path starts with ``path`` get ``verdict``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Hosts and paths made up for training: what a crawl for text would keep out, and what it would read.
BLOCKED_URLS = """
casino-royal-bonus.example/play casino-slots.example/bonus/free-spins bestcasino777.example/poker online-poker.example/casino/bonus
sportbet24.example/betting/odds betting-tips.example/bet/today free-slots.example/jackpot jackpot-win.example/claim-prize
xxx-videos.example/watch adult-cams.example/live/xxx hot-sex-chat.example/adult pornhd.example/xxx/free sexcams.example/girls
cheap-viagra.example/buy/pills pharma-pills.example/order/cheap-cialis buy-pills-online.example/viagra
ads-track.example/click?id banner-ads.example/track/pixel adserver.example/click/redirect tracker.example/pixel/collect
track-clicks.example/ads/banner doubleclicks.example/adserver/track popads.example/click popup-ads.example/banner
free-download-crack.example/keygen warez.example/crack/serial torrent-crack.example/download keygen-serial.example/warez
quick-loans.example/payday/cash payday-cash.example/loan/instant crypto-doubler.example/invest/profit get-rich.example/invest
login-verify-account.example/secure/update secure-bank-login.example/verify/password account-update.example/login/verify
free-gift-cards.example/claim/prize win-iphone.example/claim/free prize-claim.example/winner
shop.example/cart/checkout shop.example/login?next=cart store.example/cart/add portal.example/login/password
m.ads-track.example/en/40 ads.example/banner/300x250 cdn.ads-banner.example/click/track
""".split()
READ_URLS = """
encyclopedia.example/wiki/history encyclopedia.example/wiki/mathematics library.example/books/catalogue library.example/articles/science
news.example/world/2024/report news.example/politics/article dailypaper.example/culture/essay herald.example/local/story
university.example/research/papers university.example/courses/physics college.example/lectures/notes school.example/lessons/grammar
docs.example/guide/install docs.example/reference/functions manual.example/chapter/1 tutorial.example/python/basics
blog.example/posts/gardening blog.example/2023/cooking-with-herbs writer.example/essays/travel journal.example/articles/medicine
museum.example/collection/paintings gallery.example/exhibition/history government.example/statistics/census
health.example/conditions/influenza hospital.example/patients/advice science.example/biology/cells nature.example/birds/migration
forum.example/questions/how-to-repair-a-bicycle answers.example/questions/algebra recipes.example/soup/onion
www.theatre.example/en/25 www.thering.example/de/39547.html blog.thimble.example/en/7198 m.thinker.example/es/15241
weather.example/forecast/rain maps.example/rivers/europe literature.example/poems/spring philosophy.example/ethics/introduction
thistle.example/fr/825 heather.example/en/676 www.others.example/en/34431 thatch.example/de/17357
""".split()


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as struct(rule, verdict), or null.  Equal lengths: the first in the list."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def trigram_slots(host: Column, path: Column) -> Column:
    """Distinct hash slots of the trigrams of ``^host$`` and of the path; the two never share a trigram."""
    def slots(text: Column, kind: str) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(text, i, F.lit(3))), F.lit(SLOTS)).cast("int"))

    return F.array_distinct(F.concat(slots(F.concat(F.lit("^"), host, F.lit("$")), "host"), slots(path, "path")))


def fit_url_weights(labelled: DataFrame, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> list[float]:
    """Weights of the slots, then the bias, by gradient descent.

    ``labelled`` has url and blocked (0 or 1) and must be a small, hand-kept table:
    its rows are read back.  Rows without a label are left out.
    """
    rows = labelled.where("blocked is not null").select(
        trigram_slots(host_of(F.col("url")), path_of(F.col("url"))).alias("slots"), "blocked"
    ).collect()
    weights = [0.0] * (SLOTS + 1)
    for _ in range(steps):
        slope = [decay * w for w in weights]
        for slots, blocked in rows:
            scale = len(slots) ** -0.5
            error = (1 / (1 + exp(-weights[-1] - scale * sum(weights[s] for s in slots))) - blocked) / len(rows)
            slope[-1] += error
            for s in slots:
                slope[s] += error * scale
        weights = [w - rate * len(rows) ** 0.5 * g for w, g in zip(weights, slope, strict=True)]
    return weights


def blocked_probability(host: Column, path: Column, weights: Sequence[float]) -> Column:
    """The model's probability that a crawl should leave the url out."""
    table = F.split(F.lit(",".join(map(repr, weights[:-1]))), ",").cast("array<double>")  # folded to a constant
    slots = trigram_slots(host, path)
    total = F.aggregate(slots, F.lit(0.0), lambda sum_, s: sum_ + F.get(table, s))
    return 1 / (1 + F.exp(-F.lit(weights[-1]) - total / F.sqrt(F.size(slots))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: url, blocked."""
    rows = [F.struct(F.lit(f"https://{u}").alias("url"), F.lit(y).alias("blocked")) for y, urls in ((1, BLOCKED_URLS), (0, READ_URLS)) for u in urls]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, weights: Sequence[float], rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, blocked_score and verdict (allow or block).

    Null urls and urls without ``://`` have an empty host and path; no rule fits
    them and the model judges them like any other.  Columns of these names are replaced.
    """
    named = pages.withColumns({"host": host_of(pages["url"]), "path": path_of(pages["url"])})
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    score = blocked_probability(F.col("host"), F.col("path"), weights)
    judged = named.withColumns({"rule": fit["rule"], "blocked_score": score})
    by_model = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(fit["verdict"], by_model))
