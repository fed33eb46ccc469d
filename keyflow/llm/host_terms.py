"""Hosts that name what they offer, found with a list of terms by category.

A term fits a host if it is one of the words of its labels, which hyphens,
underscores and digits part. So ``bet`` does not fit ``alphabet``. A term that
ends in ``*`` is distinctive enough to fit inside longer words as well, as
``casino*`` does in ``onlinecasinos``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that are common in host names of each kind and rare in others.
GENERAL_TERMS = {
    "betting": "bet bets betting bettor bookie bookies bookmaker* sportsbook* sportsbet* wager wagers wagering gamble"
    " gambler gambling* casino* kasino* slots jackpot* roulette* blackjack* baccarat* poker* holdem bingo keno lotto"
    " lottery lotteries sweepstakes*",
    "pills": "pill pills viagra* cialis levitra* kamagra* sildenafil* tadalafil* xanax* valium* tramadol* oxycontin*"
    " oxycodone* hydrocodone* phentermine* modafinil* adderall* painkillers",
    "adult": "adult adults porn* xxx sex sexy sexcam* nude nudes erotic* erotik* hentai* milf milfs escorts camgirl*"
    " fetish hookup hookups nsfw",
    "ad tracking": "ad ads adserver* adserv adservice* adsystem* adnet adnetwork* adclick* adtech adtrack* advert adverts"
    " advertising popunder* popups tracker trackers clicktrack* retargeting* doubleclick*",
    "spam": "spam* linkfarm* clickbait*",
    "malware": "malware* trojans spyware* ransomware* adware* keylogger* botnet* phish* scam scams warez* keygen*",
}


def general_terms(spark: SparkSession) -> DataFrame:
    """The general list as a table: ``category, term``."""
    rows = [(category, term) for category, terms in GENERAL_TERMS.items() for term in terms.split()]
    return spark.createDataFrame(rows, "category string, term string")


def listed_hosts(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """``host, category`` for each host among the pages' URLs and each category with a term that fits it."""
    # Hosts are written as the cascade looks them up: only A to Z in lower case.
    host = F.translate(F.regexp_extract("url", r"://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase).alias("host")
    words = pages.select(host).distinct().select("host", F.explode(F.split(F.lower("host"), r"[^\p{L}]+")).alias("word"))
    terms = terms.select("category", F.lower("term").alias("term")).filter("term != '' and term != '*'")
    whole = terms.select("category", F.rtrim("term", F.lit("*")).alias("word"))
    inside = terms.filter(F.col("term").endswith("*")).select("category", F.rtrim("term", F.lit("*")).alias("part"))
    found = words.join(whole, "word").select("host", "category")
    longer = words.join(F.broadcast(inside), F.col("word").contains(F.col("part"))).select("host", "category")
    return found.union(longer).distinct()
