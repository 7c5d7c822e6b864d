"""Allow and block rules for URLs, looked up by token, with SQL functions only.

A rule is a host followed by the beginning of a path, such as ``example.com/en/``.  It
fits the host and all its subdomains; ``*`` stands for any characters but a slash.

Each rule is filed under its rarest literal token, counted over all URLs.  The tokens of a
URL fetch the rules filed under them, and only those rules' regular expressions are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import ascii_lower, read_table

TOKENS = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    pattern: str
    action: str
    general: bool = False  # general rules count only where no other rule fits

    @property
    def regex(self) -> str:
        return r"^(?:[^/]*\.)?" + "[^/]*".join(map(re.escape, self.pattern.split("*")))

    @property
    def tokens(self) -> list[str]:
        """Whole tokens that every fitting URL holds: runs of letters and digits that touch no ``*``."""
        return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", self.pattern.lower())


#: Rules of one site family: the longest that fits decides.
SITE_RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
              Rule("net/es/", "block"), Rule("net/fr/", "block"))
#: Hosts and paths that serve advertisements or trackers.
AD_RULES = tuple(Rule(p, "block", general=True) for p in (
    "ads.*/", "ads-track.*/", "adserver.*/", "banners.*/", "tracker.*/", "tracking.*/", "pixel.*/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` and for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; general rules only count where none of the others
    fits, and are not named in ``rule``.  A URL that no rule fits is allowed.  Repeated
    rows each get a row; ids may be null; other columns of the input are not read.
    The rules are an argument that the caller holds in memory, so they are broadcast.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", F.array_distinct(F.split(ascii_lower(F.concat("host", "path")), TOKENS)).alias("tokens"))
    wanted = spark.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens})], "token string")
    seen = urls.select(F.explode_outer("tokens").alias("token")).join(F.broadcast(wanted), "token")
    counts = {r.token: r.n for r in seen.groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()}
    index = spark.createDataFrame(
        [(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), r.regex, not r.general, len(r.pattern), r.pattern, r.action)
         for r in rules], "token string, regex string, named boolean, length int, pattern string, action string")
    candidates = urls.select(F.monotonically_increasing_id().alias("_row"), "*").withColumn(
        "token", F.explode_outer("tokens")).join(F.broadcast(index), "token", "left")
    fits = F.rlike(F.concat("host", "path"), F.col("regex"))
    best = F.max(F.when(fits, F.struct("named", "length", "pattern", "action"))).alias("best")
    judged = candidates.groupBy("_row", "page_id", "host", "path").agg(best)
    return judged.select("page_id", "host", "path", F.when(F.col("best.named"), F.col("best.pattern")).alias("rule"),
                         F.coalesce("best.action", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages, by the site rules and then the rules for advertisements."""
    return judge_urls(read_table(spark, source_dir, "pages"), SITE_RULES + AD_RULES)
