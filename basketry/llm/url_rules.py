"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is a host with a path prefix, such as ``example.com/news/``; it fits the
host and its subdomains, ``*`` stands for any characters, and the longest fitting
rule wins. Each rule is filed under the one of its whole tokens that the URLs
hold least often. A URL fetches the rules filed under its own tokens, and only
those are run as regular expressions.

Defined cases: NULL and texts without ``://`` have an empty host and path, which
fit no rule; equal URLs are judged once and all their rows get the verdict; an
empty table gives no rows; other columns are kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_GAP = r"[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    pattern: str

    @property
    def regex(self) -> str:
        body = ".*".join(re.escape(part) for part in self.pattern.split("*"))
        return rf"^(?:[^/]*\.)?{body}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds whole.

        A token at the pattern's end or beside a ``*`` may go on in the URL.
        """
        whole = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.pattern)
        return sorted(set(whole))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict``; ``default`` is the verdict without a rule."""
    spark = pages.sparkSession
    added = ("host", "path", "rule", "verdict", "_address")
    url = F.col(url_col)
    address = F.concat(url_host(url), url_path(url))
    tokens = F.explode(F.array_distinct(F.concat(F.split("_address", TOKEN_GAP),
                                                 F.array(F.lit("")))))
    asked = pages.select(address.alias("_address")).distinct().withColumn("token", tokens)

    filed = spark.createDataFrame(
        [(r.pattern, r.verdict, r.regex, token) for r in rules for token in r.tokens or [""]],
        "rule string, verdict string, regex string, token string")
    frequency = (asked.join(filed.select("token").distinct(), "token")
                 .groupBy("token").agg(F.count("*").alias("urls")))
    index = (filed.join(frequency, "token", "left")
             .groupBy("rule", "verdict", "regex")
             .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))

    best = (asked.join(index, "token").where("_address rlike regex")
            .groupBy("_address")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return (pages.select(*[pages[c] for c in pages.columns if c not in added],
                         url_host(url).alias("host"), url_path(url).alias("path"),
                         address.alias("_address"))
            .join(best, "_address", "left").drop("_address")
            .withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.coalesce("best.verdict", F.lit(default))).drop("best"))
