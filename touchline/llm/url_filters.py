"""URL filters: pattern rules indexed by their rarest literal token.

A rule is filed under that of its literal tokens which the fewest URLs hold. The
tokens of a URL fetch candidate rules, and only those run their regular
expression. All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against host and path; ``literals`` are texts that every match holds
    between characters that are no lower-case letters or digits. Rules with a ``name`` come first,
    the longest of them wins; the others only block."""

    pattern: str
    literals: str
    allow: bool = False
    name: str | None = None


def site_rule(name: str, allow: bool = False) -> Rule:
    """A rule like ``example.net/en/``: the host with its subdomains, and the start of the path."""
    host, slash, path = name.partition("/")
    # A path's last token may go on in the URL unless a separator ends it.
    whole = path if not path or re.search("[^a-z0-9]$", path) else re.sub(f"{TOKEN}$", "", path)
    return Rule(rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", f"{host}/{whole}", allow, name)


SITE_RULES = [
    site_rule("net/"),
    site_rule("example.net/en/", allow=True),
    site_rule("example.com/de/"),
    site_rule("org/fr/", allow=True),
]
# Unwanted sites by a word of their host name.
WORD_RULES = [Rule(rf"^([^/]*[^a-z0-9/])?{word}([^a-z0-9]|$)", word)
              for word in ("adult", "casino", "poker", "porn", "spam", "viagra", "warez", "xxx")]


def judge_urls(pages: DataFrame, rules: list[Rule] = SITE_RULES + WORD_RULES) -> DataFrame:
    """Judge every URL: page_id, host, path, rule (name of the site rule, else null), verdict.

    The host is what follows the first ``://`` up to a slash, question or number
    sign, in lower case; the path goes on up to a question or number sign. A null
    URL or one without ``://`` has neither and is allowed, as is one that no rule
    fits. Rows may repeat. Rules are a list in memory, so they are broadcast;
    each distinct URL is judged once.
    """
    spark = pages.sparkSession
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    parsed = pages.select("page_id", F.translate(part(r"(?s)^.*?://([^/?#]*)"), upper, lower).alias("host"),
                          part(r"(?s)^.*?://[^/?#]*([^?#]*)").alias("path"))
    sites = parsed.select("host", "path").distinct()
    tokens = sites.select("host", "path", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))

    table = F.broadcast(spark.createDataFrame(
        [(i, r.pattern, r.allow, r.name, re.findall(TOKEN, r.literals)) for i, r in enumerate(rules)],
        "id int, pattern string, allow boolean, name string, literals array<string>"))
    literals = table.select("id", F.explode("literals").alias("token"))
    frequency = tokens.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").count()
    index = (literals.join(frequency, "token", "left")
             .groupBy("id").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
             .join(table, "id").drop("literals"))

    fits = (tokens.join(F.broadcast(index), "token")
            .where(F.regexp(F.concat("host", "path"), F.col("pattern"))))
    judged = fits.groupBy("host", "path").agg(
        F.max(F.when(F.col("name").isNotNull(), F.struct(F.length("name").alias("length"), "name", "allow"))).alias("site"),
        F.bool_or(F.col("name").isNull()).alias("unwanted"))
    allowed = F.coalesce("site.allow", ~F.col("unwanted"), F.lit(True))
    return (parsed.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("site.name").alias("rule"),
                    F.when(allowed, "allow").otherwise("block").alias("verdict")))
