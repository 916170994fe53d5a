"""Allow and block rules for web addresses.

A rule names a host and the start of a path.  It fits an address if the address has that
host, or a subdomain of it, and its path starts so; the longest rule that fits decides.

Each distinct address is expanded into expressions: a host suffix of as many labels, and a
path prefix of as many characters, as some rule has.  They meet the rules in an equi-join
on a short hash, and the full digest then confirms a match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; empty without ``://`` or for null."""
    return _lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _digest(host: Column, path: Column) -> Column:
    # No host of an address holds a slash, so this tells where the path starts.
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has the columns host, path and action (``allow`` or ``block``).  Where several
    rules fit, the longest decides, then the one with the longer host, and ``block`` if one
    rule has both actions.  Rules with a null or an empty host are left out.  Where none fits, rule is null
    and verdict ``default``; so it is for addresses that are null or without ``://``.
    Repeated rows come back once each, other columns are ignored, and no pages give no rows.

    The kinds of expression are the distinct (labels, characters) pairs of the rules.  They
    are brought to the driver: there are as many as rules differ in length, however many rules there are.
    """
    listed = rules.select(_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "action")
    listed = (listed.where("rule_host <> '' and rule_path is not null and action is not null")
              .groupBy("rule_host", "rule_path").agg(F.max("action").alias("action"))
              .withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))))
    shapes = sorted(tuple(row) for row in listed.select(_labels(F.col("rule_host")), F.length("rule_path")).distinct().collect())
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not shapes:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = _labels(F.col("host"))
    expressions = F.array_compact(F.array(*(
        F.when((labels >= count) & (F.length("path") >= characters), _digest(F.substring_index("host", ".", -count), F.substring("path", 1, characters)))
        for count, characters in shapes)))
    addresses = parts.where("host <> ''").select("host", "path").distinct()
    short = {side: F.substring(f"{side}digest", 1, 8).alias(f"{side}short") for side in ("", "rule_")}
    met = (addresses.select("host", "path", F.explode(expressions).alias("digest")).select("*", short[""])
           .join(listed.select("*", short["rule_"]), F.col("short") == F.col("rule_short")).where("digest = rule_digest"))
    rule = F.concat("rule_host", "rule_path")
    judged = met.groupBy("host", "path").agg(F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "action")).alias("best"))
    # Addresses without a host meet no rule; their page_id spreads them over the tasks.
    own_key = F.when(F.col("host") == "", F.concat(F.lit("/"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))).otherwise(F.col("host"))
    judged = judged.select(F.col("host").alias("judged_host"), F.col("path").alias("judged_path"), "best")
    return (parts.join(judged, (own_key == F.col("judged_host")) & (F.col("path") == F.col("judged_path")), "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict")))
