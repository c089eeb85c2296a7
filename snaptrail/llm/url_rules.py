"""Judge URLs by nested host and path rules with one sorted sweep.

A host's canonical key is its labels in reverse, each followed by a dot:
``blog.example.net`` becomes ``net.example.blog.``.  A rule for a host and its
subdomains then covers one interval of keys, from the host's own key to the
same text with the last dot turned into the next character, ``/``.  Intervals
nest or lie apart, so a sweep over rules and URLs in key order needs only the
stack of rules whose intervals are open.  Each interval border carries the
stack that holds from there on, and every URL takes the stack of the last
border before it; of the rules whose path fits, the longest wins.

URLs are dealt into groups by a hash of their row, and each group is swept on its
own with a copy of the borders, so no host is too frequent for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: both empty without ``://``; the host's A-Z are lowered, the path ends before ``?`` or ``#``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return _lower(host), path


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Borders of the rules' key intervals, each with the rules that hold from there on.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A border's rules are those
    of the host itself and of the hosts above it, found by joining on the keys
    of the host's own suffixes.
    """
    parts = rules.where("host is not null and path is not null and verdict is not null").select(
        host_key(F.col("host")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            "path",
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("rule"),
    )
    own = parts.groupBy("key").agg(F.sort_array(F.collect_set("rule"), asc=False).alias("own"))
    labels = F.split(F.expr("left(key, length(key) - 1)"), "\\.")
    above = own.select("key", F.posexplode(labels).alias("depth", "label"), labels.alias("labels")).select(
        "key", F.concat(F.array_join(F.expr("slice(labels, 1, depth + 1)"), "."), F.lit(".")).alias("upper")
    )
    stack = (
        above.join(own.withColumnRenamed("key", "upper"), "upper")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list("own")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("upper") != F.col("key"), F.col("own")))).alias("after"),
        )
    )
    return stack.select(
        F.explode(
            F.array(
                F.struct(F.col("key").alias("key"), F.length("key").alias("depth"), F.col("inside").alias("open")),
                F.struct(
                    F.expr("concat(left(key, length(key) - 1), '/')").alias("key"),
                    F.length("key").alias("depth"),
                    F.col("after").alias("open"),
                ),
            )
        ).alias("border")
    ).select("border.*")


def judge_urls(
    urls: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW, groups: int | None = None
) -> DataFrame:
    """One row per URL: its columns in ``row``, then ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); a
    rule covers its host and all subdomains where the URL's path starts with
    the rule's.  The longest rule wins; of equally long ones that with the
    longer host, then the blocking one.  URLs without a rule, NULL and malformed
    ones included, get the ``default`` verdict and a NULL rule.  Rules with a
    NULL part are void.  Repeated URLs each keep their row.
    """
    groups = groups or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(urls[url])
    swept = urls.select(
        F.struct(*[urls[f"`{c}`"] for c in urls.columns]).alias("row"), host.alias("host"), path.alias("path")
    )
    swept = swept.select(
        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"),
        host_key(F.col("host")).alias("key"),
        F.lit(None).cast("int").alias("depth"),
        "row",
        "host",
        "path",
    )
    borders = rule_stacks(rules).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    # At one key, intervals that end come before intervals that begin, and the URLs come last.
    order = Window.partitionBy("part").orderBy("key", F.col("depth").asc_nulls_last())
    open_rules = F.last("open", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    judged = (
        swept.unionByName(borders, allowMissingColumns=True)
        .withColumn("open", open_rules)
        .where("row is not null")
        .withColumn("best", F.array_max(F.filter("open", lambda r: F.col("path").startswith(r["path"]))))
    )
    return judged.select(
        "row",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
