"""URL allow and block rules, matched by a sorted sweep over reversed host names.

A rule names a host and a path prefix and covers the host with all its
subdomains.  Written with its labels reversed (``com/example/``), a host turns
into a key under which its subdomains form one interval, and intervals of
different rules are nested or apart.  Page hosts and interval boundaries are
sorted together; each boundary carries the stack of rules active after it, and
a host takes the stack of the last boundary before it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import broadcast_if_small, let, stored

OUTPUTS = ("host", "path", "rule", "verdict")


def host_and_path(url: Column) -> Column:
    """Struct of lower-cased host and path.  Both are empty for NULL and for texts without ``://``."""
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.struct(host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def host_key(host: Column) -> Column:
    """Labels in reverse, each followed by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Two rows per rule host: where its interval starts and ends, each with the rules active from there on."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rules.select("host").distinct().select(F.col("host").alias("inner"), F.explode(above).alias("host"))
    stacks = hosts.join(rules, "host").groupBy("inner").agg(
        F.sort_array(F.collect_list(F.struct("host", "path", "verdict"))).alias("stack"))
    key = host_key(F.col("inner"))
    outer = F.filter("stack", lambda r: r["host"] != F.col("inner"))
    end = F.concat(F.expr("inner_key").substr(F.lit(1), F.length("inner_key") - 1), F.lit("0"))
    return stacks.withColumn("inner_key", key).select(F.explode(F.array(
        F.struct(F.col("inner_key").alias("key"), F.col("stack")),
        F.struct(end.alias("key"), outer.alias("stack")))).alias("b")).select("b.*")


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct host in ``hosts``: the stack of rules whose interval holds it (``host``, ``stack``).

    The sort is distributed by range.  A range that starts inside an interval takes the stack carried over
    from the last boundary before it; those carries are one row per range.
    """
    points = hosts.select("host", host_key(F.col("host")).alias("key"), F.lit(1).alias("is_host"))
    events = _boundaries(rules).withColumn("is_host", F.lit(0))
    ranged = stored(points.unionByName(events, allowMissingColumns=True).repartitionByRange("key", "is_host")
                    .withColumn("range", F.spark_partition_id()), "url-sweep")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("range").agg(F.max_by("stack", F.when(F.col("is_host") == 0, F.col("key"))).alias("last"))
               .select("range", F.last("last", ignorenulls=True).over(before).alias("carried")))
    sweep = Window.partitionBy("range").orderBy("key", "is_host").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_host = 1")
    return (swept.join(F.broadcast(carried), "range")
            .select("host", F.coalesce("stack", "carried").alias("stack")).where(F.size("stack") > 0))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``; rows with a NULL in any of them are ignored and
    repeated rules count once.  Of the rules that fit, the longest decides; of equally long ones that with the longer
    host, then ``block``.  Pages that no rule fits, NULL urls among them, get a NULL rule and the ``default``.
    """
    kept = [c for c in pages.columns if c not in OUTPUTS]
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host_and_path(F.col(f"`{url}`")).alias("at"))
    rows = split.select("page", "at.host", "at.path")
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    stacks = stored(active_rules(rows.select("host").distinct(), rules), "url-stacks")
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fits, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("length"), F.length(r["host"]).alias("host_length"),
        (r["verdict"] == "block").alias("blocks"), F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict")))
    judged = rows.join(broadcast_if_small(stacks), "host", "left").select(
        "page", "host", "path", F.array_max(ranked).alias("best"))
    return judged.select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
