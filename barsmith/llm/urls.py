"""Allow and block rules for web addresses, as a sort-merge range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after ``://``, A-Z lower-cased) and the path (up to ``?`` or ``#``) of an address; both are empty
    for NULL and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    page = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_extract(page, r"^([^/]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.substring(page, F.length(host) + 1, F.length(page))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Columns ``verdict`` and ``rule`` from pairs such as ``("block", "example.org/private/")``."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])
    return spark.range(1).select(F.inline(rows))


def _key(labels: Column, path: Column) -> Column:
    """Host labels in reverse order, then the path: all addresses under a rule follow it in sort order."""
    return F.concat(F.concat_ws(".", F.reverse(labels)), path)


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """Give every row of ``pages`` (``page_id``, ``url``) the verdict of the longest rule that fits it.

    A rule ``host/path`` fits its host and all subdomains if the address's path starts with the rule's path;
    without a fitting rule, the verdict is ``default``. Of fitting rules that are equally long, the one with
    the longer host decides; of equal rules, the smaller verdict.

    A rule's canonical key is a prefix of the keys of all that it covers, so it covers an interval of the sort
    order, and intervals are nested or apart. Each address stands in that order once for its host and once for
    each parent domain. One sorted pass carries the rule that began last with its stack of enclosing rules; the
    deepest one that still holds the address is the answer. Addresses are dealt to the passes by row, so a host
    with most of the rows is spread evenly, and each pass reads all rules.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``, one row per input row.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    passes = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    split = F.split(F.substring_index("rule", "/", 1), r"\.")
    rules = (rules.groupBy("rule").agg(F.min("verdict").alias("verdict"))
             .withColumn("key", _key(split, F.expr("substring(rule, instr(rule, '/'))"))))
    prefixes = rules.select(F.col("key").alias("inner"), F.explode(F.expr("transform(sequence(1, length(key)), n -> left(key, n))")).alias("key"))
    entry = F.struct(F.length("rule").alias("length"), F.length(F.substring_index("rule", "/", 1)).alias("host_length"), "key", "rule", "verdict")
    stacks = prefixes.join(rules, "key").groupBy("inner").agg(F.collect_list(entry).alias("stack"))

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: _key(F.slice(labels, i, F.size(labels)), F.col("path")))
    asked = pages.select(F.pmod(F.xxhash64("row"), F.lit(passes)).alias("pass"), F.explode(domains).alias("key"), "row", "page_id", "host", "path")
    opened = stacks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(passes - 1).cast("long"))).alias("pass"), F.col("inner").alias("key"), "stack")

    order = Window.partitionBy("pass").orderBy("key", F.col("row").asc_nulls_first())
    swept = (asked.unionByName(opened, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .filter("row IS NOT NULL"))
    fitting = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])))
    return (swept.select("row", "page_id", "host", "path", fitting.alias("best"))
            .groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("best").alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
