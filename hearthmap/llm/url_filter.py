"""URL filters: block and allow rules for hosts and paths, longest rule first.

A rule fits its host with all subdomains, for paths that start with the rule's.
Written with the host's labels reversed, as in ``net.example/en/``, a rule
covers one interval of all keys in sorted order: those that start with it. So
urls and rules are sorted together across the cluster, and one sweep over each
partition keeps a stack of the rules that are open at the current key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"

#: Ends the host in a key, so that a rule for ``net`` does not fit ``network``.
END = "\x00"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit, the
    longest wins (host and path together, then the longer host); of rules for
    the same host and path, ``block`` wins. An url without a fitting rule is
    allowed and has a NULL rule. A NULL url and one without ``://`` have an empty
    host and path, which no rule fits. Rules with a NULL part or an empty host
    are passed over. Existing columns of these names are replaced; every input
    row comes back once.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rules = rules.where("length(host) > 0 and path is not null and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat(_reversed(F.split("host", r"\.")), F.lit(END), "path").alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
    )
    most_labels = rules.agg(F.max("labels")).first()[0] or 1
    parted = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})

    # an url is looked up under its host and each domain above it, as far as any rule's host goes
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    keys = parted.select(F.explode(domains).alias("domain"), "path").distinct()
    keys = keys.select(F.concat("domain", F.lit(END), "path").alias("key"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    decided = _sweep(keys.unionByName(rules.drop("labels")))

    # the longest rule over all domains of an url
    lookups = parted.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    lookups = lookups.withColumn("key", F.concat("domain", F.lit(END), "path")).join(decided, "key")
    longest = F.max(F.struct(F.length("rule"), F.length("domain"), "rule", "verdict")).alias("best")
    best = lookups.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict")
    return parted.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _sweep(events: DataFrame) -> DataFrame:
    """The innermost rule around each url key that has one."""
    ranges = events.repartitionByRange("key", F.col("rule").isNull()).sortWithinPartitions("key", F.col("rule").isNull())
    ranges = ranges.withColumn("range", F.spark_partition_id()).checkpoint()

    # Rules still open at the end of one range reach into the next. They all start the range's last
    # key, so there are few; with them each range can be swept by itself.
    last = ranges.groupBy("range").agg(F.max("key").alias("last"))
    still_open = ranges.where("rule is not null").join(last, "range").where("startswith(last, key)")
    ends = last.join(still_open.select("range", "key", "rule", "verdict"), "range", "left").orderBy("range", "key").toPandas()
    at_start: dict[int, list[tuple[str, str, str]]] = {}
    stack: list[tuple[str, str, str]] = []
    for number, rows in ends.groupby("range"):
        at_start[number] = stack
        opened = rows.dropna(subset=["rule"])[["key", "rule", "verdict"]].itertuples(index=False, name=None)
        stack = [r for r in stack if rows["last"].iloc[0].startswith(r[0])] + list(opened)

    def innermost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack = None, []
        for batch in batches:
            found = []
            for number, key, rule, verdict in zip(batch["range"], batch["key"], batch["rule"], batch["verdict"], strict=True):
                if number != current:
                    current, stack = number, list(at_start[number])
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((key, *stack[-1][1:]))
            yield pd.DataFrame(found, columns=["key", "rule", "verdict"])

    return ranges.mapInPandas(innermost, "key string, rule string, verdict string")
