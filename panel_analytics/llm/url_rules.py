"""URL filters: a sort-merge range join of page addresses and nested rules.

Host names are reversed (``blog.example.org`` becomes ``org.example.blog``), so
that a rule's host and path are a prefix of the keys it covers, and its keys
form an interval.  Rules and addresses are sorted together; one sweep keeps a
stack of the rules whose intervals are open, and the innermost one fits best.
An address has one key for each of its parent domains, since a rule's path also
holds for all subdomains.

Range boundaries come from a sample of the keys.  A rule goes to every range
that its interval touches.  If one key fills several ranges, its addresses are
dealt among them.
"""

from __future__ import annotations

import bisect
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.stored import spread

_AFTER = "\U0010ffff"  # sorts after every character of an address
_SAMPLE_PER_RANGE = 40


def split_url(url):
    """Host (``A-Z`` lower-cased) and path of an address column; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _key(host, path):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\0"), path)


def _deal(bounds: list[str]):
    """Give each address one range and each rule all ranges that it touches."""
    def deal(batches):
        for batch in batches:
            rows, parts = [], []
            for i, (key, rule) in enumerate(zip(batch.column("key").to_pylist(), batch.column("rule").to_pylist())):
                first = bisect.bisect_left(bounds, key)
                last = bisect.bisect_right(bounds, key if rule is None else key + _AFTER)
                own = range(first, last + 1) if rule is not None else [first + zlib.crc32(b"%d" % i) % (last - first + 1)]
                rows.extend([i] * len(own))
                parts.extend(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32())] + [c.take(pa.array(rows, pa.int64())) for c in batch.columns],
                ["part", *batch.schema.names])
    return deal


def _sweep(batches):
    part, open_rules = None, []
    for batch in batches:
        rows, found = [], []
        columns = [batch.column(c).to_pylist() for c in ("part", "key", "rule")]
        for i, (own_part, key, rule) in enumerate(zip(*columns)):
            if own_part != part:
                part, open_rules = own_part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule))
            elif open_rules:
                rows.append(i)
                found.append(open_rules[-1][1])
        chosen = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [chosen.column("id"), chosen.column("host"), chosen.column("path"), pa.array(found, pa.string())],
            ["id", "host", "path", "rule"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for every page address.

    ``rules`` holds ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the address's path starts with the rule's path.  Returns
    the id, ``host``, ``path``, ``rule`` (host and path of the rule, or null) and
    ``verdict`` (``otherwise`` if no rule fits), one row for each row of ``pages``.

    Null addresses and those without ``://`` have an empty host and path.  Of
    equal rules the greatest verdict holds (``block`` before ``allow``), of
    equally long ones that of the longer host.  Rules with nulls are ignored.
    Empty tables are allowed on both sides; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url_col).cast("string"))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("rule", F.concat("host", "path"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    parents = F.expr(f"transform(sequence(1, least({max(depth, 1)}, size(labels))), "
                     "n -> array_join(slice(labels, -n, n), '.'))")
    addresses = (pages.where("host <> ''").distinct().withColumn("labels", labels)
                 .withColumn("parent", F.explode(parents))
                 .select(_key(F.col("parent"), F.col("path")).alias("key"), F.lit(None).cast("string").alias("rule"),
                         "id", "host", "path"))
    n_ranges = spread(spark)
    sample = sorted(r[0] for r in addresses.select("key").orderBy(F.xxhash64("id", "key")).limit(
        _SAMPLE_PER_RANGE * n_ranges).collect())
    bounds = sample[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]
    both = addresses.union(rules.select(_key(F.col("host"), F.col("path")), F.to_json(F.struct(
        F.length("rule").alias("length"), F.length("host").alias("host_length"), "rule", "verdict")),
        F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("string")))
    columns = "key string, rule string, id long, host string, path string"
    found = (both.mapInArrow(_deal(bounds), f"part int, {columns}").repartition(n_ranges, "part")
             .sortWithinPartitions("part", "key", F.col("rule").isNull())
             .mapInArrow(_sweep, "id long, host string, path string, rule string"))
    best = found.groupBy("id", "host", "path").agg(F.max(F.from_json(
        "rule", "length int, host_length int, rule string, verdict string")).alias("best")).alias("b")
    p = pages.alias("p")
    return p.join(best, F.col("p.id").eqNullSafe(F.col("b.id")) & (F.col("p.host") == F.col("b.host"))
                  & (F.col("p.path") == F.col("b.path")), "left").select(
        F.col("p.id").alias(id_col), "p.host", "p.path", F.col("b.best.rule").alias("rule"),
        F.coalesce("b.best.verdict", F.lit(otherwise)).alias("verdict"))
