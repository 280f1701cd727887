"""Audit replicas of web archives with hash trees.

Records are hashed where they are stored; their digests are combined over
ordered ranges of offsets into a tree for each archive file. Two replicas are
compared at their roots, and only branches that differ are followed down. Records
below them are matched by page, since a lost or longer page moves all that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Page ids that share an archive file.
ARCHIVE = 1000
#: Bytes of the smallest offset range, and ranges that each further level joins.
RANGE, FANOUT = 1 << 16, 16
#: Levels above the records; a file longer than the topmost range has several roots.
LEVELS = 4


def warc_record(url: Column, html: Column) -> Column:
    """One page as a WARC response record; null fields are empty."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def manifest(pages: DataFrame) -> DataFrame:
    """Where each page's record lies: ``archive``, ``offset``, ``length``, ``page_id`` and its SHA-256 ``digest``.

    Records of one archive follow each other by page id. Only lengths and
    digests are moved, never page contents. Null ids share an archive of their own.
    """
    record = warc_record(F.col("url"), F.col("html"))
    rows = pages.select(
        F.coalesce(F.floor(F.col("page_id") / ARCHIVE), F.lit(-1)).alias("archive"),
        "page_id", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _level(nodes: DataFrame, width: int) -> DataFrame:
    """Join nodes into ranges of ``width`` bytes, hashing their digests in order of offset."""
    ordered = F.sort_array(F.collect_list(F.struct("start", "digest")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["start"].cast("string"), x["digest"])), ",")
    return nodes.groupBy("archive", (F.floor(F.col("start") / width) * width).alias("start")).agg(F.sha2(text, 256).alias("digest"))


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels from the records up to the root of each archive, as ``archive``, ``start`` and ``digest``."""
    named = F.concat_ws(":", F.col("page_id").cast("string"), "digest")
    levels = [records.select("archive", F.col("offset").alias("start"), named.alias("digest"))]
    for level in range(LEVELS):
        levels.append(_level(levels[-1], RANGE * FANOUT**level).checkpoint())
    return levels


def _differing(left: DataFrame, right: DataFrame, within: DataFrame | None, width: int) -> DataFrame:
    """Nodes that differ or are missing on one side, below the nodes ``within`` only."""
    if within is not None:
        parent = F.floor(F.col("start") / width) * width
        left, right = (x.withColumn("parent", parent).join(within, ["archive", "parent"], "left_semi") for x in (left, right))
    a = left.select("archive", "start", F.col("digest").alias("expected"))
    b = right.select("archive", "start", F.col("digest").alias("found"))
    return a.join(b, ["archive", "start"], "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of a replica that differ from the original, given both manifests.

    Columns: ``archive``, ``offset`` (in the original, or in the replica if the
    record is extra), ``page_id`` and ``fault``: ``changed``, ``missing`` or
    ``extra``. A record that only moved is intact. Equal replicas give no row.
    """
    original, replica = original.checkpoint(), replica.checkpoint()
    trees = [tree(original), tree(replica)]
    within = None
    for level in range(LEVELS, 0, -1):
        found = _differing(trees[0][level], trees[1][level], within, RANGE * FANOUT**level)
        within = found.select("archive", F.col("start").alias("parent")).distinct()
    parent = (F.floor(F.col("offset") / RANGE) * RANGE).alias("parent")
    below = lambda x, a, b: x.select("archive", "page_id", "digest", parent, a.alias("a"), b.alias("b")).join(within, ["archive", "parent"], "left_semi")
    offset, none = F.col("offset"), F.lit(None).cast("long")
    # equal ranges hold the same records on both sides, so what is left over below the others is at fault
    same = below(original, offset, none).unionByName(below(replica, none, offset)).groupBy("archive", "page_id", "digest")
    same = same.agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in ("a", "b")])
    equal = F.least(F.size("a"), F.size("b"))
    left = same.select("archive", "page_id", *[F.slice(c, equal + 1, F.size(c)).alias(c) for c in ("a", "b")])
    left = left.groupBy("archive", "page_id").agg(*[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in ("a", "b")])
    fault = F.when(F.col("x.b").isNull(), "missing").when(F.col("x.a").isNull(), "extra").otherwise("changed")
    return left.select("archive", "page_id", F.explode(F.arrays_zip("a", "b")).alias("x")).select(
        "archive", F.coalesce("x.a", "x.b").alias("offset"), "page_id", fault.alias("fault")
    )
