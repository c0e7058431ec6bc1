"""Pack web pages into archive records, and audit replicas of archives with Merkle trees.

A tree covers the ordered byte ranges of a whole replica: the lowest nodes digest
the records that start in one range, each node above digests the nodes of
``2 ** FAN_BITS`` neighbouring ranges, up to one root. Replicas with equal roots are equal.
Otherwise the comparison descends only where digests differ, so it reads a few
nodes a level and the records of damaged ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conform.plans.output import materialize, output_dir

# An archive holds the pages of so many consecutive ids.
PAGES_PER_ARCHIVE = 1_000

# A record's place is its archive's number, shifted by so many bits, plus its offset there.
OFFSET_BITS = 36

# The archive of pages without an id.
NO_ARCHIVE = -(1 << 63 - OFFSET_BITS)

# The lowest ranges hold 2 ** RANGE_BITS bytes; 2 ** FAN_BITS neighbours share a parent.
RANGE_BITS, FAN_BITS = 16, 6


def archive_records(pages: DataFrame) -> DataFrame:
    """(archive, offset, page_id, record): each page as a WARC response record, one behind another in its archive.

    Pages stand in the order of their ids, and repeated ones in that of their content. A null url
    or page counts as empty. Pages without an id share an archive that has none, either.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    records = pages.select(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE).alias("archive"), "page_id", record.alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "page_id", "record")


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of one replica's tree, records first: (node, parent, digest), and each record's place as its node.

    ``records`` have (archive, offset, record). Records at one place, as repeated rows are, all
    count. A null record is digested like an empty one. Shifts take places as unsigned, so that negative ones,
    too, meet the others in one root.
    """
    spark = records.sparkSession
    place = F.shiftleft(F.coalesce(F.col("archive").cast("bigint"), F.lit(NO_ARCHIVE)), OFFSET_BITS) + F.col("offset")
    content = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    leaves = records.select(place.alias("node"), F.shiftrightunsigned(place, RANGE_BITS).alias("parent"), content.alias("digest"))
    levels = [materialize(leaves, output_dir(spark, "merkle-records"))]
    while levels[-1].select("parent").distinct().limit(2).count() > 1 or len(levels) == 1:
        levels.append(materialize(_above(levels[-1]), output_dir(spark, "merkle-nodes")))
    return levels


def _above(level: DataFrame) -> DataFrame:
    children = F.sort_array(F.collect_list(F.struct("node", "digest")))
    told = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])), ",")
    nodes = level.groupBy(F.col("parent").alias("node")).agg(F.sha2(told, 256).alias("digest"))
    return nodes.select("node", F.shiftrightunsigned("node", FAN_BITS).alias("parent"), "digest")


def compare_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """(archive, offset, state): the records in which two replicas differ, as seen from the first.

    ``state`` is ``changed``, ``missing`` (only the first replica has it) or ``extra``. Equal replicas give no rows.
    """
    ours, theirs = merkle_tree(one), merkle_tree(other)
    while len(ours) != len(theirs):
        shorter = min(ours, theirs, key=len)
        shorter.append(_above(shorter[-1]))
    differing = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if differing is not None:
            suspects = differing.select(F.col("node").alias("parent"))
            a, b = a.join(suspects, "parent", "left_semi"), b.join(suspects, "parent", "left_semi")
        a, b = (_by_node(side, name) for side, name in ((a, "ours"), (b, "theirs")))
        both = a.join(b, "node", "full_outer").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        differing = materialize(both, output_dir(one.sparkSession, "merkle-differences"))
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    archive = F.shiftright("node", OFFSET_BITS)
    return differing.select(F.when(archive != NO_ARCHIVE, archive).alias("archive"),
                            F.col("node").bitwiseAND(2**OFFSET_BITS - 1).alias("offset"), state.alias("state"))


def _by_node(level: DataFrame, name: str) -> DataFrame:
    return level.groupBy("node").agg(F.sort_array(F.collect_list("digest")).alias(name))
