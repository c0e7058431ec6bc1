"""Shards of nearly equal size, from a k-d tree over the metadata of the rows.

The tree splits all rows again and again: a part that is to become several shards
is cut along its widest dimension, at the weighted median (or the fitting other share
when the number of shards is odd). Every cut is found by summing sizes in
histograms of bounded length that zoom in on the place, so the driver sees a
few thousand sums a step, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.operators.ordered import running_count_in_order
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

SHARDS = 24

# A cut is close enough when no more than this share of a shard lies on the wrong side.
TOLERANCE = 0.001

# A histogram splits its stretch of places into 2 ** STEP bins.
PLACE_BITS, STEP = 62, 12

# So many rows around a cut are looked at one by one.
FEW_ROWS = 20_000

# Rows of one shard are numbered in groups of about so many.
NUMBERED_TOGETHER = 100_000


def split_parts(rows: DataFrame, dimensions: list[str], shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard``, by growing the tree level by level.

    ``rows`` hold ``_size``, ``_row`` and the dimensions, the latter whole numbers below 2 ** PLACE_BITS.
    A part is named by its first shard. Each level writes the rows with their new part, so the next
    one's sums are plain scans.
    """
    rows = rows.withColumn("shard", F.lit(0))
    shares = {0: shards} if shards > 1 else {}
    while shares:
        here = rows.where(F.col("shard").isin(list(shares)))
        ends = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]
        stats = {r["shard"]: r for r in here.groupBy("shard").agg(F.sum("_size").alias("total"), *ends).collect()}
        widest, wanted, slack = [0] * shards, {}, {}
        for part, r in stats.items():
            widest[part] = max(range(len(dimensions)), key=lambda i: r[f"max_{dimensions[i]}"] - r[f"min_{dimensions[i]}"])
            wanted[part] = r["total"] * (shares[part] // 2) / shares[part]
            slack[part] = tolerance * r["total"] / shares[part]
        placed = here.select("shard", "_size", F.array(*dimensions)[_of_part(widest)].alias("place"), "_row")
        cuts = _find_cuts(placed, wanted, slack, shards)
        at, row_at = ([cuts.get(part, (0, 0))[i] for part in range(shards)] for i in (0, 1))
        along = F.array(*dimensions)[_of_part(widest)]
        right = (along > _of_part(at)) | ((along == _of_part(at)) & (F.col("_row") >= _of_part(row_at)))
        halves = [shares.get(part, 0) // 2 for part in range(shards)]
        moved = F.col("shard") + F.when(right, _of_part(halves)).otherwise(0)
        rows = materialize(rows.withColumn("shard", moved.cast("int")), output_dir(rows.sparkSession, "shard-parts"))
        grown = {}
        for part, n in shares.items():
            grown |= {part: n // 2, part + n // 2: n - n // 2}
        shares = {part: n for part, n in grown.items() if n > 1}
    return rows


def _of_part(values: list[int]) -> Column:
    """The value that belongs to a row's part."""
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})[shard]")


def _find_cuts(rows: DataFrame, wanted: dict[int, float], slack: dict[int, float], shards: int) -> dict[int, tuple[int, int]]:
    """For each part, the (place, row) that rows of about ``wanted`` bytes lie before.

    Histograms zoom in, first on the place and then, where one place weighs too much, on its rows.
    Once few rows are left in the bin that holds the cut, they are looked at one by one.
    """
    found, missing = {}, dict(wanted)
    low = {"place": [0] * shards, "_row": [0] * shards}
    for column in low:
        if column == "_row":
            rows = rows.where(F.col("place") == _of_part(low["place"]))
        bits = PLACE_BITS
        while missing and bits:
            step = min(STEP, bits)
            bits -= step
            bins = rows.where(F.col("shard").isin(list(missing))).withColumn(
                "bin", F.shiftright(F.col(column) - _of_part(low[column]), bits)).where(F.col("bin").between(0, 2**step - 1))
            sums: dict[int, list[tuple[int, int, int]]] = {part: [] for part in missing}
            for part, place, size, n in bins.groupBy("shard", "bin").agg(F.sum("_size"), F.count("*")).collect():
                sums[part].append((place, size, n))
            few, chosen = [], [0] * shards
            for part, sizes in sums.items():
                place = n = 0
                for place, size, n in sorted(sizes):
                    if missing[part] < size:
                        break
                    missing[part] -= size
                chosen[part] = place
                few += [part] if n <= FEW_ROWS else []
            if few:
                left: dict[int, list[tuple[int, int, int]]] = {part: [] for part in few}
                last = bins.where(F.col("shard").isin(few) & (F.col("bin") == _of_part(chosen)))
                for part, place, row, size in last.select("shard", "place", "_row", "_size").collect():
                    left[part].append((place, row, size))
                for part in few:
                    found[part] = _cut_between(sorted(left[part]), missing.pop(part), slack[part])
            for part in missing:
                low[column][part] += chosen[part] << bits
    return found | {part: (low["place"][part], low["_row"][part]) for part in missing}


def _cut_between(rows: list[tuple[int, int, int]], wanted: float, slack: float) -> tuple[int, int]:
    """The cut nearest to ``wanted`` bytes: between two places if that is close enough, else between two rows."""
    cuts, before = [], 0
    for i, (place, row, size) in enumerate(rows):
        cuts.append((abs(before - wanted), (place, row if i and rows[i - 1][0] == place else 0)))
        before += size
    cuts.append((abs(before - wanted), (rows[-1][0] + 1, 0) if rows else (0, 0)))
    whole = min((c for c in cuts if not c[1][1]), default=cuts[0])
    return whole[1] if whole[0] <= slack else min(cuts)[1]


def shard_rows(rows: DataFrame, size: Column, row_id: str, dimensions: dict[str, Column], alike: Column,
               shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the shards' summed sizes being nearly equal.

    ``dimensions`` are numbers; null lies below all others. Rows equal in all of them are ordered by
    ``alike`` (an unsigned 32-bit number), and those equal in that too stay in one shard unless
    they weigh more than ``tolerance`` of it. ``slot`` numbers each shard's rows from 0 without a gap.
    Repeated rows all get a slot. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    values = {f"_d{i}": column.cast("double") for i, column in enumerate(dimensions.values())}
    base = rows.select(*[f"`{c}`" for c in kept], size.cast("bigint").alias("_size"), alike.cast("bigint").alias("_alike"),
                       F.shiftrightunsigned(F.xxhash64(row_id), 2).alias("_row"), *[v.alias(n) for n, v in values.items()])
    base = materialize(base, output_dir(spark, "shard-rows"))
    ends = base.agg(F.count("*").alias("n"), *[f(n).alias(f"{f.__name__}{n}") for n in values for f in (F.min, F.max)]).first()
    scaled = {}
    for name in values:
        low, high = ends[f"min{name}"] or 0.0, ends[f"max{name}"] or 0.0
        place = F.coalesce(1 + F.floor((F.col(name) - low) / ((high - low) or 1.0) * (2**29 - 2)), F.lit(0)).cast("bigint")
        scaled[name] = (F.shiftleft(place, 32) + F.col("_alike")).alias(name)
    placed = base.select(*[f"`{c}`" for c in kept], "_size", "_row", *scaled.values())
    groups = max(1, ends["n"] // shards // NUMBERED_TOGETHER)
    sharded = split_parts(placed, list(values), shards, tolerance).withColumn("_every", F.lit(True)).withColumn(
        "_bucket", F.floor(F.col("_row") / (2**PLACE_BITS / groups)))
    numbered = running_count_in_order(sharded, ["shard"], ["_row", row_id], "_every", "_count")
    return numbered.select(*[f"`{c}`" for c in kept], "shard", (F.col("_count") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts stay together where the sizes allow it.

    A document's size is its text's UTF-8 bytes and 8 for its id. The tree's dimensions
    are size and language. ``grown_shard`` is null: adding a shard moves documents anywhere.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.crc32("lang").alias("lang"))
    sharded = shard_rows(docs, F.col("size"), "doc_id", {"size": F.log("size"), "lang": F.col("lang")}, F.col("text_crc32"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                          "slot", F.lit(None).cast("int").alias("grown_shard"))
