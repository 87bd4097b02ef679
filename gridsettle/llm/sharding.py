"""Even shards by sampled splitters.

Records are ordered by (hash of the text, doc_id), so equal texts stand next
to each other.  A sample of keys, drawn with a chance in proportion to size,
gives the quantile boundaries that cut this order into ranges of about equal
bytes.  Running totals inside each range then subdivide it wherever a shard
ends, so shards differ by no more than one record, and a group of equal texts
larger than a shard spreads over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import documents, stored

SHARDS = 40
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 64
ROW_BYTES = 16
LEAST_LONG = -(2**63)


def _range_sql(cuts: list[tuple[int, int]], lo: int = 0, hi: int | None = None) -> str:
    """A binary search over the sorted cuts as nested CASE expressions: the number of cuts at or below the key."""
    hi = len(cuts) if hi is None else hi
    if lo == hi:
        return str(lo)
    mid = (lo + hi) // 2
    text_key, id_key = (f"({v + 1}L - 1L)" if v == LEAST_LONG else f"{v}L" for v in cuts[mid])
    below = f"text_key < {text_key} OR (text_key = {text_key} AND id_key < {id_key})"
    return f"CASE WHEN {below} THEN {_range_sql(cuts, lo, mid)} ELSE {_range_sql(cuts, mid + 1, hi)} END"


def _cuts(records: DataFrame, total: int, ranges: int, samples_per_range: int) -> list[tuple[int, int]]:
    """Quantile boundaries of a size-weighted sample; about ``ranges * samples_per_range`` keys reach the driver."""
    step = total / (ranges * samples_per_range)
    weight = F.col("size") * F.col("copies")
    draw = F.pmod(F.xxhash64("text_key", "id_key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    sample = records.filter(draw < weight / step).select("text_key", "id_key", F.greatest(weight, F.lit(step)).alias("w"))
    keys = sorted(tuple(r) for r in sample.collect())
    part, seen, cuts = sum(k[2] for k in keys) / ranges, 0.0, []
    for text_key, id_key, w in keys:
        if seen >= part * (len(cuts) + 1) and (not cuts or cuts[-1] < (text_key, id_key)):
            cuts.append((text_key, id_key))
        seen += w
    return cuts


def assign_shards(docs: DataFrame, shards: int = SHARDS, ranges_per_shard: int = RANGES_PER_SHARD,
                  samples_per_range: int = SAMPLES_PER_RANGE) -> DataFrame:
    """One row per record: doc_id, size, text_crc32, shard and slot (its gapless place in the shard).

    A null text counts as empty, null ids sort first, and repeated rows each
    get a slot of their own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    # Identical records travel as one row with a count, so no single key can fill a range.
    records = stored(
        records.groupBy("doc_id", "size", "text_crc32", "text_key").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("id_key", F.coalesce("doc_id", F.lit(LEAST_LONG))), "shard-records")
    total = records.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    cuts = _cuts(records, total, shards * ranges_per_shard, samples_per_range) if total else []

    ranged = records.withColumn("range", F.expr(_range_sql(cuts)))
    in_range = Window.partitionBy("range").orderBy("text_key", "id_key", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a window without a key is fine over so few.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(
        F.sum(F.col("size") * F.col("copies")).alias("range_bytes"), F.sum("copies").alias("range_rows"))
    offsets = offsets.select(
        "range", F.coalesce(F.sum("range_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("range_rows").over(before), F.lit(0)).alias("rows_before"))
    placed = (
        ranged.withColumn("bytes_in", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(in_range), F.lit(0)))
        .withColumn("rows_in", F.coalesce(F.sum("copies").over(in_range), F.lit(0)))
        .join(F.broadcast(offsets), "range")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select(
            "doc_id", "size", "text_crc32",
            F.floor((F.col("bytes_before") + F.col("bytes_in") + F.col("copy") * F.col("size")) / F.lit(max(total, 1) / shards))
            .cast("int").alias("shard"),
            (F.col("rows_before") + F.col("rows_in") + F.col("copy")).alias("place"))
        .withColumn("shard", F.least("shard", F.lit(shards - 1)))
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Places every document in one of 40 shards of near-equal bytes."""
    return assign_shards(documents(spark, tables)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
