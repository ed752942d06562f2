"""Global random order of records, dealt into shards: a two-pass external shuffle."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
# Bounds the broadcast table of bucket offsets; beyond it buckets grow instead.
MAX_BUCKETS = 1 << 19


def _shuffle_bucket(key: tuple, rows: pa.Table, seed: int) -> pa.Table:
    """Fisher-Yates shuffle of one bucket; sorting first makes a repeated task agree."""
    rows = rows.take(pc.sort_indices(rows, [("_order", "ascending")]))
    order = np.random.default_rng([seed, key[0].as_py()]).permutation(rows.num_rows)
    place = rows.column_names.index("_place")
    return rows.take(pa.array(order)).set_column(place, "_place", pa.array(np.arange(len(order)), pa.int64()))


def shuffle_into_shards(records: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All records in random order, in ``shards`` shards whose sizes differ by one row at most.

    Needs columns doc_id and text. The first pass scatters whole records by a seeded hash
    into buckets that fit in memory; the second shuffles each bucket. A record's rank is
    its bucket's offset plus its place, and each shard takes a range of ranks, so a bucket
    is written to one or two shards. The same records and seed give the same result.

    Returns the records with columns shard (from 0) and slot (gapless from 0 in a shard),
    which replace columns of these names. Null and empty texts are records like others;
    repeated rows each get their own slot. Fewer records than shards leave shards empty.
    """
    records = records.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = records.agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).first()
    buckets = min(MAX_BUCKETS, max(1, math.ceil((total.bytes or 0) / bucket_bytes)))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    dealt = records.withColumns({"_order": order, "_bucket": F.pmod(F.xxhash64(order), F.lit(buckets)), "_place": F.lit(0).cast("long")})

    # One row for each bucket, at most MAX_BUCKETS, so a single ordered window is cheap.
    before = F.sum("n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("_bucket").agg(F.count("*").alias("n")).select("_bucket", F.coalesce(before, F.lit(0)).alias("_offset"))

    placed = dealt.groupBy("_bucket").applyInArrow(lambda key, rows: _shuffle_bucket(key, rows, seed), dealt.schema)
    placed = placed.join(F.broadcast(offsets), "_bucket").withColumn("_rank", F.col("_offset") + F.col("_place"))
    each, longer = divmod(total.rows, shards)
    split = longer * (each + 1)
    late = F.col("_rank") - split
    return placed.withColumns({
        "shard": F.when(F.col("_rank") < split, F.floor(F.col("_rank") / (each + 1)))
        .otherwise(longer + F.floor(late / max(each, 1))).cast("int"),
        "slot": F.when(F.col("_rank") < split, F.col("_rank") % (each + 1)).otherwise(late % max(each, 1)),
    }).drop("_order", "_bucket", "_place", "_offset", "_rank")
