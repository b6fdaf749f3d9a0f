"""Shards of bounded size by extendible hashing.

Documents are hashed to 64 bits. The directory starts with one bucket; a bucket
with more bytes than a shard may have is split on the next bit of the hash, and
only that one, until every bucket fits. A document's shard is the bucket whose
bits its hash starts with. New documents go to the shard of their hash, and only
a shard that gets too large is split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

# Bits that one pass over the bucket sizes settles.
BITS_A_PASS = 8
HASH_BITS = 64


def _first_bits(hashed: Column, bits: Column) -> Column:
    """The first ``bits`` bits of a 64-bit hash as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(hashed), HASH_BITS, "0"), F.lit(1), bits)


def bucket_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """``bucket`` (its bits), ``depth`` and ``n_bytes`` of every bucket, from ``hash`` and ``n_bytes`` of documents.

    A bucket stays too large only if all of it has one and the same hash.
    """
    spark = sizes.sparkSession
    folder = new_work_dir(spark, "directory")
    done = None
    # Sizes by whole hash are summed once; each pass looks at the buckets still too large.
    rest = sizes.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"))
    for start in range(0, HASH_BITS, BITS_A_PASS):
        # The bytes under every prefix that this pass may use.
        prefixes = rest.groupBy(_first_bits(F.col("hash"), F.lit(start + BITS_A_PASS)).alias("bits")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.countDistinct("hash").alias("hashes")
        )
        depths = prefixes.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(start + BITS_A_PASS))))
        under = depths.groupBy(F.substring("bits", F.lit(1), F.col("depth")).alias("bucket"), "depth").agg(
            F.sum("n_bytes").alias("n_bytes"), F.sum("hashes").alias("hashes")
        )
        # A bucket exists if it fits and the one it was split from doesn't.
        fits = (F.col("n_bytes") <= limit) | (F.col("hashes") == 1)
        above = under.where(~fits).select(F.col("bucket").alias("parent"))
        parent = F.substring("bucket", F.lit(1), F.col("depth") - 1)
        leaves = under.where(fits & (F.col("depth") > start)).withColumn("parent", parent).join(above, "parent", "left_semi")
        if start == 0:
            leaves = leaves.select("bucket", "depth", "n_bytes").unionAll(
                under.where(fits & (F.col("depth") == 0)).select("bucket", "depth", "n_bytes")
            )
        leaves = write_stage(leaves.select("bucket", "depth", "n_bytes"), f"{folder}/buckets-{start}")
        done = leaves if done is None else done.unionAll(leaves)
        open_buckets = under.where(~fits & (F.col("depth") == start + BITS_A_PASS)).select(F.col("bucket").alias("open"))
        rest = rest.withColumn("open", _first_bits(F.col("hash"), F.lit(start + BITS_A_PASS)))
        rest = write_stage(rest.join(open_buckets, "open", "left_semi").drop("open"), f"{folder}/rest-{start}")
        if rest.isEmpty():
            break
    return done


def shard_documents(documents: DataFrame, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` (the bits of its bucket) and ``depth`` for every document.

    The texts of a shard have at most ``limit`` bytes, unless it is a single
    document, or copies of one row, larger than that. Null texts have no bytes.
    Shards are named by the bits of their hashes; a corpus that fits one shard has
    one with an empty name. Other columns are left out.
    """
    sized = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("hash"),
    )
    sized = write_stage(sized, f"{new_work_dir(documents.sparkSession, 'shards')}/sizes")
    directory = bucket_directory(sized.select("hash", "n_bytes"), limit).select(F.col("bucket").alias("shard"), "depth")
    # A document has one prefix to look up for each depth in use, of at most 65.
    depths = [F.lit(r["depth"]) for r in directory.select("depth").distinct().collect()]
    looked = sized.withColumn("depth", F.explode(F.array(*depths).cast("array<int>")))
    looked = looked.withColumn("shard", _first_bits(F.col("hash"), F.col("depth")))
    return looked.join(directory, ["shard", "depth"]).select("doc_id", "n_bytes", "shard", "depth")
