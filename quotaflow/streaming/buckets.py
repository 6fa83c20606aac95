"""Tables kept current by replacing only the hash buckets a batch touches.

A table is stored partitioned by ``bucket = pmod(xxhash64(key...), n)``.  An
update reads the touched buckets (partition pruning skips the rest), computes
their new contents, stores them in a folder of the batch, and overwrites just
those partitions from there (dynamic partition overwrite).  Every bucket written
holds at least one row: where a bucket's live rows all go away, a placeholder
row marked not live keeps the partition and hides the stale files.  Readers
use :func:`read_live`.

An overwrite deletes a partition before the new files move in, so a crash there
leaves the table without rows that only the batch's folder still has.  The
replayed batch finds them complete in that folder and finishes from it, so a
restart neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
LIVE = "is_live"
DEFAULT_BUCKETS = 64
#: Bits in a bitmap of Spark, and bits for each key that is looked up.
PAGE = 1 << 15
SLOTS_PER_KEY = 16
#: Codec of the stored batches, which takes about a quarter less room than Spark's usual one.
CODEC = "zstd"


def bucket_of(keys: Sequence[str], n: int) -> Column:
    """Hash bucket of ``keys`` in [0, n)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("long")


IDS_PER_BUCKET = 1_000_000


def id_range_bucket(key: str, ids_per_bucket: int = IDS_PER_BUCKET, fallback: int = DEFAULT_BUCKETS) -> Column:
    """Range bucket of an id made of a prefix and an increasing number.

    Sale ids grow with time, so new sales fall into the newest few buckets and a
    batch rewrites only those plus the buckets of the corrections it carries.
    Ids without a trailing number fall back to negative hash buckets."""
    c = F.col(key)
    digits = F.regexp_extract(c, r"([0-9]{1,18})$", 1)
    ranged = F.floor(digits.cast("long") / F.lit(ids_per_bucket)).cast("long")
    hashed = F.lit(-1) - F.pmod(F.xxhash64(c), F.lit(fallback))
    return F.when(digits != F.lit(""), ranged).otherwise(hashed).cast("long")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """All stored rows, placeholders included; None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_live(spark: SparkSession, path: str) -> DataFrame | None:
    df = read_table(spark, path)
    if df is None:
        return None
    return df.filter(F.col(LIVE)).drop(LIVE, BUCKET)


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct bucket numbers present in ``df`` (at most the bucket count)."""
    return [r[0] for r in df.select(BUCKET).distinct().collect()]


def existing_rows(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    df = read_table(spark, path)
    if df is None or not buckets:
        return None
    return df.filter(F.col(BUCKET).isin(buckets) & F.col(LIVE))


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored at ``path``; what an earlier attempt completed there is kept and returned."""
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("overwrite").parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def with_keys_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``keys``, without a shuffle of all the others.

    ``keys`` sets one of ``SLOTS_PER_KEY`` bits each in a broadcast bitmap, which drops most
    rows that cannot match where they are read; the join then decides about the rest."""
    slots = max(PAGE, SLOTS_PER_KEY * keys.count())
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    page, at = F.floor(slot / PAGE).cast("long"), slot % PAGE
    pages = keys.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    likely = rows.withColumn("page", page).join(F.broadcast(pages), "page").where(is_set).select(*rows.columns)
    return likely.join(keys.select(key), key, "left_semi")


def replace_batch(spark: SparkSession, rows: DataFrame, bucket: int, path: str) -> DataFrame:
    """Write ``rows`` as the whole partition ``bucket``; return them as stored.

    This is for tables with a partition for each batch: a replayed batch works out the same
    rows again, so they are neither stored elsewhere first nor gathered by bucket."""
    folder = f"{path}/{BUCKET}={bucket}"
    content = rows.drop(BUCKET).withColumn(LIVE, F.lit(True))
    content.write.mode("overwrite").parquet(folder, compression=CODEC)
    return spark.read.schema(content.schema).parquet(folder).drop(LIVE).withColumn(BUCKET, F.lit(bucket).cast("long"))


def replace_buckets(spark: SparkSession, rows: DataFrame, buckets: list[int], path: str, stage: str | None) -> DataFrame:
    """Overwrite the partitions ``buckets`` of the table at ``path`` with ``rows``; return the rows.

    ``rows`` carries the table's columns and ``bucket``; a placeholder row is
    added for each bucket so that an emptied bucket is replaced too.  ``stage``
    is a folder for this replacement alone: the contents are stored there first,
    and a repeated call with the same folder writes those contents again.  Rows are
    gathered by bucket, and a bucket too large for one task is split into several files.
    Without a ``stage``, the only bucket is written as by :func:`replace_batch`."""
    if stage is None:
        return replace_batch(spark, rows, *buckets, path)
    live = rows.withColumn(LIVE, F.lit(True))
    marks = spark.createDataFrame([(int(b),) for b in buckets], f"{BUCKET} long")
    for f in live.schema.fields:
        if f.name not in (BUCKET, LIVE):
            marks = marks.withColumn(f.name, F.lit(None).cast(f.dataType))
    marks = marks.withColumn(LIVE, F.lit(False)).select(*live.columns)
    content = stored_once(live.unionByName(marks), stage)
    (
        content.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    return content.filter(F.col(LIVE)).drop(LIVE)
