"""Folders of pipe-delimited text files, read as feed lines and written from them.

A folder holds ``book.txt``, ``book_author.txt``, ``customer.txt``,
``orders.txt`` and ``ordering.txt`` (no header, no quoting); missing files are
empty. Spark reads the files in parallel splits; a line's number in its file is
the count of lines in the file's earlier splits plus its position inside its own
split. Splits are counted in one small aggregate and positions are numbered per
split, so no step numbers a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.session import checkpointed
from quire.sources.feed import FEED_LAYOUT
from quire.sources.files import file_system

FEED_FILES = ["batch_id", "file"]


def _numbered(lines: DataFrame, batch_id) -> DataFrame:
    """Feed lines with their numbers, from a scan of text files."""
    raw = checkpointed(lines.select(
        F.col("value").alias("line"), batch_id.cast("long").alias("batch_id"),
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos")).filter(F.col("file").isin(*FEED_LAYOUT)))
    earlier = Window.partitionBy(*FEED_FILES).orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (raw.groupBy(*FEED_FILES, "split").agg(F.count("*").alias("n"))
               .select(*FEED_FILES, "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy(*FEED_FILES, "split").orderBy("pos")
    return (raw.join(offsets, [*FEED_FILES, "split"])
            .select("batch_id", "file", (F.col("offset") + F.row_number().over(within)).cast("long").alias("line_no"), "line"))


def _text(spark: SparkSession):
    return spark.read.option("pathGlobFilter", "*.txt").option("lineSep", "\n")


def read_feed_folder(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The lines of one folder's feed files as (batch_id, file, line_no, line)."""
    return _numbered(_text(spark).text(folder), F.lit(batch_id))


def read_feed_folders(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all feeds under ``root``, where each folder's name is its batch id."""
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]*$", 1)
    return _numbered(_text(spark).option("recursiveFileLookup", "true").text(root), number)


def write_feed_folders(feed_line: DataFrame, root: str) -> None:
    """Write feed lines as text files, in line order: ``root/<batch_id>/<file>``.

    Each file is written by one task as a stream, so its lines only pass
    through. ``root`` must not exist yet.
    """
    spark = feed_line.sparkSession
    parts = f"{root.rstrip('/')}/_parts"
    fs, _ = file_system(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(path(root)):
        raise FileExistsError(root)
    names = list(FEED_LAYOUT)
    # Numbers as partition columns: for strings Spark would sort once more, without the line numbers.
    file = F.array_position(F.array(*map(F.lit, names)), F.col("file")).cast("int").alias("f")
    (feed_line.filter(F.col("file").isin(names)).select(F.col("batch_id").alias("b"), file, "line_no", "line")
     .repartition("b", "f").sortWithinPartitions("b", "f", "line_no").select("b", "f", "line")
     .write.partitionBy("b", "f").text(parts))
    for batch in fs.listStatus(path(parts)):
        if batch.isDirectory():
            target = f"{root.rstrip('/')}/{batch.getPath().getName().removeprefix('b=')}"
            fs.mkdirs(path(target))
            for file in fs.listStatus(batch.getPath()):
                name = names[int(file.getPath().getName().removeprefix("f=")) - 1]
                written = [s.getPath() for s in fs.listStatus(file.getPath()) if s.getPath().getName().startswith("part-")]
                if len(written) != 1 or not fs.rename(written[0], path(f"{target}/{name}")):
                    raise OSError(f"cannot write {target}/{name}")
    fs.delete(path(parts), True)
