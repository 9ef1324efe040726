"""Readers for the input tables in a data directory.

Tables are stored at ``<data_dir>/<name>.parquet``. Ratings, users, movies, wines and mails may
instead be provided as raw text files in ``<data_dir>/<name>/``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    endswith,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    substring,
)

from starfold.operators.ranking import with_sorted_positions
from starfold.operators.skew import join_dimension
from starfold.sources.feeds import (
    FEEDS,
    Feed,
    filter_valid_lines,
    filter_rejected_lines,
)
from starfold.sources.schemas import SCHEMAS
from starfold.sources.storage import TableStore, glob_paths, materialize

# Wine and mail files have no ID column, so the line number serves as a surrogate key.
_LINE_NUMBER_ID_COLUMNS = {"wines": "sample_id", "mails": "mail_id"}
# Users and movies are deduplicated by primary key, keeping the latest record.
_PRIMARY_KEY_COLUMNS = {"users": "user_id", "movies": "movie_id"}


def _get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"The input '{name}' is missing: there is no {path}.")
    return path


def _has_text_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in FEEDS and bool(glob_paths(spark, f"{data_dir}/{name}"))


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as bytes, with its ``file``, input split and a ``scan_no`` that is sequential per split."""
    reader = spark.read.option("lineSep", "\n")
    lines = reader.text(path)
    file_name_col = "_metadata.file_name"
    file_id_col = "_metadata.file_path"
    if "file_name" in lines.columns:
        lines = reader.schema("value string, file_name string").text(path)
        file_name_col = "file_name"
        file_id_col = "file_name"
    return lines.select(
        col("value").cast("binary"),
        col(file_name_col).alias("file_name"),
        col(file_id_col).alias("file"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("scan_no"),
    )


def read_text_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read text files as undecoded lines with the columns of the ``feed_lines`` table.

    A file may also be a ``file_name=<name>`` partition directory whose part files are ordered by name.
    Large files are read in splits, and only per-split line counts are shuffled to number the lines.
    The scan is materialized first because a second scan might produce different split boundaries.
    """
    lines = materialize(_scan_lines(spark, path))
    split_keys = ["file", "file_path", "file_block_start"]
    split_sizes = lines.groupBy(*split_keys).agg(
        F.min("scan_no").alias("first_scan_no"), count("*").alias("lines")
    )
    split_offsets = with_sorted_positions(
        split_sizes, [], split_keys, col("lines")
    ).select(
        *split_keys,
        (col("position") - col("first_scan_no") + 1).alias("shift"),
        F.min("position")
        .over(Window.partitionBy("file"))
        .alias("lines_in_earlier_files"),
    )
    line_id = col("scan_no") + col("shift")
    trailing_cr_length = endswith("value", lit(b"\r")).cast("int")
    return join_dimension(lines, materialize(split_offsets), split_keys).select(
        line_id.alias("line_id"),
        lit(feed.name).alias("feed"),
        "file_name",
        (line_id - col("lines_in_earlier_files")).alias("line_no"),
        substring("value", 1, length("value") - trailing_cr_length).alias("line_bytes"),
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and parse a feed from its text files, falling back to the ``feed_lines`` table."""
    if _has_text_files(spark, data_dir, feed.name):
        return feed.parse(read_text_files(spark, f"{data_dir}/{feed.name}", feed))
    return feed.parse(read_table(spark, data_dir, "feed_lines"))


def _parsed_lines_to_table(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    valid_df = filter_valid_lines(parsed_df)
    if feed.name in _LINE_NUMBER_ID_COLUMNS:
        return valid_df.select(
            col("line_id").alias(_LINE_NUMBER_ID_COLUMNS[feed.name]), *feed.columns
        )
    if feed.name in _PRIMARY_KEY_COLUMNS:
        latest_record = max_by(struct(*feed.columns), "line_id")
        return (
            valid_df.groupBy(_PRIMARY_KEY_COLUMNS[feed.name])
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )
    return valid_df.select(*feed.columns)


def read_table(
    spark: SparkSession, data_dir: str, name: str, quarantine: TableStore | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    Text input is parsed and materialized, and rejected lines are written to ``quarantine`` if it is given.
    """
    if not _has_text_files(spark, data_dir, name) or glob_paths(
        spark, f"{data_dir}/{name}.parquet"
    ):
        return spark.read.schema(SCHEMAS[name]).parquet(
            _get_table_path(spark, data_dir, name)
        )
    feed = FEEDS[name]
    parsed_df = read_feed(spark, data_dir, feed)
    if quarantine:
        quarantine.write(f"{name}_quarantine", filter_rejected_lines(parsed_df))
    return materialize(_parsed_lines_to_table(parsed_df, feed))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table's existing and new files as a stream with its declared schema."""
    parent_dir, _, basename = _get_table_path(spark, data_dir, name).rpartition("/")
    # The file source requires a directory or a glob. Use a glob because a table may be a single file.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
