"""A folder (or glob) of plain text files read as lines tagged with their file.

Spark's text source reads files line by line (LF, CR LF or CR), splits large
files across tasks and, like a Hadoop input format, skips files whose name
starts with ``_`` or ``.`` (markers and checksums).  The file of each line
comes from the hidden ``_metadata`` column, whose path is percent-encoded;
``+`` is left alone by the encoder, so it is protected before decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_uri


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, text): one row per line of every visible file under ``path``; ``path`` is the file's URI."""
    df = spark.read.text(path)
    return df.select(decode_uri("_metadata.file_path").alias("path"), F.col("value").alias("text"))
