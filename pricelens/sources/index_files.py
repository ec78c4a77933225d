"""Read URL index text files into the ``toc_index`` shape.

Each index file holds one TOC URL per line.  ``read_index_folder`` reads
every file of a folder with Spark's text source (lines kept as written,
including blanks and carriage returns; cleaning happens downstream) and
names each line's file from the hidden ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import decode_file_name


def read_index_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """index_file, line for every line of the files in ``folder``."""
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    # _metadata.file_name is percent-encoded; '+' in a name is literal.
    return lines.select(decode_file_name(F.col("_metadata.file_name")).alias("index_file"), F.col("value").alias("line"))
