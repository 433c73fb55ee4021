"""Names and schemas of the input tables, and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a submission record, in export order.
SUBMISSION_COLUMNS = (
    "record_id", "title", "abstract", "topic", "modality", "panel", "presented_on", "time_slot",
    "room", "presenter", "responsible", "email", "phones", "city", "state", "country", "authors",
)

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.DateType() if c == "presented_on" else T.StringType())
       for c in SUBMISSION_COLUMNS[1:]]
)

# Columns of the oral and poster presentation lists.
LIST_COLUMNS = ("record_id", "title", "abstract", "topic", "modality", "responsible", "authors")

# Session setting: the number of partitions that input tables are spread over. Unset: their file splits.
INPUT_PARTITIONS = "spark.galley.inputPartitions"

# Names of the two presentation lists and the chapter each one belongs to.
PRESENTATION_LISTS = {"oral_list": "Oral", "poster_list": "Pôster"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The table keeps its file splits. A session that reads tables of a single row group can ask for
    more parallel work by setting ``spark.galley.inputPartitions``; rows are then spread round-robin
    over that many partitions.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
