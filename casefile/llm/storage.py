"""Intermediate tables in the folder that the cluster shares."""

from pyspark.sql import DataFrame

from casefile.session import job_folder

# Writers hold a row group in memory, and whole texts fill it fast.
ROW_GROUP_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the written table.

    Costly columns are then computed once, lineage ends here, and a lost executor costs
    only the tasks that read the table.
    """
    path = job_folder(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
