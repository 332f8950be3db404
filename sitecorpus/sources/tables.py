"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.schemas import TABLE_SCHEMAS, column_names


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with a table's schema. Raise on missing columns, which Spark would otherwise fill with nulls."""
    schema = TABLE_SCHEMAS[table]
    stored_columns = spark.read.parquet(path).columns
    missing = [
        column for column in column_names(schema) if column not in stored_columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)
