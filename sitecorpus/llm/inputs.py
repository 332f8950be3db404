"""Input table schemas and shared helpers for handling ids and column names."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.runtime.ranking import first_per_group
from sitecorpus.runtime.skew import broadcast_if_small
from sitecorpus.runtime.staging import stage
from sitecorpus.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the first row for each non-null ``key``, sorted by ``order_by`` ascending with nulls last.

    Checks the key column for duplicates first, to avoid shuffling full rows when there are none.
    """
    df = df.filter(f"{key} IS NOT NULL")
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    packed = df.selectExpr("struct(*) AS row")
    sort_exprs = [*(f"row.{column}" for column in order_by), "to_json(row)"]
    return first_per_group(packed, [f"row.{key}"], sort_exprs).select("row.*")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``."""
    excluded_ids = broadcast_if_small(stage(excluded_docs.select("doc_id").distinct()))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
