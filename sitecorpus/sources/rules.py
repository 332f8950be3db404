"""Read and validate source rules, which define what to crawl on each site and how to parse its pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions.json_values import json_type_sql, parse_json_strict
from sitecorpus.functions.markup import ELEMENT_SELECTOR, VALUE_SELECTOR
from sitecorpus.runtime.staging import stage
from sitecorpus.schemas import TABLE_SCHEMAS, column_names

IS_SUPPORTED_KIND = "kind IN ('sitemap', 'seeded')"

_STRING_FIELDS = ("name", "kind", "title_selector")
_REQUIRED_LIST_FIELDS = ("allowed_domains", "start_urls", "content_selectors")
_OPTIONAL_LIST_FIELDS = ("updated_meta_names", "exclude_url_prefixes", "link_selectors")


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 rule file under ``path`` as one row, using its file path as the ``config_id``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS config_id", "value AS config_text"
    )


def parse_rule_files(configs: DataFrame) -> DataFrame:
    """Parse each rule file into one row with its ``records`` and any ``problem`` that invalidates the whole file."""
    fields_ddl = ", ".join(
        f"{name} variant"
        for name in (*_STRING_FIELDS, *_REQUIRED_LIST_FIELDS, *_OPTIONAL_LIST_FIELDS)
    )

    def is_string_list(name: str) -> str:
        items = f"try_cast(record.{name} AS array<variant>)"
        return f"coalesce(forall({items}, item -> {json_type_sql('item')} = 'STRING'), false)"

    error_cases = [
        ("record IS NULL", "not an object"),
        *(
            (
                f"{json_type_sql(f'record.{name}')} != 'STRING'",
                f"{name} must be a string",
            )
            for name in _STRING_FIELDS
        ),
        *(
            (f"NOT {is_string_list(name)}", f"{name} must be a list of strings")
            for name in _REQUIRED_LIST_FIELDS
        ),
        *(
            (
                f"record.{name} IS NOT NULL AND NOT {is_string_list(name)}",
                f"{name} must be a list of strings",
            )
            for name in _OPTIONAL_LIST_FIELDS
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{message}'" for condition, message in error_cases
    )
    record_errors = f"transform(records, (record, i) -> concat('record ', i + 1, ': ', CASE {when_clauses} END))"
    parsed = configs.select(
        "config_id",
        parse_json_strict("config_text", f"array<struct<{fields_ddl}>>").alias(
            "records"
        ),
    )
    return parsed.selectExpr(
        "*",
        f"IF(records IS NULL, 'not a JSON array of objects', get(array_compact({record_errors}), 0)) AS problem",
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NOT NULL").select("config_id", "problem")


def extract_source_rules(parsed: DataFrame) -> DataFrame:
    """Explode valid files into typed rows. Records that repeat an earlier name in their file are ``shadowed``."""
    records = parsed.selectExpr(
        "config_id",
        "try_cast(records.name AS array<string>) AS names",
        "posexplode(IF(problem IS NULL, records, NULL)) AS (i, record)",
    )
    typed_records = records.selectExpr(
        "config_id",
        "i + 1 AS position",
        "string(record.name) AS source_name",
        *(f"string(record.{name}) AS {name}" for name in _STRING_FIELDS[1:]),
        *(
            f"coalesce(CAST(record.{name} AS array<string>), array()) AS {name}"
            for name in (*_REQUIRED_LIST_FIELDS, *_OPTIONAL_LIST_FIELDS)
        ),
        "array_position(names, string(record.name)) <= i AS shadowed",
    )
    return typed_records.selectExpr(
        "config_id",
        "position",
        *column_names(TABLE_SCHEMAS["sources"]),
        f"{IS_SUPPORTED_KIND} AS kind_supported",
        "shadowed",
    )


def read_sources(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules from one JSON rule file or from a Parquet table."""
    if not str(path).endswith(".json"):
        return spark.read.schema(TABLE_SCHEMAS["sources"]).parquet(path)
    parsed = parse_rule_files(read_rule_files(spark, path))
    validation = parsed.select("problem").first()
    if validation is None or validation.problem:
        raise ValueError(
            f"Invalid rule file {path}: {validation.problem if validation else 'it is empty'}"
        )
    return stage(
        extract_source_rules(parsed)
        .filter("NOT shadowed")
        .select(column_names(TABLE_SCHEMAS["sources"]))
    )


def select_sources(sources: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter sources by name, or return all if no names are given. Raise on an unknown name."""
    if not names:
        return sources
    selected = sources.filter(F.col("source_name").isin(list(names)))
    unknown_names = set(names) - set(
        selected.agg(F.collect_set("source_name")).first()[0]
    )
    if unknown_names:
        raise ValueError(f"Unknown source: {', '.join(sorted(unknown_names))}")
    return selected


def validate_sources(sources: DataFrame) -> None:
    """Fail on an unsupported kind or selector, before any page is read."""

    def find_first_mismatch(selectors_sql: str, pattern: str):
        return F.get(
            F.filter(F.expr(selectors_sql), lambda selector: ~selector.rlike(pattern)),
            0,
        )

    invalid_selector = F.coalesce(
        find_first_mismatch("content_selectors", ELEMENT_SELECTOR),
        find_first_mismatch(
            "array_prepend(coalesce(link_selectors, array()), title_selector)",
            VALUE_SELECTOR,
        ),
    )
    errors = sources.withColumn("selector", invalid_selector).selectExpr(
        "source_name",
        f"IF({IS_SUPPORTED_KIND}, concat('selector: ', selector), concat('kind: ', kind)) AS fault",
    )
    first_error = errors.filter("fault IS NOT NULL").first()
    if first_error:
        raise ValueError(
            f"Source {first_error.source_name} has an unsupported {first_error.fault}"
        )
