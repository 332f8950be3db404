"""Read and validate the HTTP responses in the fetch log."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.sources.tables import read_validated

IS_SUCCESS_STATUS = "coalesce(status BETWEEN 200 AND 299, false)"
IS_REDIRECT_STATUS = "coalesce(status IN (301, 302, 303, 307, 308), false)"
IS_GONE_STATUS = "coalesce(status IN (404, 410), false)"
IS_REDIRECT = f"({IS_REDIRECT_STATUS} AND coalesce(location_header, '') != '')"
IS_HTML = "coalesce(contains(content_type, 'text/html'), false)"

VALID_UTF8_BODY = "make_valid_utf8(body)"
"""The body, sanitized for Python workers. A single invalid UTF-8 byte would otherwise fail the whole job."""

_VALIDATION_ERROR_EXPR = rf"""
    CASE WHEN url NOT RLIKE r'(?i)\Ahttps?://[^/?#]' THEN 'bad_url'
         WHEN status IS NULL OR status NOT BETWEEN 100 AND 599 THEN 'no_status'
         WHEN {IS_REDIRECT_STATUS} AND coalesce(location_header, '') = '' THEN 'no_location'
         WHEN {IS_SUCCESS_STATUS} AND {IS_HTML} AND coalesce(body, '') = '' THEN 'no_body'
    END"""


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_validated(spark, path, "responses")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the validation error, or null for valid responses."""
    return responses.selectExpr("*", f"{_VALIDATION_ERROR_EXPR} AS problem")


def scan_responses(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read the log with a ``problem`` column and copy invalid responses to a new directory, ``quarantine_path``."""
    responses = validate_responses(read_responses(spark, path))
    responses.filter("problem IS NOT NULL").hint("rebalance").write.parquet(
        quarantine_path
    )
    return responses
