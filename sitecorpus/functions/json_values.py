"""Strict JSON parsing. Fields are read as variants to distinguish ``7``, ``7.0``, ``"7"``, null and missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse exactly one JSON value with the given struct or array schema; return null for any other input.

    ``from_json`` stops after the first value and ignores trailing text. To detect this, the text is wrapped in a
    JSON array with its own MD5 digest appended. The digest is parsed as the second element only if the text is
    exactly one value.
    """
    digest = F.md5(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    is_single_value = (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == digest
    )
    start_pattern = r"\A\s*\[" if schema.startswith("array") else r"\A\s*\{"
    return F.when(
        F.rlike(text, F.lit(start_pattern)) & is_single_value,
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )


def json_type_sql(field: str) -> str:
    """Return SQL for a variant field's type: ``STRING``, ``BIGINT``, ``VOID`` for JSON null, ``ABSENT``, and so on."""
    return f"coalesce(schema_of_variant({field}), 'ABSENT')"
