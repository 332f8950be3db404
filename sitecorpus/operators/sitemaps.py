"""Parse sitemaps and sitemap indexes and extract their entries."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sitecorpus.operators.routing import IS_EXCLUDED, route_to_sources
from sitecorpus.runtime.batches import map_texts
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.sources.responses import VALID_UTF8_BODY, IS_SUCCESS_STATUS

register_module_by_value(__name__)

# Skip any declarations and comments, then match a sitemap root element or a DOCTYPE too complex to skip.
_XML_PROLOG_PATTERN = r"(?:[^<]++|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>\[]*+>)*+"
_SITEMAP_START_PATTERN = rf"(?s)\A{_XML_PROLOG_PATTERN}<(?:!DOCTYPE|(?:[^\s<>:]++:)?(?:urlset|sitemapindex)(?![^\s/>]))"
MAY_BE_SITEMAP = f"({IS_SUCCESS_STATUS} AND body RLIKE r'{_SITEMAP_START_PATTERN}')"
SITEMAP_STATE_SQL = """
    CASE WHEN sitemap.kind IS NULL THEN 'malformed' WHEN size(sitemap.entries) = 0 THEN 'empty' ELSE 'ok' END"""

_ENTRY_TYPE = pa.struct({"loc": pa.string(), "lastmod": pa.string()})
_SITEMAP_TYPE = pa.struct(
    {"kind": pa.string(), "entries": pa.list_(_ENTRY_TYPE), "error": pa.string()}
)


def _read_sitemap(body: str) -> dict | None:
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError as error:
        return {"error": str(error)}
    kind = root.tag.rpartition("}")[2]
    if kind not in ("urlset", "sitemapindex"):
        return None
    entries = [
        {
            field.tag.rpartition("}")[2]: "".join(field.itertext()).strip()
            for field in reversed(entry)
        }
        for entry in root
    ]
    return {"kind": kind, "entries": entries}


def _read_sitemaps(bodies: pa.Array) -> pa.Array:
    return map_texts(
        lambda body: _read_sitemap(body) if body else None, _SITEMAP_TYPE, bodies
    )


def parse_sitemap_body(condition: str = MAY_BE_SITEMAP) -> Column:
    """Parse sitemap bodies into a struct of ``kind``, ``entries`` and ``error`` for rows matching a SQL condition.

    ``from_xml`` can neither match names across namespace prefixes nor preserve the order of differently named entries,
    so the few bodies that start like a sitemap are parsed in a Python UDF.
    """
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the result.
    parse_udf = F.arrow_udf(
        _read_sitemaps, from_arrow_type(_SITEMAP_TYPE)
    ).asNondeterministic()
    return parse_udf(F.expr(f"IF({condition}, {VALID_UTF8_BODY}, NULL)"))


def parse_sitemaps(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``fetch_id``, ``sitemap`` and ``extra_columns`` for sitemap responses, including malformed ones."""
    parsed = responses.where(MAY_BE_SITEMAP).withColumn("sitemap", parse_sitemap_body())
    return parsed.where("sitemap IS NOT NULL").select(
        "fetch_id", *extra_columns, "sitemap"
    )


def explode_sitemap_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry of each well-formed sitemap, regardless of its URL or content type."""
    entries = parsed.selectExpr(
        "* EXCEPT (sitemap)",
        "sitemap.kind",
        "posexplode(sitemap.entries) AS (i, entry)",
    )
    return entries.selectExpr(
        "* EXCEPT (kind, i, entry)",
        "i + 1 AS position",
        "kind AS sitemap_kind",
        "entry.*",
    )


def check_sitemap_health(parsed: DataFrame) -> DataFrame:
    """Classify each sitemap as ``ok``, ``empty`` or ``malformed`` to distinguish parse failures from empty sitemaps."""
    return parsed.selectExpr(
        "* EXCEPT (sitemap)",
        f"{SITEMAP_STATE_SQL} AS state",
        "array_size(sitemap.entries) AS entry_count",
        "sitemap.error",
    )


def filter_sitemap_entries(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the entries with a non-empty, non-excluded URL from all sitemaps on each sitemap source's site."""
    routed = route_to_sources(responses, sources).where("kind = 'sitemap'")
    return (
        explode_sitemap_entries(
            parse_sitemaps(routed, "source_name", "exclude_url_prefixes")
        )
        .withColumnRenamed("loc", "url")
        .where(f"url != '' AND NOT {IS_EXCLUDED}")
        .selectExpr("source_name", "fetch_id", "position", "sitemap_kind", "url AS loc")
    )
