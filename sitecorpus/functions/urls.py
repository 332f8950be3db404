"""URL parsing, canonical keys and reference resolution, following the generic syntax of RFC 3986.

URLs are not validated, escaped or decoded, because fetch logs contain URLs that strict parsers reject.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecorpus.functions.binding import let
from sitecorpus.functions.text import lower_case, strip

_SCHEME = r"[^:/?#]+:"
_SCHEME_AND_AUTHORITY = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
ORIGIN = rf"\A{_SCHEME}//[^/?#]+"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return lower_case(
        F.regexp_extract(
            url, rf"\A(?:{_SCHEME})?//(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1
        )
    )


def url_origin(url: Column | str) -> Column:
    """Return the lowercase ``scheme://authority``, or an empty string if there is none."""
    return lower_case(F.regexp_extract(url, ORIGIN, 0))


def request_target(url: Column | str) -> Column:
    """Return the path and query of a URL that has an origin. The path defaults to ``/``."""
    return F.concat(F.lit("/"), F.regexp_extract(url, rf"{ORIGIN}/?([^#]*)", 1))


def page_id(url: Column | str) -> Column:
    """Build a stable page ID from the authority and path, dropping trailing slashes and replacing ``/`` with ``__``."""
    pattern = rf"\A(?:{_SCHEME})?(?://([^/?#]*))?([^?#]*[^/?#])?"
    path = F.regexp_replace(F.regexp_extract(url, pattern, 2), r"\A\z", "/")
    return F.replace(
        F.concat(F.regexp_extract(url, pattern, 1), path), F.lit("/"), F.lit("__")
    )


def request_key(url: Column | str) -> Column:
    """Build a request deduplication key: the URL with no fragment and with sorted, non-empty query parameters."""
    base_url = F.substring_index(F.substring_index(url, "#", 1), "?", 1)
    query_params = F.array_remove(
        F.split(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&"), ""
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat_ws("?", base_url, F.when(F.contains(url, F.lit("?")), query))


def parent_domains(host: Column | str) -> Column:
    """Return the host and all its parent domains: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    return F.regexp_extract_all(host, F.lit(r"(?s)(?<![^.])(?=(.+))"), 1)


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """Resolve the trimmed ``href`` against ``base`` and drop the fragment."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, rf"\A{pattern}", 0)

    def resolve_reference(reference: Column) -> Column:
        base_dir = F.regexp_replace(
            extract_base_prefix(rf"{_SCHEME_AND_AUTHORITY}(?:[^?#]*/)?"),
            rf"\A(?:{_SCHEME})?//[^/]*\z",
            "$0/",
        )
        prefix = (
            F.when(reference.startswith("//"), extract_base_prefix(_SCHEME))
            .when(reference.startswith("/"), extract_base_prefix(_SCHEME_AND_AUTHORITY))
            .when(reference.rlike(rf"\A{_SCHEME}"), "")
            .otherwise(base_dir)
        )
        return (
            F.when(reference == "", extract_base_prefix("[^#]*"))
            .when(
                reference.startswith("?"),
                F.concat(extract_base_prefix("[^?#]*"), reference),
            )
            .otherwise(let(F.concat(prefix, reference), _remove_dot_segments))
        )

    return let(F.substring_index(strip(href), "#", 1), resolve_reference)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments. Most URLs have neither and are returned unchanged."""
    pattern = rf"(?s)\A({_SCHEME_AND_AUTHORITY})(?:\.\.?(?:/|(?![^?])))*+([^?]*)(.*)"
    path = F.regexp_replace(F.regexp_extract(url, pattern, 2), r"/\.\.?\z", "$0/")
    normalized_path = F.aggregate(
        F.split(path, "(?=/)"),
        F.lit(""),
        lambda acc, segment: F.when(
            segment == "/..", F.regexp_extract(acc, r"(?s)\A(.*)/", 1)
        )
        .when(segment == "/.", acc)
        .otherwise(F.concat(acc, segment)),
    )
    normalized_url = F.concat(
        F.regexp_extract(url, pattern, 1),
        normalized_path,
        F.regexp_extract(url, pattern, 3),
    )
    return F.when(url.rlike(r"\.(?<![^/:]\.)\.?(?![^/?])"), normalized_url).otherwise(
        url
    )
