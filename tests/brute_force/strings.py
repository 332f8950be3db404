"""Reference implementations of text normalization, URL handling, stemming and snippet extraction."""

import html
import re
import unicodedata
from functools import cache

URL_PATTERN = re.compile(
    r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL
)

# Inflectional suffixes removed by the Swedish Snowball stemmer.
SUFFIXES = (
    "a arna erna heterna orna ad e ade ande arne are aste en anden aren heten ern ar er heter or "
    "as arnas ernas ornas es ades andes ens arens hetens erns at andet het ast"
).split()


def squash(text):
    return " ".join(text.split())


def normalize_text(text):
    return None if text is None else squash(html.unescape(text))


def tidy(markdown):
    return re.sub(
        "\n\n+", "\n\n", "\n".join(map(str.rstrip, markdown.splitlines()))
    ).strip()


def plain_text(markdown):
    return normalize_text(markdown.replace("#", " "))


def split_url(url):
    return URL_PATTERN.match(url).groups()


def host(url):
    host_port = (split_url(url)[1] or "").rpartition("@")[2]
    is_bracketed = host_port.startswith("[") and "]" in host_port
    return (
        host_port[: host_port.index("]") + 1]
        if is_bracketed
        else host_port.partition(":")[0]
    ).lower()


def origin(url):
    scheme, authority, _, _ = split_url(url)
    return f"{scheme}://{authority}".lower() if scheme and authority else None


def page_id(url):
    _, authority, path, _ = split_url(url)
    return ((authority or "") + (path.rstrip("/") or "/")).replace("/", "__")


def request_key(url):
    base_url, _, query = url.partition("#")[0].partition("?")
    params = sorted(filter(None, query.split("&")))
    return f"{base_url}?{'&'.join(params)}" if params else base_url


def remove_dot_segments(path):
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output.rpartition("/")[0]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = output + segment
    return output


def resolve_url(base_url, href):
    scheme, authority, path, query = split_url(href.strip())
    base_scheme, base_authority, base_path, base_query = split_url(base_url)
    if scheme is None and authority is None:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif path.startswith("/"):
            path = remove_dot_segments(path)
        else:
            base_dir = (
                "/"
                if authority is not None and not base_path
                else base_path[: base_path.rfind("/") + 1]
            )
            path = remove_dot_segments(base_dir + path)
    else:
        path = remove_dot_segments(path)
    parts = (
        ("{}:", scheme or base_scheme),
        ("//{}", authority),
        ("{}", path),
        ("?{}", query),
    )
    return "".join(
        template.format(part) for template, part in parts if part is not None
    )


def tokens(text):
    chars = (
        c
        for c in unicodedata.normalize("NFD", text or "")
        if not unicodedata.category(c).startswith("M")
    )
    return re.findall("[a-z]+", "".join(chars).lower())


@cache
def stem(word):
    boundary = re.search("[aeiouy][^aeiouy]", word)
    r1_start = max(boundary.end(), 3) if boundary else len(word)
    matching_suffixes = [
        suffix for suffix in SUFFIXES if word[r1_start:].endswith(suffix)
    ]
    if matching_suffixes:
        word = word.removesuffix(max(matching_suffixes, key=len))
    elif word[r1_start:].endswith("s") and word[-2] in "bcdfghjklmnoprtvy":
        word = word[:-1]
    if word[r1_start:].endswith(("dd", "gd", "nn", "dt", "gt", "kt", "tt")):
        word = word[:-1]
    for ending, replacement in (
        ("lig", ""),
        ("ig", ""),
        ("els", ""),
        ("fullt", "full"),
    ):
        if word[r1_start:].endswith(ending):
            return word.removesuffix(ending) + replacement
    return word


def terms(text):
    return [stem(token) for token in tokens(text)]


@cache
def lower_case(text):
    return "".join(char.lower()[0] for char in text)


def snippet(text, query):
    """Return the offset of the first query word match and the excerpt around it, or None and the leading text."""
    text = squash(text)
    offsets = [
        offset
        for word in lower_case(query).split()
        if (offset := lower_case(text).find(word)) >= 0
    ]
    if not offsets:
        return None, text[:220]
    start = max(min(offsets) - 110, 0)
    return min(offsets), "..." * (start > 0) + text[
        start : start + 220
    ].strip() + "..." * (start + 220 < len(text))
