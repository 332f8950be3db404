"""Helpers for building small test tables and comparing results."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256
from math import isclose
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from sitecorpus.runtime.session import session_settings
from sitecorpus.schemas import TABLE_SCHEMAS
from sitecorpus.sources.tables import read_table, table_path
from tests.brute_force import strings

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Tables(dict):
    """Mapping of table names to lists of rows, loaded lazily from a directory."""

    def __init__(self, folder):
        super().__init__()
        self.folder, self._models = str(folder), {}

    def __missing__(self, table):
        self[table] = [
            SimpleNamespace(**row)
            for row in pq.read_table(self.path(table)).to_pylist()
        ]
        return self[table]

    def path(self, table):
        return table_path(self.folder, table)

    def frame(self, spark, table):
        return read_table(spark, self.folder, table)

    def solved_by(self, model_cls):
        """Return a brute-force model of these tables, cached so its computed results are reused."""
        if model_cls not in self._models:
            self._models[model_cls] = model_cls(self)
        return self._models[model_cls]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def simulate_crash_at(target):
    """Patch the named ``sitecorpus`` function to raise ``Stopped``."""
    return patch(f"sitecorpus.{target}", side_effect=Stopped)


def write_rows(path, table, rows):
    """Write rows (dicts or tuples) to a single Parquet file using the table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_rows(table_path(str(folder), table), table, rows)
    return Tables(folder)


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def source(name="a", kind="seeded", **overrides):
    defaults = {
        "allowed_domains": [f"{name}.example"],
        "start_urls": [
            f"https://{name}.example/" + ("sitemap.xml" if kind == "sitemap" else "")
        ],
        "content_selectors": ["article"],
        "title_selector": "h1::text",
        "link_selectors": ["nav a::attr(href)"],
    }
    return {"source_name": name, "kind": kind, **defaults, **overrides}


def html(text="text", links=(), head=""):
    anchors = "".join(f'<a href="{link}">link</a>' for link in links)
    return f"<html><head>{head}</head><body><nav>{anchors}</nav><article>{text}</article></body></html>"


def sitemap(*locations, root="urlset"):
    return (
        f"<{root}>"
        + "".join(f"<url><loc>{location}</loc></url>" for location in locations)
        + f"</{root}>"
    )


def response(url, body=None, status=200, **fields):
    return {
        "url": url,
        "host": strings.host(url),
        "body": body,
        "status": status,
        "content_type": "text/html",
        **fields,
    }


def redirect(url, target, status=301):
    return response(url, status=status, location_header=target)


def make_fetch_log(*responses):
    """Assign sequential fetch IDs and timestamps one minute apart, unless a response sets its own."""
    return [
        {"fetch_id": fetch_id, "fetched_at": at(fetch_id), **row}
        for fetch_id, row in enumerate(responses, 1)
    ]


def page(name, text="text", source_system="a", **fields):
    url = f"https://site.example/{name}"
    return {
        "page_id": strings.page_id(url),
        "source_system": source_system,
        "source_url": url,
        "title": "",
        "markdown_content": text,
        "plain_text_content": strings.plain_text(text),
        "updated_at": None,
        "content_hash": sha256(text.encode()).hexdigest(),
        **fields,
    }


def built(build_id, day, *pages):
    return [{"build_id": build_id, "built_at": at(day * 1440), **row} for row in pages]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def corpus(spark, *pages):
    return frame(spark, "corpus", list(pages))


def data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}


def corrupt_files(paths):
    """Overwrite files with invalid data so that any attempt to read them fails."""
    for path in list(paths):
        path.write_bytes(b"spoiled")


def plan_nodes(df, run=False):
    """Return a DataFrame's physical plan nodes with AQE disabled. Set ``run`` to execute it and populate metrics."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        if run:
            nodes[0].execute().count()
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return nodes


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    exchanges = (
        node for node in plan_nodes(df, run=True) if node.nodeName() == "Exchange"
    )
    return [
        (
            list(node.schema().fieldNames()),
            node.longMetric("shuffleRecordsWritten").value(),
        )
        for node in exchanges
    ]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small relative tolerance."""

    def sort_key(row):
        normalized = [
            value.timestamp() if isinstance(value, datetime) else value for value in row
        ]
        return repr(
            [
                value
                for value, original in zip(normalized, row)
                if not isinstance(original, float)
            ]
        )

    def values_match(left, right):
        return (
            isclose(left, right, rel_tol=1e-9)
            if isinstance(left, float) and right is not None
            else left == right
        )

    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_and_check_schema(query, *args):
    """Run a query, and check the names, order and types of its columns against ``result_columns.txt``."""
    lines = (Path(__file__).parent / "result_columns.txt").read_text().splitlines()
    result = query(*args)
    assert (
        ", ".join(map(" ".join, result.dtypes))
        == dict(line.split(": ") for line in lines)[query.__name__]
    )
    return result
