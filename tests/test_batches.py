"""Batches are processed one slice at a time, so Python memory use does not grow with batch size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitecorpus.queries import extraction
from sitecorpus.runtime import batches


@pytest.mark.parametrize(
    "texts", [[], [None], ["ab", None, "", "åäö" * 50, "c", "de", "f" * 4, None]]
)
def test_slicing_does_not_drop_rows_or_truncate_text(texts, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    columns = pa.array(texts, pa.string()), pa.array(range(len(texts)), pa.int32())
    mapped = batches.map_texts(lambda text, i: f"{i} {text}", pa.string(), *columns)
    assert mapped.to_pylist() == [f"{i} {text}" for i, text in enumerate(texts)]


def test_parsing_memory_stays_bounded_as_batch_size_grows(spark, awkward, monkeypatch):
    captured_funcs, arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    extraction.extract_markdown(spark, awkward.folder)
    body = f"<main>{'<p>Some words of a paragraph, and <b>some in bold</b></p>' * 40}</main>"
    row = (
        body,
        '{"content_selectors": ["main"], "title_selector": "h1::text"}',
        True,
        False,
    )

    def measure_peak_memory(num_pages):
        tracemalloc.start()
        try:
            parsed = captured_funcs[0](*(pa.repeat(value, num_pages) for value in row))
            assert len(parsed.field("blocks").flatten()) == 40 * num_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)
    assert measure_peak_memory(800) < 1.5 * measure_peak_memory(100)
