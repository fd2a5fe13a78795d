"""Utilities for finding, redacting, counting and formatting text spans."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from stopwise.llm.batches import column, map_column, text_or_empty

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value_start: int, score: double>>"
)


class Span(NamedTuple):
    """A match as code point offsets, with ``end`` exclusive. The value to redact begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float = 1.0


SpanFinder = Callable[[str], list[Span]]


def find_spans(
    docs: DataFrame, finder: SpanFinder, text_column: str, keep: Sequence[str]
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``spans`` that ``finder`` detects in its full text."""

    def find_in_batch(texts: pa.Array) -> list[list]:
        return [[finder(text) for text in texts.to_pylist()]]

    return map_column(
        docs, text_or_empty(text_column), find_in_batch, f"spans {_SPANS_SCHEMA}", keep
    )


def redact_spans(
    docs: DataFrame, finder: SpanFinder, text_column: str, mask: str
) -> DataFrame:
    """Mask the values that ``finder`` detects in the text, keeping all rows and columns. Null text stays null."""

    def redact(texts: pa.Array) -> list[list]:
        return [
            [text and mask_text(text, finder(text), mask) for text in texts.to_pylist()]
        ]

    texts = make_valid_utf8(column(text_column).cast("string"))
    return map_column(
        docs, texts, redact, f"`{text_column}` string", docs.columns
    ).select(*map(column, docs.columns))


def mask_text(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span's value with ``mask``. Overlapping or adjacent values are merged into a single mask."""
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Replace ``spans`` with a count per base kind, a SHA-256 of the base spans, and all spans as a string."""
    spans = col("spans")
    return spans_df.select(
        *(column(name) for name in spans_df.columns if name != "spans"),
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
