"""Small datasets and helpers for the corpus operator tests. All texts are synthetic."""

import hashlib
import random
import struct
import zlib

from pyspark.sql.functions import length, lit

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "id",
    "ids",
    "score",
    "spans",
    "length",
    "offset",
    "count",
    "digest",
    "component_id",
    "c0",
    "a.b",
)


def generate_text(seed, word_count):
    """Generate random text with almost no repeated word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 11)))
        for _ in range(word_count)
    )


def replace_random_words(text, edit_count, seed):
    """Return the text with up to ``edit_count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(
        range(len(words)), min(edit_count, len(words))
    ):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two words",
    "two\tWORDS ",
    "Two words",
    "I'LL say it's   spaced\n\n\n  out \x1c\x1f\x85\xa0  oddly  ",
    "naïve café é ́ ΟΔΟΣ İstanbul 日本語のテキスト 👩‍👩‍👧 ١٢٣",
    "nul\x00 \x00 bytes \x00\x00",
    "<|endoftext|> in the middle<|startoftext|>of a text",
    "a" * 5001,
    "ab" * 1500 + "=" * 777 + " " * 300 + "1234567890" * 90,
    generate_text(1, 30_000),
]


def create_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame in up to three partitions, with extra columns that conflict with operator columns."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.select(
        "*",
        lit(None).cast("string").alias("lang"),
        lit("test").alias("source"),
        length("text").cast("long").alias("n_chars"),
        *(lit("extra").alias(name) for name in CLASHING_COLUMNS),
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids):
    return zlib.crc32(pack_ids(ids))
