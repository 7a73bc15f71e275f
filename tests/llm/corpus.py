"""Small test corpora. All text, names, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key text_key document copy kept score quality group fingerprint number new matches words"
    " lines stratum level count length row lane hash spans edits verdict"
).split()

_SYLLABLES = "ka lo mi ren tos va ul shi pe dra no qui".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, word_count, syllables=_SYLLABLES):
    """Generate random words of up to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_every_nth_word(text, n):
    """Replace every nth word with a placeholder."""
    words = text.split(" ")
    return " ".join(f"other{i}" if i % n == n - 1 else w for i, w in enumerate(words))


def edge_case_rows():
    """Return (id, text) rows covering nulls, blank and very long texts, duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\n\v\f"),
        (903, "One"),
        (904, "ÀÉ 😀\u00a0x\u2003y \ufeffz\x00 日本語のテキスト"),
        (905, generate_text("long", 120_000)),
        (906, "x" * 30_000),
        (907, generate_text("twice", 60)),
        (907, generate_text("twice", 60)),
        (908, generate_text("same id", 60)),
        (908, generate_text("other text", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-5, generate_text("negative", 60)),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of null-padded ``SCHEMA`` rows plus conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int").coalesce(1)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)


def generate_labelled_rows(count):
    """Yield (id, text, label) rows. Every fourth text is corrupted in one of three ways."""
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:1] * len(text.split())),
    ]
    for doc_id in range(count):
        text = generate_text(doc_id, 30 + doc_id % 50)
        yield (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, corruptions[doc_id % 3](text), 0)
        )
