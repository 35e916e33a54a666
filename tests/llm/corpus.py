"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  Two\twords\n",
    "no\u00a0break \x1c \x85 É é 😀 \x00 ▁",
    "x" * 200 + " " + "x" * 199 + "y",
    "1234 ... !!",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row name key range start budget chunk route parcel sender final label block tile place word "
    "count features grams probability prediction best terms cell lists others epoch salt _0 a.b"
).split()

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def documents(spark, rows):
    """Build a DataFrame from tuples of ID, text and optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    records = [
        dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names conflict with the operators' internal and output columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def preserves_conflicting_columns(df):
    """Return whether the default columns added by `with_conflicting_columns` are unchanged."""
    rows = (
        df.select([f"`{name}`" for name in INTERNAL_COLUMN_NAMES]).distinct().collect()
    )
    return [set(row) for row in rows] == [{"extra"}]


def spy_on_group_sizes(monkeypatch, module):
    """Patch `module.map_groups` and return a list that records each call's largest group size."""
    max_sizes = []
    original_map_groups = module.map_groups

    def map_groups_spy(groups, *args):
        max_sizes.append(groups.count().agg(F.max("count")).first()[0] or 0)
        return original_map_groups(groups, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return max_sizes


class TextGenerator:
    """Generates random text from a Zipf-like vocabulary built from the given syllables."""

    def __init__(self, seed=0, syllables="ka to mi ra su ne lo fi", size=2000):
        self.random = random.Random(seed)
        vocab_rng = random.Random(syllables)
        syllable_list = syllables.split()
        lengths = (vocab_rng.randint(1, 5) for _ in range(size))
        self.vocabulary = [
            "".join(vocab_rng.choices(syllable_list, k=length)) for length in lengths
        ]
        self._weights = [1 / rank for rank in range(1, size + 1)]

    def words(self, count):
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)
