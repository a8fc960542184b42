"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.frames import create_local_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    """row data text_key text_sha256 keep_id group_size place found matches draw
    fingerprint component_id partition score license removed a.b""".split()
)


def table(spark, schema_ddl, rows):
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_random_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "vé", "ro", "di", "pu"),
):
    """Generate a reproducible sequence of random words that varies by seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
