"""Small synthetic inputs for the text operator tests."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "ÄÖ straße İstanbul\u00a0café 東京 \U0001f600 a\x00b \x1c \x85",
    "same line\nsame line\r\n\nsame line\n \n ",
    "la " * 40,
    "x" * 70,
]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples, with at most two partitions."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ID."""
    return make_df(spark, enumerate(texts))


def collect_sorted_by_id(df, key="doc_id"):
    """Collect the rows and sort them by ID."""
    return sorted(df.collect(), key=lambda row: row[key])


def generate_words(
    seed, n_words, syllables=("ba", "ko", "mi", "ru", "sé", "ta", "vel", "shi")
):
    """Generate synthetic words with a skewed frequency distribution, as in natural language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
        for _ in range(n_words)
    ]


def split_lowercase_words(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
