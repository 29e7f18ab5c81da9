"""Small test corpora and vectors. All texts, including the malformed ones, are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOC_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document bytes kept cut starts stops start weight anchor id_hash text_hash row node cell "
    "component size position queue copy draw score word n n_tokens tokens block code _rows _salt"
).split() + ["a.b c"]

_WORDS = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "ne", "su", "té", "vo"], repeat=3)
]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (900, None, "en", "a"),
    (901, "", "en", "a"),
    (902, " \t\r\n\x0b\x0c ", None, None),
    (903, "12 345 !?", "en", None),
    (904, "ONE word\x00 É 𝟘   ️", None, "é"),
    (905, "x" * 3000, "en", "b"),
    (None, generate_text(906, 60), "en", "a"),
    (None, None, None, None),
    *[(907, generate_text(907, 70), "en", "b")] * 2,
    (908, generate_text(908, 50), "en", "a"),
    (908, generate_text(909, 50), "en", "b"),
    (-(2**63), generate_text(910, 3), "en", "Z"),
]


def _create_df(spark, rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return _create_df(spark, rows, DOC_SCHEMA)


def embeddings(spark, rows):
    """Create a DataFrame from ``(vec_id, embedding[, label])`` rows, plus conflicting columns."""
    return _create_df(spark, rows, VECTOR_SCHEMA)


def invalid_vectors(dim: int) -> list[tuple]:
    """Return vectors that deduplication must skip, in identical pairs that would otherwise match."""
    ones = [1.0] * (dim - 1)
    vectors = [
        None,
        [],
        [0.0] * dim,
        ones,
        *([*ones, x] for x in (None, np.nan, np.inf)),
    ]
    return [(9000 + i, vector, 0) for i, vector in enumerate(vectors * 2)]


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_component_ids(ids: list, edges) -> list:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
