"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import jobs
from loanloom.llm.minhash_dedup import drop_near_duplicates
from loanloom.llm.mixing import mix_documents
from loanloom.llm.packing import pack_documents
from loanloom.llm.rows import releasing_shuffles
from loanloom.llm.suffix_dedup import remove_repeats
from loanloom.llm.toxicity import drop_toxic
from loanloom.operators.frames import with_columns
from loanloom.sources.scratch import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and recompute ``n_chars`` if present."""
    deduped_df = remove_repeats(docs)
    updates = (
        {"n_chars": "CAST(length(text) AS BIGINT)"} if "n_chars" in docs.columns else {}
    )
    return with_columns(deduped_df, **updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mix_documents(docs, jobs.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 512 to 4,096 tokens."""
    return pack_documents(docs, jobs.subwords())


STAGES = [
    ("toxicity", filter_toxic),
    ("minhash_dedup", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        with releasing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
