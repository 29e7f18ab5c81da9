"""Jobs that run the operators on a directory's ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanloom.llm.embedding_dedup import group_similar_vectors
from loanloom.llm.language_id import fit_language_identifier
from loanloom.llm.lm_scoring import fit_language_model
from loanloom.llm.minhash import MinHash
from loanloom.llm.minhash_dedup import group_near_duplicates
from loanloom.llm.mixing import MixConfig, plan_mix
from loanloom.llm.neighbours import build_index
from loanloom.llm.packing import plan_packing
from loanloom.llm.subwords import SubwordTokenizer, tokenizer_file
from loanloom.llm.suffix_dedup import find_repeats
from loanloom.llm.token_counts import TokenCounter
from loanloom.llm.toxicity import ToxicityModel, fit_toxicity
from loanloom.operators.frames import with_columns
from loanloom.sources.tables import read_table

SOURCE_MIX = MixConfig(weights=(1, 2, 3))
TOXICITY_THRESHOLD = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns doc_id, text, lang, source and n_chars."""
    return read_table(spark, data_dir, "documents")


def subwords(tokenizer_dir: str | None = None) -> SubwordTokenizer:
    """Load the multilingual subword tokenizer used for scoring and sequence packing."""
    return SubwordTokenizer(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate selecting a deterministic evaluation fold; null ids match no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {fold})"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's spans covered by repeated 200-byte substrings and hash the remainder."""
    return find_repeats(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability with models trained on 80% of the corpus."""
    docs = with_columns(documents(spark, data_dir), held_out=in_fold(1, 5))
    model = fit_language_model(docs.where("NOT held_out"), subwords(tokenizer_dir))
    return model.score(docs, keep=["doc_id", "held_out"])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 80% of the corpus."""
    docs = with_columns(documents(spark, data_dir), held_out=in_fold(0, 5))
    prediction = fit_language_identifier(docs.where("NOT held_out")).predict()
    return docs.select("doc_id", "held_out", prediction.alias("guess")).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan how to pack the documents into training sequences of 512 to 4,096 tokens."""
    return plan_packing(documents(spark, data_dir), subwords(tokenizer_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document sampling for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(documents(spark, data_dir), SOURCE_MIX)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using the 32,000 SentencePiece pieces as a unigram vocabulary."""
    path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    n_tokens = TokenCounter.from_file(path, ranked=True).count()
    return documents(spark, data_dir).select("doc_id", n_tokens.alias("n_tokens"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles at a similarity threshold of 0.8."""
    return group_near_duplicates(documents(spark, data_dir), MinHash(shingle_words=4))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.where("vec_id % 50 = 0"), k=5)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out 25% of the labels."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {in_fold(2, 4)}")
    return fit_toxicity(documents(spark, data_dir), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability and flag those at or above the threshold."""
    score = toxicity_model(spark, data_dir).score()
    scored_df = documents(spark, data_dir).select(
        "doc_id", expr(in_fold(2, 4)).alias("held_out"), score.alias("score")
    )
    return with_columns(
        scored_df, predicted=f"CAST(score >= {TOXICITY_THRESHOLD}D AS INT)"
    )
