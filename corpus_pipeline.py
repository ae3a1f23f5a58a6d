"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve their input columns, regardless of column names. Every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.language import filter_by_language, train_language_model
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import BYTE_LEVEL_TOKENIZER, read_documents
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.simhash import remove_near_duplicates
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop low-confidence rows.

    Texts that are null, empty or contain no letters are dropped. Rows do not need a label or id to
    be kept, and duplicates are preserved. If no row is labelled, no text is identified.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents from all but the one with the largest id.

    All rows are kept, even if their text becomes empty. Rows sharing an id count as one document.
    """
    return remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each connected component.

    Fingerprints are connected if their Hamming distance is at most two. Null and empty texts form
    one component, and exact duplicate rows are kept once.
    """
    return remove_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets. All rows are kept; null texts and texts without secrets are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 1,024-token sequence.

    A null or empty text yields only the EOS token. Long texts are split into multiple pieces.
    """
    return pack_documents(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
