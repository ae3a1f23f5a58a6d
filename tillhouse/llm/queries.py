"""Queries that run each corpus operator on a dataset's full ``documents`` or ``embeddings`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.simhash import find_simhash_groups
from tillhouse.llm.subwords import decode_documents, encode_documents
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tillhouse.llm.top_k import index_vectors, quantize_vector, search_top_k

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences and the CRC of its ids."""
    docs = read_documents(spark, folder)
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    pieces = tokenize_documents(
        docs, tokenizer_path, packing.SEQUENCE_CAPACITY, packing.EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def histogram_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in 16 shards balanced by bytes, and the CRC of its text."""
    sharded = shard_documents(
        read_documents(spark, folder).select("doc_id", "text"), shards=16
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def sentencepiece_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that the round trip is lossless."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    docs = read_documents(spark, folder).selectExpr(
        "doc_id", "text", "sha2(text, 256) AS original"
    )
    decoded = decode_documents(
        encode_documents(docs, model_path, dropout=0.1, seed=0), model_path
    )
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).selectExpr(
        "doc_id",
        "ids",
        "coalesce(length(ids) div 4, 0) AS n_pieces",
        "decoded_sha256",
        "decoded_sha256 <=> original AS lossless",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of them; the rest are ``held_out``."""
    docs = read_documents(spark, folder)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near duplicates within its label and the first vector of its group."""
    return find_near_duplicate_vectors(read_embeddings(spark, folder)).rows


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remainder."""
    return dedup_lines(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with vectors quantized to 1/64."""
    vector = quantize_vector(F.col("embedding"), 64).alias("vector")
    vectors = read_embeddings(spark, folder).select("vec_id", vector)
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return search_top_k(index_vectors(vectors), queries, k=20)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the first document of its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_simhash_groups(read_documents(spark, folder)).withColumn(
        "fingerprint", hex_fingerprint
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count in duplicate substrings and a digest of the remainder."""
    return remove_duplicate_substrings(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
