"""CLI for the corpus operators: ``python -m tillhouse.llm COMMAND INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    embedding_dedup,
    language,
    line_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    subwords,
    suffix_dedup,
    top_k,
)
from tillhouse.session import build_session
from tillhouse.sources.dataset import read_table

COMMANDS: list[Callable[..., DataFrame]] = []


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a subcommand. Its first parameter is the input table; the rest become CLI options."""
    COMMANDS.append(function)
    return function


@command
def keep_languages(
    docs: DataFrame, labelled: str, min_score: float = language.MIN_SCORE
):
    """Keep documents confidently classified as one of the languages in the labelled table."""
    model = language.train_language_model(read_table(docs.sparkSession, labelled))
    return language.filter_by_language(docs, model, min_score=min_score)


@command
def dedup_lines(docs: DataFrame, min_documents: int = line_dedup.MIN_DOCUMENTS):
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    return line_dedup.remove_duplicate_lines(docs, min_documents=min_documents)


@command
def dedup_documents(docs: DataFrame, max_distance: int = simhash.MAX_DISTANCE):
    """Keep one document from each group of near duplicates."""
    return simhash.remove_near_duplicates(docs, max_distance=max_distance)


@command
def dedup_passages(docs: DataFrame, length: int = suffix_dedup.MIN_LENGTH):
    """List and remove every passage that occurs more than once."""
    return suffix_dedup.remove_duplicate_substrings(docs, length)


@command
def redact(docs: DataFrame, mask: str = secret_scan.REDACTION_MASK):
    """Mask the secrets in every document."""
    return secret_scan.redact_secrets(docs, mask)


@command
def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0):
    """Encode text as SentencePiece token ids with BPE dropout."""
    return subwords.encode_documents(docs, model, dropout, seed)


@command
def decode(encoded: DataFrame, model: str):
    """Decode SentencePiece token ids back into text."""
    return subwords.decode_documents(encoded, model).drop("ids")


@command
def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
    end_id: int = packing.EOS_TOKEN_ID,
):
    """Tokenize the documents and pack them into sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(docs, tokenizer, capacity, end_id)
    )


@command
def shard(docs: DataFrame, shards: int):
    """Shuffle the documents into shards of roughly equal size in bytes."""
    return sharding.shard_documents(docs, shards)


@command
def dedup_vectors(
    embeddings: DataFrame, min_cosine: float = embedding_dedup.MIN_COSINE
):
    """Group near-duplicate embeddings within each label."""
    return embedding_dedup.find_near_duplicate_vectors(embeddings, min_cosine).rows


@command
def search(embeddings: DataFrame, queries: str, k: int = 20, scale: float = 64):
    """Find the top-k embeddings by inner product for each row of the query table."""
    vector = top_k.quantize_vector(F.col("embedding"), scale).alias("vector")
    index = top_k.index_vectors(embeddings.select("vec_id", vector))
    queries_df = read_table(embeddings.sparkSession, queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.search_top_k(
        index, queries_df.select("query_id", vector), k, skip_own=False
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler, master, source, output = map(
        options.pop, ("run", "master", "input", "output")
    )
    result = handler(read_table(spark or build_session(master), source), **options)
    if handler is shard:
        sharding.write_shards(result, output)
    else:
        result.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillhouse.llm")
    parser.add_argument(
        "--master", help="such as local[8]; by default what spark-submit chose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        subparser.add_argument("input", help="a Parquet path, or table:NAME")
        subparser.add_argument("output", help="a new folder")
        for option in list(inspect.signature(function).parameters.values())[1:]:
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=option.annotation,
                required=required,
                default=option.default,
                help=None if required else "default %(default)s",
            )
    return parser


if __name__ == "__main__":
    main()
