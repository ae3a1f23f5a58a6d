import pytest

from tests.llm.corpus import counted
from tillhouse.llm.__main__ import COMMANDS, main
from tillhouse.llm.queries import BYTE_LEVEL_TOKENIZER, SENTENCEPIECE_MODEL
from tillhouse.llm.tokens import resolve_tokenizer_path


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_commands_chain_via_output_directories(spark, data_dir, tmp_path):
    def run(name, input_path, *options):
        main([name, input_path, str(tmp_path / name), *options], spark)
        assert not spark.read.parquet(str(tmp_path / name)).isEmpty()
        return str(tmp_path / name)

    docs_path, vectors_path = (
        f"{data_dir}/sf0.001/{name}.parquet" for name in ("documents", "embeddings")
    )
    model_args = "--model", resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    cleaned_path = run("keep-languages", docs_path, "--labelled", docs_path)
    for name in ("dedup-lines", "dedup-documents", "redact"):
        cleaned_path = run(name, cleaned_path)
    shards_path = run(
        "shard",
        run("decode", run("encode", cleaned_path, *model_args), *model_args),
        "--shards",
        "3",
    )
    run(
        "pack", shards_path, "--tokenizer", resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    run("dedup-passages", shards_path)
    run("dedup-vectors", vectors_path)
    run("search", vectors_path, "--queries", vectors_path, "--k", "1")

    cleaned_df, sharded_df = (
        spark.read.parquet(path) for path in (cleaned_path, shards_path)
    )
    assert counted(sharded_df, *cleaned_df.columns) == counted(cleaned_df)
