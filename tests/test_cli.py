"""End-to-end CLI tests that chain commands through real directories, as an operator would."""

import shutil

import pytest

from tests.rows import to_multiset
from tillhouse.cli import main
from tillhouse.cli.commands import COMMANDS

TRANSACTIONS_ARG = "--transactions {OUT}/store_transactions"
INVENTORY_ARG = "--inventory {OUT}/store_inventory"
PRODUCTS_ARG = "--products {IN}/product_snapshots.parquet"
QUARANTINE_ARG = "--quarantine {OUT}/aside"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a CLI runner that expands {IN} to the sample dataset and {OUT} to a temp directory."""
    for name in ("store_transactions", "store_inventory"):
        (tmp_path / name).mkdir()
        shutil.copyfile(
            f"{data_dir}/sf0.001/{name}.parquet", tmp_path / name / "delivery.parquet"
        )

    def run_command(*parts):
        paths = {"IN": f"{data_dir}/sf0.001", "OUT": tmp_path}
        return main([arg.format(**paths) for arg in " ".join(parts).split()], spark)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda directory: spark.read.parquet(str(tmp_path / directory))


def test_every_command_prints_help(capsys):
    for handler, _ in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([handler.__name__.replace("_", "-"), "--help"])
        assert handler.__doc__.split()[0] in capsys.readouterr().out


def test_end_to_end_from_api_responses_to_warehouse(run, stored):
    commands = [
        "land --responses {IN}/catalog_responses.parquet --landing {OUT}/landing --guard",
        "curate --landing {OUT}/landing --target {OUT}/products --name cli_products",
        "stream-catalog --landing {OUT}/landing --target {OUT}/current",
        f"publish-kpis {TRANSACTIONS_ARG} {INVENTORY_ARG} --products table:cli_products --since 2026-01-03"
        " --until 2026-01-04 --lakehouse {OUT} --targets sales=table:cli_sales",
        "compact-sales --target table:cli_sales",
        "load-nightly --stage {OUT}/kpis --date 2026-01-05 --target {OUT}/nightly",
        "copy --stage {OUT}/kpis --target {OUT}/copied",
        "merge --stage {OUT}/kpis --target {OUT}/merged",
        "stream-warehouse --stage {OUT}/kpis --target {OUT}/restated",
    ]

    assert [run(command) for command in commands] == len(commands) * [0]

    kpis = stored("kpis")
    assert len(to_multiset(kpis, "dt")) == 2
    for warehouse in ("copied", "merged", "nightly", "restated"):
        assert to_multiset(stored(warehouse), *kpis.columns) == to_multiset(kpis)
    assert set(to_multiset(stored("current"), "sku")) == set(
        to_multiset(stored("products"), "sku")
    ) - {(None,)}


@pytest.mark.parametrize(
    "command",
    [
        ("merge-history", PRODUCTS_ARG),
        ("publish-sales --until 2025-11-25", TRANSACTIONS_ARG, QUARANTINE_ARG),
        ("publish-inventory --until 2025-11-25", INVENTORY_ARG, QUARANTINE_ARG),
        (
            "refresh-kpis --before 2025-11-26",
            TRANSACTIONS_ARG,
            PRODUCTS_ARG,
            INVENTORY_ARG,
        ),
        ("build-positions --until 2025-11-25", TRANSACTIONS_ARG, INVENTORY_ARG),
        ("build-grid", INVENTORY_ARG),
        (
            "build-kpis --match latest --since 2026-01-03",
            TRANSACTIONS_ARG,
            PRODUCTS_ARG,
            INVENTORY_ARG,
        ),
        ("build-revisions", TRANSACTIONS_ARG),
        ("stream-sales", TRANSACTIONS_ARG),
        ("stream-kpis", TRANSACTIONS_ARG, PRODUCTS_ARG, INVENTORY_ARG),
        ("stream-hourly", TRANSACTIONS_ARG, QUARANTINE_ARG),
        ("stream-trending", TRANSACTIONS_ARG),
        ("stream-sessions", TRANSACTIONS_ARG),
        ("stream-low-stock", INVENTORY_ARG),
        ("stream-oversell", TRANSACTIONS_ARG, INVENTORY_ARG),
    ],
    ids=lambda command: command[0].split()[0],
)
def test_command_writes_target_and_registers_table(spark, run, stored, command):
    table_name = command[0].split()[0].replace("-", "_")

    assert run(*command, "--target {OUT}/target --name", table_name) == 0

    assert spark.table(table_name).count() == stored("target").count() > 0


@pytest.mark.parametrize(
    "command", ["stream-low-stock", "stream-oversell --transactions {OUT}/a"]
)
def test_alert_output_is_independent_of_batch_size(run, stored, tmp_path, command):
    for directory, name in (("a", "store_transactions"), ("b", "store_inventory")):
        stored(name).write.partitionBy("dt").parquet(str(tmp_path / directory))
    total_bytes = sum(path.stat().st_size for path in tmp_path.glob("[ab]/*/*.parquet"))
    small_batch_arg = f"--batch-mb {total_bytes / 2**20 / 6}"

    assert run(command, "--inventory {OUT}/b --target {OUT}/at_once") == 0
    assert (
        run(command, "--inventory {OUT}/b --target {OUT}/in_parts", small_batch_arg)
        == 0
    )

    assert len(list(tmp_path.glob("in_parts/_checkpoints/*/commits/[0-9]*"))) > 1
    assert to_multiset(stored("in_parts")) == to_multiset(stored("at_once")) != {}


def test_daily_runs_and_downstream_jobs(run, stored):
    lakehouse_args = (
        f"{TRANSACTIONS_ARG} {INVENTORY_ARG} --until 2025-11-25 --lakehouse {{OUT}}"
    )
    report_args = "--reports {OUT}/reports --batch tonight"

    assert (
        run("run-full --responses {IN}/catalog_responses.parquet", lakehouse_args) == 0
    )
    assert (
        run("run-incremental --landing {OUT}/landing --run-id tonight", lakehouse_args)
        == 0
    )
    rule_args = "--landing {OUT}/landing --rules {IN}/quality_rules.parquet"
    assert run("run-gated --batch tonight", rule_args, lakehouse_args) == 1
    assert (
        run(
            "run-incremental --run-id gated",
            rule_args.replace("--rules", "--gate"),
            lakehouse_args,
        )
        == 1
    )
    assert (
        run(
            "curate-screened --landing {OUT}/landing --target {OUT}/screened",
            QUARANTINE_ARG,
        )
        == 0
    )
    assert run("check-prices --products {OUT}/screened", report_args) == 0
    assert run("release --stage {OUT}/kpis --target {OUT}/released", report_args) == 0
    assert (
        run(
            "build-star --products {OUT}/screened --target {OUT}/star", TRANSACTIONS_ARG
        )
        == 0
    )

    sources = to_multiset(stored("warehouse"), "source_file")
    assert sources == {("tillhouse run tonight",): stored("kpis").count()}
    assert (
        stored("screened").count() + stored("aside").count()
        == stored("products").count()
    )


@pytest.mark.parametrize(
    "source", ["{IN}/store_inventory.parquet", "{OUT}/absent", "table:absent"]
)
def test_invalid_input_fails_before_writing_output(run, tmp_path, source):
    assert (
        run(
            "build-kpis --transactions",
            source,
            PRODUCTS_ARG,
            INVENTORY_ARG,
            "--target {OUT}/kpis",
        )
        == 1
    )

    assert not (tmp_path / "kpis").exists()


def test_pull_fails_when_api_is_unreachable(run, stored, monkeypatch):
    # Fake API key for an unreachable URL.
    monkeypatch.setenv("SHOP_KEY", "not-a-real-key")
    api_args = "--url file://{OUT}/absent --api-key-variable SHOP_KEY --date 2025-12-01"

    assert run("pull", api_args, "--responses {OUT}/log --landing {OUT}/landing") == 1

    assert to_multiset(stored("log"), "page", "http_status") == to_multiset([(1, None)])


def test_failed_validation_sets_the_exit_status(run, stored):
    command = (
        "validate --rules {IN}/quality_rules.parquet --reports {OUT}/reports --batch tonight"
        " --tables store_inventory={IN}/store_inventory.parquet"
    )

    assert (run(command), run(f"{command} --report-only")) == (1, 0)
    assert stored("reports").count() == 32


def test_report_is_written_to_output_path(run, stored):
    assert run("report --query top_products --data {IN} --output {OUT}/top") == 0

    assert sorted(to_multiset(stored("top"), "revenue_rank")) == [
        (rank,) for rank in range(1, 11)
    ]
