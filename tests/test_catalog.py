from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_product,
    records,
)
from tillhouse.catalog import curation, history, sampling
from tillhouse.schemas import CATALOG_LINES_SCHEMA, PRODUCTS_SCHEMA
from tillhouse.sinks.quarantine import PublishReport
from tillhouse.sources.landed import read_lines

VALID_PRODUCT_JSON = '{"sku": 1, "regularPrice": 10, "salePrice": 8}'


def create_lines_df(spark, lines_by_path):
    rows = [
        (path, n, line)
        for path, lines in lines_by_path.items()
        for n, line in enumerate(lines, 1)
    ]
    return create_df(spark, CATALOG_LINES_SCHEMA, rows)


def test_curation_rerun_updates_ingested_at_without_adding_rows(table, tmp_path):
    landing_dir = tmp_path / "dt=2001-01-01" / "landing"
    for name in (
        "dt=2025-12-01/a.jsonl",
        "dt=2025-12-01/a.jsonl.tmp",
        "manual/b.jsonl",
    ):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(f"{VALID_PRODUCT_JSON}\n\n")
    products = table("products", PRODUCTS_SCHEMA)

    assert curation.curate_folder(str(landing_dir), products, at(1)) == 2
    assert curation.curate_folder(str(landing_dir), products, at(2)) == 2

    actual = to_multiset(products.read(), "dt", "discount_pct", "ingested_at")
    assert actual == to_multiset([(day(1), 20.0, at(2)), (None, 20.0, at(2))])


def test_read_lines_prunes_partitions_before_start_date(spark, tmp_path):
    for day_number in (1, 2):
        (tmp_path / f"dt={day(day_number)}").mkdir()
        (tmp_path / f"dt={day(day_number)}/a.jsonl").write_text(VALID_PRODUCT_JSON)
    lines = read_lines(spark, str(tmp_path), since=day(2))
    (tmp_path / f"dt={day(1)}/a.jsonl").unlink()

    assert to_multiset(lines) == to_multiset(
        [(f"dt={day(2)}/a.jsonl", VALID_PRODUCT_JSON)]
    )


def test_new_pull_overwrites_only_its_date_partition(spark, table):
    products = table("products", PRODUCTS_SCHEMA)
    products.replace(
        create_df(spark, PRODUCTS_SCHEMA, [make_product(1, 7), make_product(2, 7)])
    )
    other_partition_mtimes = get_file_mtimes(
        products.location, f"dt={day(1)}/*.parquet"
    )
    lines = create_lines_df(
        spark,
        {
            f"dt={day(2)}/a.jsonl": [VALID_PRODUCT_JSON],
            "undated.jsonl": [VALID_PRODUCT_JSON, " ", VALID_PRODUCT_JSON],
        },
    )

    assert curation.update_products(lines, products) == curation.UpdateReport(
        1, left_out=2
    )

    assert to_multiset(products.read(), "dt", "sku") == to_multiset(
        [(day(1), 7), (day(2), 1)]
    )
    assert other_partition_mtimes.items() <= get_file_mtimes(products.location).items()


def test_reprocessing_corrected_file_clears_its_quarantined_rows(spark, table):
    targets = table("products", PRODUCTS_SCHEMA), table(
        "quarantine", curation.REJECTED_LINES_SCHEMA
    )
    path = f"dt={day(1)}/a.jsonl"

    first_report = curation.curate_screened(
        create_lines_df(
            spark, {path: [VALID_PRODUCT_JSON, "", VALID_PRODUCT_JSON, "{"]}
        ),
        *targets,
    )
    second_report = curation.curate_screened(
        create_lines_df(spark, {path: [VALID_PRODUCT_JSON]}), *targets
    )

    assert (first_report, second_report) == (
        PublishReport(3, 1, 2),
        PublishReport(1, 1, 0),
    )
    assert [target.read().count() for target in targets] == [1, 0]


def test_history_accepts_replays_and_restatements_but_rejects_out_of_order_snapshot(
    spark, table
):
    versions = table("versions", history.VERSIONS_SCHEMA, history.VERSIONS_PARTITIONING)

    def merge(*rows):
        history.merge_snapshots(create_df(spark, PRODUCTS_SCHEMA, rows), versions)
        return to_multiset(
            versions.read(), "sku", "version_no", "sale_price", "valid_from", "valid_to"
        )

    merge(make_product(1, 1, 5.0), make_product(2, 1, 6.0), make_product(1, 2, 9.0))
    closed_mtimes = get_file_mtimes(versions.location, f"valid_to={day(2)}/*.parquet")
    unchanged_versions = [(1, 1, 5.0, day(1), day(2)), (2, 1, 9.0, day(1), None)]

    repriced = to_multiset(
        [*unchanged_versions, (1, 2, 6.0, day(2), day(4)), (1, 3, 5.0, day(4), None)]
    )
    assert merge(make_product(4, 1, 5.0)) == merge(make_product(4, 1, 5.0)) == repriced
    with pytest.raises(ValueError, match="goes beyond"):
        merge(make_product(3, 1, 7.0))
    assert merge(make_product(4, 1, 6.0)) == to_multiset(
        [*unchanged_versions, (1, 2, 6.0, day(2), None)]
    )
    assert closed_mtimes and closed_mtimes == get_file_mtimes(
        versions.location, f"valid_to={day(2)}/*.parquet"
    )


@pytest.fixture(scope="module")
def catalog(spark):
    """Return 60 distinct (SKU, price) pairs, one heavily duplicated, plus rows with a null SKU or price."""
    rows = [
        make_product(day_number, sku, float(day_number))
        for sku in range(30)
        for day_number in (1, 2)
    ]
    rows += 500 * [make_product(1, 0, 1.0)] + [
        make_product(3, None),
        make_product(2, 30, None),
    ]
    return create_df(spark, PRODUCTS_SCHEMA, rows)


def test_price_sample_is_uniform_over_distinct_pairs(catalog):
    draws = records(sampling.sample_prices(catalog))

    expected_keys = {
        (day(day_number), draw_no)
        for day_number in range(-26, 4)
        for draw_no in range(500)
    }
    assert to_multiset((draw["dt"], draw["draw_no"]) for draw in draws) == to_multiset(
        expected_keys
    )
    pair_counts = Counter((draw["sku"], draw["sale_price"]) for draw in draws)
    assert sorted(pair_counts) == [
        (sku, price) for sku in range(30) for price in (1.0, 2.0)
    ]
    for rank, cumulative_count in enumerate(
        accumulate(pair_counts[pair] for pair in sorted(pair_counts)), 1
    ):
        assert cumulative_count / len(draws) == pytest.approx(rank / 60, abs=0.02)


def test_price_sample_depends_on_seed_but_not_on_partitioning(catalog):
    sample = to_multiset(sampling.sample_prices(catalog, days=2))
    repartitioned_df = catalog.orderBy(F.desc("sku")).repartition(5)

    assert to_multiset(sampling.sample_prices(repartitioned_df, days=2)) == sample
    assert to_multiset(sampling.sample_prices(catalog, days=2, seed=1)) != sample
