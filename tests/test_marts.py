import pytest

from tests.rows import (
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_product,
    make_sale,
    stock,
)
from tillhouse.marts.kpis import CatalogJoinMode, build_kpis, compute_daily_kpis
from tillhouse.marts.refresh import refresh_kpis
from tillhouse.marts.star import StarSchema
from tillhouse.quality.rules import ValidationError
from tillhouse.schemas import (
    INVENTORY_SCHEMA,
    KPIS_SCHEMA,
    PRODUCTS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)


def create_input_dfs(spark, sales, products=(), counts=()):
    tables = (
        (TRANSACTIONS_SCHEMA, sales),
        (PRODUCTS_SCHEMA, products),
        (INVENTORY_SCHEMA, counts),
    )
    return [create_df(spark, schema, rows) for schema, rows in tables]


def test_kpi_formulas(spark):
    sales = [
        make_sale(1, 1, 1, 80),
        make_sale(1, 1, 3, 40),
        make_sale(1, 2, 5, 50),
        make_sale(1, 3, 1, 0),
    ]
    sales += [make_sale(1, 4, 2, 7), make_sale(1, 5, unit_price=None, total_price=None)]
    products = [make_product(1, 1, 100), make_product(1, 2, 100), make_product(1, 3, 0)]
    inventory = [stock(1, 1, 3), stock(1, 2, 5), stock(1, 3, 9), stock(1, 6, 9)]

    kpis_df = compute_daily_kpis(*create_input_dfs(spark, sales, products, inventory))

    columns = (
        "sku",
        "units_sold",
        "revenue",
        "avg_unit_price",
        "margin_pct",
        "stock_out_rate",
    )
    assert to_multiset(kpis_df, *columns) == to_multiset(
        [
            (1, 4, 200, 60, -100, 1),
            (2, 5, 250, 50, -100, 0),
            (3, 1, 0, 0, 0, 0),
            (4, 2, 14, 7, None, 0),
            (5, 1, None, None, 0, 0),
        ]
    )


@pytest.mark.parametrize(
    ("match", "prices"),
    [
        (CatalogJoinMode.AS_OF, [(1, None), (3, 20)]),
        (CatalogJoinMode.LATEST, [(1, 40), (3, 40)]),
        (CatalogJoinMode.ALL, 129 * [(1, 20), (3, 20)] + [(1, 40), (3, 40)]),
    ],
)
def test_catalog_join_modes(spark, match, prices):
    products = 129 * [make_product(2, 1, 20)] + [make_product(4, 1, 40)]

    kpis_df = compute_daily_kpis(
        *create_input_dfs(spark, [make_sale(1), make_sale(3)], products), match
    )

    assert to_multiset(kpis_df, "dt", "sale_price") == to_multiset(
        (day(day_num), price) for day_num, price in prices
    )


def test_rebuild_overwrites_only_partitions_with_sales(spark, table):
    kpi_table = table("kpis", KPIS_SCHEMA)

    build_kpis(
        *create_input_dfs(spark, [make_sale(1), make_sale(2), make_sale(2, 2)]),
        kpi_table,
        ingested_at=at(3),
    )
    build_kpis(*create_input_dfs(spark, [make_sale(2)]), kpi_table, ingested_at=at(4))

    assert to_multiset(kpi_table.read(), "dt", "ingested_at") == to_multiset(
        [(day(1), at(3)), (day(2), at(4))]
    )


def test_refresh_rebuilds_only_partitions_with_late_data_and_is_idempotent(
    spark, table
):
    kpi_table = table("kpis", KPIS_SCHEMA)
    sales = [make_sale(1), make_sale(2), make_sale(3), make_sale(2, ingested_at=at(5))]
    inventory = [stock(3, on_hand=4), stock(3, on_hand=7, ingested_at=at(6))]
    input_dfs = create_input_dfs(spark, sales, counts=inventory)
    refresh_kpis(*input_dfs, kpi_table, before=at(5))
    unaffected_mtimes = get_file_mtimes(kpi_table.location, f"dt={day(1)}/*.parquet")

    assert refresh_kpis(*input_dfs, kpi_table).partitions == (day(2), day(3))
    refreshed_mtimes = get_file_mtimes(kpi_table.location)
    assert refresh_kpis(*input_dfs, kpi_table).partitions == ()

    assert (
        unaffected_mtimes.items()
        < refreshed_mtimes.items()
        == get_file_mtimes(kpi_table.location).items()
    )
    assert to_multiset(
        kpi_table.read(), "dt", "units_sold", "stock_on_hand"
    ) == to_multiset([(day(1), 1, None), (day(2), 2, None), (day(3), 1, 7)])


def test_star_schema_drops_stale_facts_and_detects_invalid_dimension_keys(
    spark, tmp_path
):
    model = StarSchema(spark, str(tmp_path))
    model.publish(*create_input_dfs(spark, [make_sale(1, 5)], [make_product(1, 5)])[:2])
    model.publish(
        *create_input_dfs(
            spark,
            [make_sale(2, 5), make_sale(2, 6)],
            [make_product(1, 4), make_product(1, 5)],
        )[:2]
    )
    assert to_multiset(model.read(), "dt", "sku", "product_key") == to_multiset(
        [(day(2), 5, 2), (day(2), 6, 0)]
    )

    model.products.append(create_df(spark, model.products.schema, [{"product_key": 2}]))
    model.stores.replace(create_df(spark, model.stores.schema, [{"store_id": 9}]))

    with pytest.raises(ValidationError, match="product_key, store_id"):
        model.check_keys()
