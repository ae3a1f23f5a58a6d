"""Generate an edge-case dataset with ties, nulls, duplicates, boundary values and malformed text.

Values are sampled from very small sets to force collisions. All data, including the corrupt JSON
and the unsafe file names, is synthetic test data.
"""

from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import at, day, make_kpi, make_product, make_sale, stock
from tillhouse.sources.dataset import TABLE_SCHEMAS

EDGE_CASE_SKUS = [-5, 0, 1, 2, 3, 10, 15, 2**62]
EDGE_CASE_STORE_IDS = [-1, 0, 1, 2, 2**31 - 1]
LAST_DAY = 35
PRICES = [None, -1.5, 0.0, 0.004, 0.375, 0.1 + 0.2, 19.99, 19.99, 25.0, 25.0]
CATEGORIES = [None, "", "Audio", "audio", "Audio ", "Café", "Ａ", "\U0001f3a7"]
MICROSECOND = timedelta(microseconds=1)

PRODUCT_JSON_SAMPLES = [
    '{"sku": 1, "name": " Tab\\t \\"é\\"\\n", "regularPrice": 100, "salePrice": 80}',
    '{"sku": " 1 ", "name": null, "regularPrice": "40", "salePrice": " 35.5 ", "a.b/c": true}',
    '{"sku": 1, "regularPrice": 40, "salePrice": 50, "categoryPath": []}',
    '{"sku": 2, "regularPrice": 0, "salePrice": 0, "categoryPath": "Root > Audio"}',
    '{"sku": 2, "regularPrice": 1e2, "salePrice": "1e1", "categoryPath": {"name": "Root"}}',
    '{"sku": 3, "regularPrice": 20, "categoryPath": [{"name": "A"}, {"name": "B"}, {"name": "A"}]}',
    '{"sku": -5, "salePrice": "5.5", "categoryPath": [{"name": "B"}, {"name": "C"}, null, {}]}',
    '{"sku": 10, "regularPrice": "$5", "salePrice": -1, "categoryPath": [{}, {"name": "C"}]}',
    '{"sku": 15, "regularPrice": true, "salePrice": [1], "categoryPath": ["A", {"name": "D"}, 7]}',
    '{"sku": 0, "regularPrice": "NaN", "categoryPath": [{"name": "D"}, {"name": "D"}]}',
    '{"sku": 4611686018427387904, "Name": "x", "SKU": 7, "regularPrice": 3, "salePrice": ""}',
    '{"sku": 9223372036854775808, "regularPrice": 3, "salePrice": 2}',
    '{"sku": 12.7, "name": " ", "extra": {"deep": [1, null]}}',
    '  {"sku": "MP-1"}\t',
    "{}",
    "[1]",
    "null",
    '"text"',
]
MALFORMED_JSON_SAMPLES = [
    "",
    "   ",
    "\t",
    '{"sku":',
    '{"sku": 1} more',
    '{"sku": 1},{"sku": 2}',
    "{'a': 1}",
]

CATALOG_FILE_PATHS = [
    "catalog/feed_90/dt=2025-12-02/products.jsonl",
    "catalog/feed_91/dt=2025-12-02/products.jsonl",
    "catalog/feed_91/dt=2026-01-03/products.jsonl",
    "catalog/feed_91/dt=2026-01-04/products.jsonl.tmp",
    "catalog/feed_92/dt=2025-02-30/products.jsonl",
    "catalog/feed_92/dt=2025-1-3/products.jsonl",
    "../_up/.hidden é:*/dt=2025-12-05/a b+c%20.jsonl",
]
STAGED_FILES = [
    "a.parquet",
    "A.parquet",
    "../up",
    "/root",
    "_x/.y",
    "a b+c%20",
    "é//日本",
    "",
    "p*",
]


def write(sample_dir: str, output_dir: Path) -> str:
    """Copy each table from ``sample_dir`` to ``output_dir`` with edge-case rows appended."""
    rng = Random(7)
    edge_case_rows = {
        "catalog_responses": _add_duplicates(rng, _generate_responses(rng)),
        "catalog_lines": list(_generate_catalog_lines(rng)),
        "product_snapshots": _add_duplicates(rng, _generate_products(rng)),
        "store_inventory": _add_duplicates(rng, _counts(rng)),
        "store_transactions": _add_duplicates(rng, _generate_sales(rng)),
        "staged_kpis": list(_generate_staged_kpis(rng)),
        "warehouse_kpis": _add_duplicates(rng, _generate_loaded_kpis(rng)),
        "quality_rules": list(_generate_quality_rules()),
    }
    for name in TABLE_SCHEMAS:
        source = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables(
            [source, pa.Table.from_pylist(edge_case_rows[name], source.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_dataset(sample_dir: str, output_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _add_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    with_duplicates = [
        row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_sales(rng: Random) -> Iterator[dict]:
    delays = [
        timedelta(hours=hours) for hours in (-240, -3, 0, 0, 0, 0, 1, 20, 24, 72, 200)
    ]
    for _ in range(900):
        day_num = rng.choice([rng.randint(-9, LAST_DAY), 1, 8, LAST_DAY])
        ts = at(day_num, rng.choice([-1, 6, 9, 9.5, 10, 10.005, 10.01, 11, 23.5]))
        row = make_sale(
            day_num,
            rng.choice(EDGE_CASE_SKUS[1:]),
            rng.choice([-4, -1, 0, 1, 1, 2, 3, 9]),
        )
        price = rng.choice(PRICES)
        row.update(
            store_id=rng.choice(EDGE_CASE_STORE_IDS[1:]),
            unit_price=price,
            total_price=rng.choice(
                [None, 7.0] + 5 * [price and price * row["quantity"]]
            ),
            ts=rng.choice([None] + 9 * [ts]),
            ingested_at=ts + rng.choice(delays) + rng.choice([0, 0, 1]) * MICROSECOND,
        )
        yield row
        while rng.random() < 0.2:
            updates = rng.choice(
                [{}, {"quantity": 5}, {"dt": day(2)}, {"sku": 3, "store_id": 1}]
            )
            reingested_at = row["ingested_at"] + rng.choice(
                [MICROSECOND, timedelta(days=20)]
            )
            row = {**row, **updates, "ingested_at": reingested_at}
            yield row
    # A later update moves this date's only sale to another date.
    yield (only_sale := make_sale(-12))
    yield {**only_sale, "dt": day(3), "ingested_at": at(LAST_DAY)}


def _counts(rng: Random) -> Iterator[dict]:
    for sku in EDGE_CASE_SKUS[:-1]:
        for store_id in EDGE_CASE_STORE_IDS:
            for day_num in range(
                rng.choice([-9, 7, 8, 30]), rng.choice([2, *4 * [LAST_DAY]]) + 1
            ):
                for hour in rng.sample(
                    [-14, 6, 9, 30, 100], rng.choice([0, 1, 1, 1, 2])
                ):
                    yield stock(
                        day_num,
                        sku,
                        rng.choice([None, -2, 0, 0, 1, 3, 9, 10, 11, 20, 21, 23, 30]),
                        store_id=store_id,
                        stock_reserved=rng.choice([None, -1, 0, 0, 0, 0, 1, 5]),
                        ingested_at=at(day_num, hour),
                    )
    yield stock(3, 77, None)
    yield stock(LAST_DAY - 1, 78, -(2**31))
    yield stock(LAST_DAY, 78, 2**31 - 1, stock_reserved=-(2**31))


def _generate_products(rng: Random) -> Iterator[dict]:
    for sku in [None, *EDGE_CASE_SKUS[:3], *EDGE_CASE_SKUS[4:]]:
        names = [
            None,
            "",
            " Coming\tSOON ",
            f"Kettle {sku}",
            f"KETTLE\r\n{sku}",
            f"É {sku}",
        ]
        row = make_product(1, sku)
        for day_num in sorted(
            rng.choices([-40, -9, -3, 1, 2, 3, 8, 9, 20, 21, 31, 33], k=16)
        ):
            updates = {
                "sale_price": rng.choice(PRICES),
                "regular_price": rng.choice(PRICES + 5 * [25.0]),
                "name": rng.choice(names),
                "category": rng.choice(CATEGORIES),
                "on_sale": rng.choice([None, True, False]),
                "discount_pct": rng.choice([None, 0.0, -3.0, 20.04, 100.0, 101.0]),
            }
            row = {**row, **dict(rng.sample(list(updates.items()), rng.randint(0, 3)))}
            yield {**row, "dt": day(day_num), "ingested_at": at(day_num)}
    # A chain of randomly ordered SKUs, each sharing a normalized name with the previous one.
    for position, sku in enumerate(rng.sample(range(100, 112), 12)):
        yield make_product(1, sku, name=f"Lamp  {position}")
        yield make_product(2, sku, name=f"lamp {position + 1} ")
    yield make_product(1, 200, name="Éclair")
    yield make_product(1, 201, name="éclair")
    yield make_product(10, None)
    yield from 70 * [make_product(1, 3)]


def _generate_catalog_lines(rng: Random) -> Iterator[dict]:
    for path in CATALOG_FILE_PATHS:
        lines = (
            PRODUCT_JSON_SAMPLES
            + MALFORMED_JSON_SAMPLES
            + rng.choices(PRODUCT_JSON_SAMPLES, k=5)
        )
        for index, line in enumerate(rng.sample(lines, len(lines) - 6), 1):
            yield {"file_path": path, "line_no": index**4, "raw_line": line}
    yield {
        "file_path": "catalog/dt=2025-12-09/blank.jsonl",
        "line_no": 1,
        "raw_line": " ",
    }


def _generate_responses(rng: Random) -> Iterator[dict]:
    def make_page_body(items: list[str], total_pages: object) -> str:
        return f'{{"totalPages": {total_pages},\n "products": [{", ".join(items)}]}}'

    def make_response(
        feed_id: int, attempt: int, page: int, status: int | None, body: str | None
    ):
        keys = {"feed_id": feed_id, "dt": day(2), "attempt": attempt, "page": page}
        return {
            **keys,
            "page_size": 3,
            "http_status": status,
            "fetched_at": at(2),
            "body": body,
        }

    empty_bodies = [
        '{"products": []}',
        '{"products": null}',
        '{"products": {"sku": 1}}',
        "{}",
    ]
    for feed_id in range(-12, 0):
        for attempt in rng.sample(range(1, 9), rng.randint(1, 7)):
            for page in rng.sample(range(6), rng.choice([5, 6, 6])):
                items = rng.choices(PRODUCT_JSON_SAMPLES, k=rng.randint(1, 3))
                valid_body = make_page_body(items, rng.choice(["null", 9, 9, 4, 4, 0]))
                body = rng.choice(
                    [None, "[]", valid_body[:-9], rng.choice(empty_bodies)]
                    + 20 * [valid_body]
                )
                status = rng.choice([None, 399] + 3 * [400, 503] + 14 * [200])
                yield make_response(feed_id, attempt, page, status, body)
    for page in range(1, 54):
        yield make_response(
            900, 1, page, 200, make_page_body([f'{{"sku": {page + 500}}}'], 60)
        )


def _random_kpi(rng: Random, day_num: int) -> dict:
    return make_kpi(
        day_num,
        rng.choice([None, 1, 2]),
        rng.choice([None, -1, 0, 3, 3]),
        store_id=rng.choice([None, 1, 2]),
        product_name=rng.choice([None, "a", "B"]),
        category=rng.choice(CATEGORIES),
        revenue=rng.choice([None, -2.0, 0.1 + 0.2, 0.3, 1e6]),
        stock_on_hand=rng.choice([None, 0, 5]),
        stock_reserved=rng.choice([None, 0, 5]),
        stock_out_rate=rng.choice([None, 0.0, 1.0, 100.0]),
        ingested_at=at(rng.choice([5, 6])),
    )


def _generate_staged_kpis(rng: Random) -> Iterator[dict]:
    for file_name in STAGED_FILES:
        for index in range(1, 8):
            yield {
                **_random_kpi(rng, rng.choice([2, 3, 4])),
                "file_name": file_name,
                "row_no": index**7,
            }


def _generate_loaded_kpis(rng: Random) -> Iterator[dict]:
    for _ in range(40):
        source_file = rng.choice(["gone.parquet", *STAGED_FILES[1::3]])
        yield {
            **_random_kpi(rng, rng.choice([-1, 1, 2, 3])),
            "source_file": source_file,
        }


def _generate_quality_rules() -> Iterator[dict]:
    rules = [
        ("warehouse_kpis", "sku", "not_null", {}),
        ("store_inventory", "SKU", "not_null", {}),
        ("store_inventory", "sku", "matches", {}),
        ("store_inventory", "dt", "between", {"min_value": 0.0}),
        ("store_inventory", "stock_on_hand", "between", {}),
        ("store_inventory", "stock_on_hand", "unique", {}),
        ("store_inventory", "sku", "not_above", {"other_column": "dt"}),
        ("store_inventory", "sku", "in_set", {"allowed_values": ["1"]}),
        ("product_snapshots", "category", "in_set", {}),
        ("product_snapshots", "category", "in_set", {"allowed_values": []}),
        (
            "product_snapshots",
            "category",
            "in_set",
            {"allowed_values": ["Audio", None]},
        ),
        ("product_snapshots", "brand", "unique", {}),
        ("product_snapshots", "sale_price", "not_above", {}),
    ]
    for rule_id, (table, column, kind, params) in enumerate(rules, 1000):
        yield {
            "rule_id": rule_id,
            "table_name": table,
            "column_name": column,
            "kind": kind,
            **params,
        }
