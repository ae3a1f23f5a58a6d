import io
import json
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.comparing import assert_matches_sql
from tests.pulls import EMPTY, ERROR, LOST, TIMEOUT, create_responses_df, pull
from tests.rows import at, to_multiset, get_file_mtimes, day, create_df, records
from tillhouse.catalog import queries
from tillhouse.catalog.api import ProductSource
from tillhouse.catalog.landing import land_pulls, get_manifest_table, read_landed
from tillhouse.catalog.pulls import audit_pulls
from tillhouse.schemas import CATALOG_RESPONSES_SCHEMA
from tillhouse.sources.product_api import HttpTransport, LoggedTransport
from tillhouse.statements import load_statement


def test_audit_keeps_expected_pages_for_each_stop_reason(spark):
    responses_df = create_responses_df(
        spark,
        pull(ERROR, feed_id=1),
        pull(2, ERROR, 2, feed_id=2),
        pull(2, EMPTY, 2, feed_id=3),
        pull(2, 2, 2, feed_id=4, total=2),
        pull(2, 2, 2, 2, feed_id=5),
        pull(2, TIMEOUT, 2, feed_id=6),
        pull(2, LOST, 2, feed_id=7),
    )

    audit_df = audit_pulls(responses_df, page_cap=3)

    assert to_multiset(
        audit_df, "feed_id", "stop_page", "stop_reason", "products_kept"
    ) == to_multiset(
        [
            (1, 1, "http_error", 0),
            (2, 2, "http_error", 2),
            (3, 2, "empty_page", 2),
            (4, 2, "total_reached", 4),
            (5, 3, "page_cap", 6),
            (6, 2, "timeout", 0),
            (7, 2, "missing_page", 0),
        ]
    )


def test_landed_products_match_reference_sql(spark, awkward_folder):
    landed_df = queries.catalog_ingest(spark, awkward_folder).drop("record")

    assert_matches_sql(
        landed_df, load_statement("catalog", "landed_products"), awkward_folder
    )


def test_landing_preserves_fields_values_and_page_order(spark, tmp_path):
    products = [
        {"sku": "007", "name": 'two\nlines\u2028"é"', "salePrice": None},
        {"parcel": {"kg": 0.1, "labels": []}},
        None,
        "plain text",
        {"sku": 10**30, "regularPrice": 1e-7},
        *({"sku": sku} for sku in range(9)),
    ]

    landed_count = land_pulls(
        create_responses_df(spark, pull(*([p] for p in products), EMPTY)), str(tmp_path)
    )

    lines = (
        (tmp_path / "feed_1/dt=2025-12-01/products_2025-12-01.jsonl")
        .read_text()
        .splitlines()
    )
    assert [json.loads(line) for line in lines] == products
    assert landed_count == len(products)
    assert to_multiset(
        read_landed(spark, str(tmp_path)), "line_no", "record"
    ) == to_multiset(enumerate(lines, 1))


def test_duplicate_keys_and_large_numbers_land_verbatim_regardless_of_session_config(
    spark, tmp_path
):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    products = [
        '{"sku": 7, "name": "first", "name": "last"}',
        '{"sku": 1234567890123456789012345678901234567890123, "size": 1e400, "price": 1.10}',
        '{"name": "a \\"products\\": [1], ]}", "products": [[], {}]}',
    ]
    body = f'{{"products": [0], "totalPages": 1, "products" :\n[ {" ,".join(products)} ], "x": []}}'
    responses_df = create_df(
        strict_session,
        CATALOG_RESPONSES_SCHEMA,
        2 * [(1, day(1), 1, 1, 3, 200, at(1), body)],
    )

    assert land_pulls(responses_df, str(tmp_path)) == 3

    landed_df = read_landed(strict_session, str(tmp_path))
    assert to_multiset(landed_df, "line_no", "record") == to_multiset(
        enumerate(products, 1)
    )
    assert to_multiset(landed_df.filter("sku = 7"), "name") == to_multiset([("last",)])


def test_rerun_overwrites_only_its_partition_and_failed_rerun_preserves_it(
    spark, tmp_path
):
    root = str(tmp_path)
    land_pulls(
        create_responses_df(
            spark, pull(2, EMPTY), pull(2, EMPTY, on=2), pull(2, EMPTY, feed_id=2)
        ),
        root,
    )
    mtimes_before = get_file_mtimes(root, "feed_*/*/*")

    reruns = (
        pull(1, ERROR, attempt=2),
        pull(2, TIMEOUT, feed_id=2, attempt=2),
        pull(EMPTY, on=3),
    )
    assert land_pulls(create_responses_df(spark, *reruns), root) == 1

    changed_files = dict(
        get_file_mtimes(root, "feed_*/*/*").items() - mtimes_before.items()
    )
    assert list(changed_files) == ["feed_1/dt=2025-12-01/products_2025-12-01.jsonl"]
    manifest_df = get_manifest_table(spark, root).read()
    assert to_multiset(
        manifest_df, "feed_id", "dt", "products", "last_stop_reason"
    ) == to_multiset(
        [
            (1, day(1), 1, "http_error"),
            (1, day(2), 2, "empty_page"),
            (1, day(3), 0, "empty_page"),
            (2, day(1), 2, "timeout"),
        ]
    )


def test_overwrite_guard_persists_state_across_runs(spark, tmp_path):
    root = str(tmp_path)

    def land_with_guard(*pages, attempt):
        land_pulls(
            create_responses_df(spark, pull(*pages, attempt=attempt)), root, guard=True
        )
        (entry,) = records(get_manifest_table(spark, root).read())
        landed_skus = to_multiset(read_landed(spark, root), "sku")
        assert landed_skus == {(entry["landed_attempt"],): entry["products"]}
        return entry["landed_attempt"], entry["is_partial"], entry["refused_attempts"]

    assert land_with_guard(2, 2, ERROR, attempt=1) == (1, True, 0)
    assert land_with_guard(2, ERROR, attempt=2) == (1, True, 1)
    assert land_with_guard(1, EMPTY, attempt=3) == (3, False, 0)


@pytest.fixture
def service(tmp_path):
    """Return a mock API transport with a dummy key, and the path to its request log."""
    request_log = str(tmp_path / "requests")

    def fake_urlopen(url, timeout):
        feed_id = int(urlsplit(url).path[1:])
        query = dict(parse_qsl(urlsplit(url).query))
        page = int(query["page"])
        with open(request_log, "a") as file:
            file.write(f"{feed_id} {page}\n")
        if query["apiKey"] != "not-a-real-key" or (feed_id == 2 and page >= 3):
            raise HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"allowance used up"))
        if feed_id == 3:
            raise TimeoutError(f"no answer in {timeout} seconds")
        response = io.BytesIO(
            json.dumps({"totalPages": 5, "products": [{"sku": page}]}).encode()
        )
        response.status = 200
        return response

    transport = HttpTransport(
        "https://shop.invalid/{feed_id}", "not-a-real-key", fake_urlopen
    )
    return transport, Path(request_log)


def test_live_pull_stops_early_without_duplicate_page_requests(spark, table, service):
    transport, request_log = service
    source = ProductSource(transport, 2)
    response_log = table("responses", CATALOG_RESPONSES_SCHEMA)
    feeds_df = create_df(spark, "feed_id bigint", [(1,), (2,), (3,)])

    source.pull(feeds_df, day(1), 1, response_log)
    responses_df = source.pull(feeds_df, day(1), 1, response_log)

    assert to_multiset(
        audit_pulls(responses_df), "feed_id", "stop_reason", "products_kept"
    ) == to_multiset([(1, "total_reached", 5), (2, "http_error", 2), (3, "timeout", 0)])
    requested_pages = request_log.read_text().splitlines()
    assert len(requested_pages) == len(set(requested_pages)) == 7 + 3 + 1
    assert "not-a-real-key" not in repr(transport)


def test_fetch_partitions_do_not_exceed_max_concurrent_requests(
    spark, service, data, capsys
):
    logged_transport = LoggedTransport(data.responses)
    requests_df = logged_transport.requests()

    for transport in (service[0], logged_transport):
        source = ProductSource(transport, max_concurrent_requests=3)
        products_df = source.read(requests_df)
        assert source.responses(requests_df).rdd.getNumPartitions() <= 3
        products_df.explain()
        query_plan = capsys.readouterr().out
        assert "Coalesce" not in query_plan and "MapInArrow" not in query_plan
        assert products_df.schema.simpleString() == ProductSource.schema.simpleString()
