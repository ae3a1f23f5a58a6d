"""Catalog jobs and reports that run on a dataset folder. Jobs write to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import (
    curation,
    drift,
    families,
    hierarchy,
    history,
    landing,
    pulls,
    sampling,
    snapshots,
)
from tillhouse.catalog.api import ProductSource
from tillhouse.operators.days import max_date
from tillhouse.schemas import PRODUCTS_SCHEMA
from tillhouse.scratch import create_scratch_folder
from tillhouse.sinks.named_files import export_lines
from tillhouse.sinks.table import create_scratch_table
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.product_api import LoggedTransport


def catalog_paged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read all logged API pages as typed product rows, including failed and empty pages."""
    transport = LoggedTransport(Dataset(spark, folder).responses)
    return ProductSource(transport).read(transport.requests())


def catalog_pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where and why each API pull stopped."""
    return pulls.audit_pulls(Dataset(spark, folder).responses)


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the API pulls as JSON Lines files and read the landed products back."""
    root = create_scratch_folder(spark, "landing")
    landing.land_pulls(Dataset(spark, folder).responses, root)
    return landing.read_landed(spark, root)


def catalog_ingest_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Land the API pulls, rejecting partial ones that would lose products; return the manifest."""
    root = create_scratch_folder(spark, "landing")
    landing.land_pulls(Dataset(spark, folder).responses, root, guard=True)
    return (
        landing.get_manifest_table(spark, root).read().drop("last_stop_reason", "path")
    )


def catalog_curate(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog lines to files and curate them into a new product table."""
    root = create_scratch_folder(spark, "landing")
    export_lines(Dataset(spark, folder).lines, root)
    products = create_scratch_table(spark, "products", PRODUCTS_SCHEMA, named=True)
    curation.curate_folder(root, products)
    return products.read().drop("ingested_at")


def products_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the date partitions of the landed pulls and return the updated product table."""
    dataset = Dataset(spark, folder)
    products = create_scratch_table(spark, "products", PRODUCTS_SCHEMA, named=True)
    products.replace(dataset.products)
    curation.update_products(dataset.lines, products)
    return spark.read.table(products.name).drop("ingested_at")


def catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the valid catalog lines and return the quarantined ones."""
    quarantine = create_scratch_table(
        spark, "rejected_lines", curation.REJECTED_LINES_SCHEMA
    )
    products = create_scratch_table(spark, "products", PRODUCTS_SCHEMA)
    curation.curate_screened(Dataset(spark, folder).lines, products, quarantine)
    return quarantine.read().select("file_path", "line_no", "reason", "raw_line")


def catalog_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types in each day's raw catalog."""
    return drift.detect_schema_drift(Dataset(spark, folder).lines)


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per element of each raw product's category path."""
    return hierarchy.category_levels(Dataset(spark, folder).lines)


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ancestors of each category."""
    return hierarchy.category_ancestry(Dataset(spark, folder).lines)


def catalog_sku_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return every SKU ever listed."""
    return snapshots.build_sku_register(Dataset(spark, folder).products)


def catalog_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct sale prices of each SKU."""
    return snapshots.get_price_points(Dataset(spark, folder).products)


def catalog_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes between consecutive snapshots."""
    return snapshots.diff_snapshots(Dataset(spark, folder).products)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history from the earlier snapshots, then merge in the latest one."""
    products = Dataset(spark, folder).products
    versions = create_scratch_table(
        spark, "versions", history.VERSIONS_SCHEMA, history.VERSIONS_PARTITIONING
    )
    is_latest = F.col("dt") == max_date(products)
    versions.replace(history.build_product_versions(products.filter(~is_latest)))
    history.merge_snapshots(products.filter(is_latest), versions)
    return versions.read()


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group SKUs into families by shared names, with each family's total revenue."""
    dataset = Dataset(spark, folder)
    return families.product_families(dataset.products, dataset.transactions)


def catalog_price_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic daily sample of SKU and price pairs for spot checks."""
    return sampling.sample_prices(Dataset(spark, folder).products)
