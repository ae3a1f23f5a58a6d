"""Encode file names for safe storage and recover them from file source metadata."""

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file too large for one task is split, with extra parts named part-1~NAME, part-2~NAME, etc.
ROWS_PER_PART = 100_000
_PART_PREFIX = "part-(-?[0-9]+)~"


def part_number(row_number_col: str) -> Column:
    """Return the 0-based file part number for a 1-based row number."""
    return F.floor((F.col(row_number_col) - 1) / ROWS_PER_PART)


def encode_file_name(name_col: str, part_col: str) -> Column:
    """Build the relative output path from a file name and part number.

    Safe names are unchanged. Characters that could allow path traversal, hide a file
    from Spark or be invalid on a file system are percent-encoded.
    """
    path = F.url_encode(name_col)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        (r"^_", "%5F"),
        ("%3D", "="),
        ("(?<=[A-Za-z0-9])%2F(?=[A-Za-z0-9])", "/"),
    ):
        path = F.regexp_replace(path, pattern, replacement)
    prefixed_path = F.regexp_replace(
        path, "^(.*/|)", F.format_string("$1part-%d~", part_col)
    )
    return F.when((F.col(part_col) == 0) & (F.col(name_col) != ""), path).otherwise(
        prefixed_path
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def source_file_name(root_uri: str) -> Column:
    """Return each row's decoded source file name, relative to ``root_uri``."""
    parsed_uri = urlsplit(root_uri)
    root = f"{parsed_uri.netloc}{parsed_uri.path.rstrip('/')}/"
    path = F.col("_metadata.file_path")
    relative_path = F.substr(path, F.instr(path, root) + len(root))
    # This runs for every row, so skip the regex and decoding for names that don't need them.
    decoded_path = _url_decode(
        F.regexp_replace(_url_decode(relative_path), f"(^|/){_PART_PREFIX}", "$1")
    )
    return F.when(
        relative_path.contains("%") | relative_path.contains("~"), decoded_path
    ).otherwise(relative_path)


def part_row_offset() -> Column:
    """Return the number of rows in the file parts preceding the current row's part."""
    file_name = F.col("_metadata.file_name")
    part = F.regexp_extract(file_name, f"^{_PART_PREFIX}", 1).try_cast("bigint")
    return F.coalesce(F.when(file_name.contains("~"), part), F.lit(0)) * ROWS_PER_PART


def parse_partition_date(path: Column | str) -> Column:
    """Parse the ``dt=YYYY-MM-DD`` partition date from a path; null if missing or invalid."""
    date_str = F.regexp_extract(path, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])", 1)
    return date_str.try_cast("date")
