"""Python values as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, kind: str) -> Column:
    """A list or dict, nested or empty, as one literal of the SQL type ``kind``.

    ``lit`` would build an expression per element, with a call into the JVM for each.
    """
    return F.from_json(F.lit(json.dumps(value)), kind)
