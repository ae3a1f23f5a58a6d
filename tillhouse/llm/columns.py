"""Column expressions over arrays, built from SQL functions alone."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if a lambda uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bisect(bounds: Sequence, kind: str, value: Column) -> Column:
    """How many of the ascending ``bounds`` of SQL type ``kind`` are at most ``value``."""
    table = typed_literal(list(bounds), f"array<{kind}>")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        typed_literal(steps, "array<int>"),
        F.lit(0),
        lambda at, step: F.when(
            F.get(table, at + step - 1) <= value, at + step
        ).otherwise(at),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Zero, followed by the result of ``combine`` over every prefix of an array of integers.

    Appending to an array copies it. Working in blocks of about the square root of the length keeps
    the cost of a long array well below the square.
    """

    def append(results: Column, value: Column) -> Column:
        return F.concat(results, F.array(combine(F.element_at(results, -1), value)))

    def in_blocks(items: Column) -> Column:
        width = F.sqrt(F.size(items)).cast("int") + 1

        def append_block(results: Column, first: Column) -> Column:
            block = F.aggregate(
                F.slice(items, first, width), F.slice(results, -1, 1), append
            )
            return F.concat(results, F.slice(block, 2, width))

        firsts = F.sequence(F.lit(1), F.size(items) + 1, width)
        return F.aggregate(firsts, typed_literal([0], "array<int>"), append_block)

    return let(values, in_blocks)
