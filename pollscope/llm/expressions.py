"""Building blocks for array expressions that stay fast on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    sequence,
    substring,
    transform,
    when,
)

BYTES_PER_CODE_POINT = 4


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in log2(n) passes over the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(array_size(array) + 1).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so code points can be indexed by byte offset. Null is treated as empty."""
    return encode(coalesce(text, lit("")), "UTF-32")


def code_point_slice(encoded: Column, start: Column, end: Column) -> Column:
    """Return code points ``[start, end)`` of an ``encode_utf32`` result as a string."""
    byte_slice = substring(
        encoded, start * BYTES_PER_CODE_POINT + 1, (end - start) * BYTES_PER_CODE_POINT
    )
    # Prepend a byte order mark so the decoder does not strip a leading U+FEFF that belongs to the text.
    return decode(concat(lit("\ufeff".encode("utf-32-be")), byte_slice), "UTF-32")
