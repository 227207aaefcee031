"""Compute ``lead`` over documents in descending id order, with one shuffle and no unpartitioned window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from pollscope.functions.vectors import array_literal
from pollscope.session import task_count, unique_name

_RANGES_PER_TASK = 8
_MIN_ID = -(2**63)
_RUN, _IS_GUEST, _ID, _TIE = map(unique_name, ["run", "is_guest", "id", "tie"])


def partition_with_lookahead(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Partition documents into id ranges for ``lead_value``. Use ``drop_lookahead_rows`` to restore the input rows.

    Each range ends with a lookahead row, a copy of the next range's first document. The order wraps around from the
    last document to the first. Null ids sort last, and ties are broken by a hash of the text.
    """
    num_tasks = task_count(docs.sparkSession)
    num_ranges = _RANGES_PER_TASK * num_tasks
    sort_key = coalesce(col(id_column).cast("bigint"), lit(_MIN_ID))
    keyed_docs = docs.withColumns({_ID: sort_key, _TIE: xxhash64(text_column)})
    quantiles = array_literal([i / num_ranges for i in range(1, num_ranges + 1)])
    upper_bounds = sorted(
        set(
            keyed_docs.agg(percentile_approx(_ID, quantiles, 10 * num_ranges)).first()[
                0
            ]
            or [0]
        )
    )
    bounds_array = array_literal(upper_bounds, "bigint")

    def bisect(low: Column, step: Column) -> Column:
        return when(get(bounds_array, low + step - 1) < col(_ID), low + step).otherwise(
            low
        )

    steps = array_literal(
        [2**power for power in reversed(range(len(upper_bounds).bit_length()))], "int"
    )
    keyed_docs = keyed_docs.withColumn(_RUN, aggregate(steps, lit(0), bisect))
    is_first_in_range = get(bounds_array, _RUN) == col(_ID)
    lookahead_flags = when(is_first_in_range, lit([False, True])).otherwise(
        lit([False])
    )
    target_range = (col(_RUN) + col(_IS_GUEST).cast("int")) % len(upper_bounds)
    return (
        keyed_docs.withColumn(_IS_GUEST, explode(lookahead_flags))
        .withColumn(_RUN, target_range)
        .repartition(num_tasks, _RUN)
    )


def lead_value(column: str) -> Column:
    """Return the next document's value of ``column``. Requires the output of ``partition_with_lookahead``."""
    return lead(column).over(
        Window.partitionBy(_RUN).orderBy(_IS_GUEST, desc(_ID), _TIE)
    )


def drop_lookahead_rows(partitioned_docs: DataFrame) -> DataFrame:
    """Drop the lookahead rows and helper columns added by ``partition_with_lookahead``."""
    return partitioned_docs.filter(~col(_IS_GUEST)).drop(_RUN, _IS_GUEST, _ID, _TIE)
