"""Column expressions for a row's position within its partition."""

from pyspark.sql import Column

# monotonically_increasing_id() stores the row number within the partition in the lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


def is_first_in_partition(row_id: Column) -> Column:
    """Return true if ``row_id`` is the ``monotonically_increasing_id()`` of a partition's first row."""
    return row_id.bitwiseAND(_ROW_NUMBER_MASK) == 0
