"""Integer encoding for string columns of any cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, struct

from touchtally.scale.ordering import with_global_position
from touchtally.scale.skew import salted_join


class Vocabulary:
    """Maps a column's distinct values to 0-based indices, ordered by value (nulls last) or by descending frequency."""

    def __init__(
        self, rows: DataFrame, column: str, commonest_first: bool = False
    ) -> None:
        order = [desc("count")] * commonest_first + [asc_nulls_last(column)]
        ranked_df = with_global_position(rows.groupBy(column).count(), order)
        self.column = column
        self._table = ranked_df.select(
            column, (col("position") - 1).cast("int").alias("number")
        )
        self._size = ranked_df.count()

    def __len__(self) -> int:
        return self._size

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the column with a ``number`` column holding each value's index."""

        def wrap_join_key(df: DataFrame) -> DataFrame:
            # Wrapping the key in a struct makes the join null-safe.
            return df.withColumn(self.column, struct(self.column))

        return salted_join(
            wrap_join_key(rows), wrap_join_key(self._table), [self.column], "inner"
        ).drop(self.column)

    def decode(
        self, rows: DataFrame, index_col: str = "number", output_col: str | None = None
    ) -> DataFrame:
        """Add a column with the original value for each index in ``index_col``."""
        return salted_join(
            rows,
            self._table.toDF(output_col or self.column, index_col),
            [index_col],
            "inner",
        )
