"""Joins between a lookup table, such as a dictionary, and a much larger, skewed DataFrame."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 16

_BYTES_PER_FIELD = 24


class Lookup:
    """A lookup table that uses a broadcast join if its measured size is small enough, and a salted join otherwise."""

    def __init__(self, table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self.table = table
        self._broadcast_bytes = broadcast_bytes

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's estimated uncompressed size is within the broadcast threshold. Computed once."""
        fixed_bytes = f"{_BYTES_PER_FIELD * len(self.table.columns)}L"
        string_bytes = (
            f"nvl(octet_length({name}), 0)"
            for name, dtype in self.table.dtypes
            if dtype == "string"
        )
        array_bytes = (
            f"nvl(array_size({name}), 0) * {_BYTES_PER_FIELD * (dtype.count(',') + 1)}L"
            for name, dtype in self.table.dtypes
            if dtype.startswith("array")
        )
        [(total,)] = self.table.selectExpr(
            f"sum({' + '.join([fixed_bytes, *string_bytes, *array_bytes])})"
        ).collect()
        return (total or 0) <= self._broadcast_bytes

    def attach(
        self,
        df: DataFrame,
        join_keys: Mapping[str, str],
        value_cols: Mapping[str, str],
        keys_may_repeat: bool = False,
    ) -> DataFrame:
        """Left join lookup columns onto ``df``, with nulls for unmatched rows. The join keys move to the front.

        ``join_keys`` maps columns of ``df`` to lookup key columns; ``value_cols`` maps output names to lookup columns.
        If ``keys_may_repeat`` is set, each value column is reduced to its minimum per key to prevent join fan-out.
        """
        table = self.table.selectExpr(
            *(
                f"{source} AS {alias}"
                for alias, source in {**join_keys, **value_cols}.items()
            )
        )
        if keys_may_repeat:
            agg_input = table.coalesce(1) if self.fits_broadcast else table
            table = agg_input.groupBy(*join_keys).agg(
                *(F.expr(f"min({name}) AS {name}") for name in value_cols)
            )
        if self.fits_broadcast:
            return df.join(F.broadcast(table), list(join_keys), "left")

        # Salting spreads a hot key across several partitions, which adaptive query execution splits further.
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        return salted.join(
            replicated.hint("merge"), [*join_keys, "_salt"], "left"
        ).drop("_salt")
