"""Fire once for each key of a stream, as soon as it has gathered enough.

The rows gathered so far and the fact that a key was served live in the query's
checkpointed state, so neither restarts nor replayed batches serve a key twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with keyed state inside this block: it selects the state store that they need."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


class _Gather(StatefulProcessor):
    """Distinct items of a key until there are ``enough``; then one of them goes out and the rest is forgotten."""

    def __init__(self, key: str, item: str, value: str, enough: int, types: tuple[str, str]):
        self.key, self.item, self.value, self.enough, self.types = key, item, value, enough, types

    def init(self, handle: StatefulProcessorHandle) -> None:
        item, value = self.types
        self.items = handle.getMapState("items", f"item {item}", f"value {value}")
        self.progress = handle.getValueState("progress", "held BIGINT, served BOOLEAN, first STRING")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held, served, first = self.progress.get() if self.progress.exists() else (0, False, None)
        if served:
            return
        # Each call to the state is a message to another process, so only what must outlive this batch goes there.
        known = {item for (item,) in self.items.keys()} if held else set()
        new = self._new_items(rows, known)
        if first is None:
            first = next(iter(new), None)
        held += len(new)
        served = held >= self.enough
        if served:
            value = new[first] if first in new else self.items.getValue((first,))[0]
            yield pd.DataFrame({self.key: [key[0]], self.item: [first], self.value: [value]})
            if known:
                self.items.clear()
        else:
            for item, value in new.items():
                self.items.updateValue((item,), (value,))
        if new:
            self.progress.update((held, served, first))

    def _new_items(self, rows: Iterator[pd.DataFrame], known: set[str]) -> dict:
        """First value of each item that is not ``known``, in order of arrival, up to the last one needed."""
        new = {}
        for batch in rows:
            for item, value in zip(batch[self.item].tolist(), batch[self.value].tolist()):
                if item not in known:
                    new.setdefault(item, value)
                    if len(known) + len(new) >= self.enough:
                        return new
        return new

    def close(self) -> None:
        pass


def once_ready(rows: DataFrame, key: str, item: str, value: str, enough: int) -> DataFrame:
    """One row (``key``, ``item``, ``value``) for each key, once it has at least ``enough`` distinct items.

    ``item`` is a text column without nulls; the row holds the first item seen.
    The stream must be started inside :func:`keyed_state`.
    """
    schema = T.StructType([rows.schema[c] for c in (key, item, value)])
    types = tuple(rows.schema[c].dataType.simpleString() for c in (item, value))
    return rows.select(key, item, value).groupBy(key).transformWithStateInPandas(
        _Gather(key, item, value, enough, types), outputStructType=schema, outputMode="Append", timeMode="None")
