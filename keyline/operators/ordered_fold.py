"""Fold each key's values in order with a reducer the user writes.

The reducer takes the value so far and the next one; it need not be
commutative or associative.  A task reads its rows sorted by key and place and
keeps one running value, so no key is held in memory.

An opaque function has to see a key's values one after the other, in one task.
A :class:`SplitReducer` can also say what several values in a row do together.
Busy keys are then folded in stretches by many tasks, and only what each
stretch does is applied in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from keyline.operators.timeline import BUSY, cut_busy_keys

Effect = tuple[int, ...]


@dataclass(frozen=True)
class SplitReducer:
    """A reducer of 64-bit integers whose effect over a run of values can be summed up in a few integers.

    ``effect`` gives what one value does, ``then`` what two effects do one
    after the other, and ``apply`` the value that an effect turns another into.
    """

    effect: Callable[[int], Effect]
    then: Callable[[Effect, Effect], Effect]
    apply: Callable[[int, Effect], int]

    def __call__(self, total: int, value: int) -> int:
        return self.apply(total, self.effect(value))


#: A balance that never falls below zero.  Its effect is a sum to add and the least value that may remain.
BALANCE = SplitReducer(
    effect=lambda value: (value, 0),
    then=lambda first, last: (first[0] + last[0], max(first[1] + last[0], last[1])),
    apply=lambda total, effect: max(total + effect[0], effect[1]),
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
    """The rows of all batches; None after each batch."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
        yield None


def _fold_runs(rows: Iterator[tuple | None], run: int, start: Callable, step: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One output row per run of rows that agree in their first ``run`` columns."""
    names, done, at, state = schema.names, [], None, None
    for row in rows:
        if row is None:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        elif row[:run] == at:
            state = step(state, row[run:])
        else:
            if at is not None:
                done.append(dict(zip(names, (*at, *state))))
            at, state = row[:run], start(row[run:])
    if at is not None:
        done.append(dict(zip(names, (*at, *state))))
    yield pa.RecordBatch.from_pylist(done, schema)


def fold_in_order(df: DataFrame, reducer: Callable[[int, int], int], key: str, value: str, order: list[str], busy: int = BUSY) -> DataFrame:
    """One row per key: ``value``, its values folded by ``reducer`` along ``order``, and ``records``, how many there were.

    The first value starts the fold.  Rows with a null key or value are
    skipped.  A result beyond 64 bits fails the job.  ``order`` must be unique
    within a key and never null; its last column is a whole number along which busy keys are cut.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, *order, F.col(value).cast("long").alias(value))
    name = StructField(key, df.schema[key].dataType)
    result = StructType([name, StructField(value, LongType()), StructField("records", LongType())])
    schema = to_arrow_schema(result)
    lead = order[:-1]
    if isinstance(reducer, SplitReducer):
        kept = cut_busy_keys(kept, [key, *lead], order[-1], busy)
    if "_stretch" not in kept.columns:

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _fold_runs(_rows(batches), 1, lambda r: (r[0], 1), lambda s, r: (reducer(s[0], r[0]), s[1] + 1), schema)

        return kept.repartition(key).sortWithinPartitions(key, *order).select(key, value).mapInArrow(fold, result)

    runs = [key, *lead, "_stretch"]
    part = StructType([*[kept.schema[c] for c in runs], StructField(value, LongType()), StructField("_effect", ArrayType(LongType())), StructField("records", LongType())])
    part_schema = to_arrow_schema(part)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def step(state: tuple, row: tuple) -> tuple:
            effect = reducer.effect(row[0])
            return state[0], effect if state[1] is None else reducer.then(state[1], effect), state[2] + 1

        return _fold_runs(_rows(batches), len(runs), lambda r: (r[0], None, 1), step, part_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def after(total: int, effect: list[int] | None) -> int:
            return total if effect is None else reducer.apply(total, tuple(effect))

        return _fold_runs(_rows(batches), 1, lambda r: (after(r[0], r[1]), r[2]), lambda s, r: (after(reducer(s[0], r[0]), r[1]), s[1] + r[2]), schema)

    stretches = kept.repartition(*runs).sortWithinPartitions(*runs, order[-1]).select(*runs, value).mapInArrow(sum_up, part)
    return stretches.repartition(key).sortWithinPartitions(*runs).select(key, value, "_effect", "records").mapInArrow(join, result)
