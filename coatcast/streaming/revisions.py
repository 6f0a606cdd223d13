"""Track each dog's current calls and labels in streaming state and emit revisions as a changelog.

Calls and answers are both modelled as *facts*: the timestamped ``value`` of a dog's ``item`` (a marker
or a colour). Corrections can arrive arbitrarily late, so there is no watermark; the state holds only the
latest fact per dog and item. When a dog's facts change, the previous ones are retracted with ``sign`` -1
and the current ones are emitted with +1, so summing the signs counts every dog once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coatcast.settings import COLOURS

# Sentinel for a failed call or a withdrawn label.
NO_VALUE = -1

# A fact is a row of integers: the key fields, the ordering fields that determine recency, and the value.
_FIELDS = _DOG, _CHIP, _IS_ANSWER, _ITEM, _SINCE, _SERIAL, _VALUE = range(7)

# Number of consecutive dog IDs and chip IDs per state entry. Bucketing avoids a Python call per dog and chip.
_STATE_ENTRY_SPAN = (64, 16)

_SCALAR_COLUMNS = ("dog_id", "chip_id", "sign")
_ARRAY_COLUMNS = ("markers", "dosages", "colours", "labels")


def calls_to_facts(valid_calls: DataFrame, per_chip: bool = False) -> DataFrame:
    """Convert calls to facts per dog, or per dog and chip if ``per_chip`` is set."""
    return valid_calls.selectExpr(
        "dog_id",
        "chip_id" if per_chip else "0L AS chip_id",
        "0L AS is_answer",
        "marker_id AS item",
        "unix_micros(called_at) AS since",
        "call_id AS serial",
        f"bigint(ifnull(dosage, {NO_VALUE})) AS value",
    )


def answers_to_facts(colour_answers: DataFrame) -> DataFrame:
    """Convert answers to facts whose ``item`` is the index of their colour in ``COLOURS``."""
    return colour_answers.withColumn(
        "item", array_position(lit(list(COLOURS)), col("trait")) - 1
    ).selectExpr(
        "dog_id",
        "0L AS chip_id",
        "1L AS is_answer",
        "item",
        "unix_micros(answered_at) AS since",
        "answer_id AS serial",
        f"bigint(ifnull(label, {NO_VALUE})) AS value",
    )


def compute_revisions(facts: DataFrame) -> DataFrame:
    """Emit one row per revised ``dog_id``, ``chip_id`` and ``sign``, with the parallel arrays ``markers``
    and ``dosages``, and ``colours`` and ``labels``."""
    packed_facts = facts.mapInArrow(
        _pack_latest_facts, "dog_range bigint, chip_range bigint, facts binary"
    )
    fields = [f"{name} bigint" for name in _SCALAR_COLUMNS] + [
        f"{name} array<bigint>" for name in _ARRAY_COLUMNS
    ]
    return packed_facts.groupBy("dog_range", "chip_range").applyInPandasWithState(
        _update_state,
        ", ".join(fields),
        "facts binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _pack_latest_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's latest facts into one row per state key to limit shuffle skew from the control dog."""
    for batch in filter(len, batches):
        facts = np.column_stack([column.to_numpy() for column in batch.columns])
        facts = facts[_latest_fact_indices(facts)]
        state_keys = facts[:, :_IS_ANSWER] // _STATE_ENTRY_SPAN
        order = np.lexsort(state_keys.T)
        group_starts = _group_start_indices(state_keys[order])
        packed_facts = [
            group.tobytes() for group in np.split(facts[order], group_starts[1:])
        ]
        yield pa.record_batch(
            [*state_keys[order[group_starts]].T, packed_facts],
            ["dog_range", "chip_range", "facts"],
        )


def _update_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = current = _unpack_facts(state.get[0] if state.exists else b"")
    changed_dog_ids = np.empty(0, np.int64)
    for batch in batches:
        combined = np.vstack([current, *map(_unpack_facts, batch["facts"])])
        latest_indices = _latest_fact_indices(combined)
        changed_dog_ids = np.union1d(
            changed_dog_ids,
            combined[latest_indices[latest_indices >= len(current)], _DOG],
        )
        current = combined[latest_indices]
    if len(changed_dog_ids):
        state.update((current.tobytes(),))
        rows = [
            *_facts_to_rows(previous, changed_dog_ids, -1),
            *_facts_to_rows(current, changed_dog_ids, 1),
        ]
        yield pd.DataFrame(
            rows, columns=[*_SCALAR_COLUMNS, *_ARRAY_COLUMNS], dtype=object
        )


def _facts_to_rows(
    facts: np.ndarray, dog_ids: np.ndarray, sign: int
) -> Iterator[tuple]:
    facts = facts[np.isin(facts[:, _DOG], dog_ids)]
    for group in np.split(facts, _group_start_indices(facts[:, :_IS_ANSWER]))[1:]:
        answer_count = group[:, _IS_ANSWER].sum()
        arrays = (
            part[:, field]
            for part in (group[answer_count:], group[:answer_count])
            for field in (_ITEM, _VALUE)
        )
        yield group[0, _DOG], group[0, _CHIP], sign, *arrays


def _unpack_facts(bundle: bytes) -> np.ndarray:
    return np.frombuffer(bundle, np.int64).reshape(-1, len(_FIELDS))


def _latest_fact_indices(facts: np.ndarray) -> np.ndarray:
    """Return the row index of the latest fact per key, in descending key order; exact ties keep the first row."""
    order = np.lexsort(~facts.T[::-1])
    return order[_group_start_indices(facts[order, :_SINCE])]


def _group_start_indices(keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys), bool)
    is_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return np.flatnonzero(is_start)
