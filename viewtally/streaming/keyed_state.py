"""Executor-side logic for the per-contract streams: batch pre-aggregation and state updates.

Spark builds several pandas DataFrames for every key of a stateful function, which takes far longer than
updating a contract. Each key is therefore a bucket of contracts, with one state array element per contract.

Dates are represented as days since 1970-01-01.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

# Pickle these functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_SCHEMA = "contract string, first_days array<int>, last_days array<int>, records array<long>, durations array<double>"
SESSION_STATE_SCHEMA = (
    "contracts array<string>, first_days array<array<int>>, last_days array<array<int>>, "
    "records array<array<long>>, durations array<array<double>>"
)
DEVICE_STATE_SCHEMA = "contracts array<string>, is_crowded array<boolean>, macs array<array<string>>, first_days array<array<int>>"

_SESSION_COLUMNS = pd.Index(
    ["contract", "first_days", "last_days", "records", "durations"]
)
_ALERT_COLUMNS = pd.Index(["contract", "mac", "day", "known_devices"])
_MAX_BUFFERED_ROWS = 1 << 19


def pre_aggregate_partitions(
    stream_df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Partially aggregate each partition by key before any shuffle, using "sum" or "min" per column.

    A stateful function receives all rows for its key in one task, and Spark does not allow an aggregation
    before it. ``place`` is a zero-based row number per value of the first key, within each aggregated buffer.
    """

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        aggregated = (
            pa.Table.from_batches(buffer)
            .group_by(keys, use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        aggregated = aggregated.select(
            [*keys, *(f"{name}_{func}" for name, func in aggregations.items())]
        )
        group_ids = (
            aggregated[keys[0]].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(group_ids, kind="stable")
        row_numbers = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        return pa.table(
            [*aggregated.take(order).columns, row_numbers],
            [*keys, *aggregations, "place"],
        ).to_batches()

    def aggregate_partition(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (num_rows := num_rows + batch.num_rows) >= _MAX_BUFFERED_ROWS:
                yield from aggregate_buffer(buffer)
                buffer, num_rows = [], 0
        yield from aggregate_buffer(buffer) if num_rows else ()

    projected_df = stream_df.select(*keys, *aggregations)
    return projected_df.mapInArrow(
        aggregate_partition, projected_df.schema.toNullable().add("place", "long")
    )


def merge_sessions(intervals: Iterable[tuple], longest_step: int) -> list[tuple]:
    """Merge intervals that overlap or are at most ``longest_step`` days apart into sessions.

    Each interval is a (first day, last day, records, duration) tuple.
    """
    sessions = []
    for first, last, records, duration in sorted(intervals):
        if sessions and first - sessions[-1][1] <= longest_step:
            first, prev_last, prev_records, prev_duration = sessions.pop()
            last = max(last, prev_last)
            records = records + prev_records
            duration = duration + prev_duration
        sessions.append((first, last, records, duration))
    return sessions


def _transpose(rows: Iterable[Sequence]) -> tuple[list, ...]:
    return tuple(map(list, zip(*rows)))


def _load(state: GroupState) -> dict[str, Sequence]:
    return (
        {contract: fields for contract, *fields in zip(*state.get)}
        if state.exists
        else {}
    )


def _update_state(state: GroupState, contract_states: dict[str, Sequence]) -> None:
    state.update((list(contract_states), *_transpose(contract_states.values())))


def _group_by_contract(frame: pd.DataFrame, *columns: str) -> dict[str, list[tuple]]:
    rows_by_contract = defaultdict(list)
    for contract, row in zip(
        frame["contract"].tolist(), zip(*(frame[name].tolist() for name in columns))
    ):
        rows_by_contract[contract].append(row)
    return rows_by_contract


def update_spells(
    longest_step: int, key: tuple, frames: Iterable, state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge daily totals into a bucket's session state, and emit one row per updated contract with all its sessions."""
    contract_states, changed = _load(state), {}
    for frame in frames:
        for contract, intervals in _group_by_contract(
            frame, "day", "day", "records", "duration"
        ).items():
            sessions = merge_sessions(
                [*zip(*contract_states.get(contract, ())), *intervals], longest_step
            )
            contract_states[contract] = changed[contract] = _transpose(sessions)
    _update_state(state, contract_states)
    rows = [(contract, *sessions) for contract, sessions in changed.items()]
    yield pd.DataFrame(rows, columns=_SESSION_COLUMNS, dtype=object)


def _compute_alerts(first_days: dict[str, int]) -> dict[str, tuple[int, int]]:
    days = sorted(first_days.values())
    return {
        mac: (day, bisect_left(days, day))
        for mac, day in first_days.items()
        if day > days[0]
    }


def _build_alert_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_ALERT_COLUMNS, dtype=object)


def update_devices(
    max_devices: int, key: tuple, frames: Iterable, state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge events into a bucket's device state and emit the changed alerts; retracted ones have known_devices = 0.

    A contract that exceeds ``max_devices`` is a hot key: its devices are all emitted as overflow rows with a
    null known_devices, and later ones are passed through as they arrive. Only hot keys have a non-zero salt
    (the ``lane`` column), and salted groups store no state.
    """
    _, salt = key
    contract_states = _load(state)
    previous_alerts = {}
    for frame in frames:
        overflow_rows = []
        for contract, events in _group_by_contract(frame, "mac", "day").items():
            is_hot_key, macs, days = contract_states.get(contract, (bool(salt), [], []))
            devices = dict(zip(macs, days))
            if contract not in previous_alerts:
                previous_alerts[contract] = _compute_alerts(devices)
            for mac, day in events:
                devices[mac] = min(day, devices.get(mac, day))
            if is_hot_key := is_hot_key or len(devices) > max_devices:
                overflow_rows += [
                    (contract, mac, day, None) for mac, day in devices.items()
                ]
                devices = {}
            contract_states[contract] = (
                is_hot_key,
                list(devices),
                list(devices.values()),
            )
        if overflow_rows:
            yield _build_alert_frame(overflow_rows)
    if not salt:
        _update_state(state, contract_states)
    changed_alerts = []
    for contract, old_alerts in previous_alerts.items():
        _, macs, days = contract_states[contract]
        new_alerts = {
            mac: (day, 0) for mac, (day, _) in old_alerts.items()
        } | _compute_alerts(dict(zip(macs, days)))
        changed_alerts += [
            (contract, mac, *alert)
            for mac, alert in new_alerts.items()
            if alert != old_alerts.get(mac)
        ]
    if changed_alerts:
        yield _build_alert_frame(changed_alerts)
