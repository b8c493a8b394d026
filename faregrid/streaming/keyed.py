"""Replaying per-key state machines over a stream, on Spark's own keyed state.

Each key has a typed value, the machine's state, and a list of the events that aren't final.
An event is final once the watermark has passed it, because no earlier one can arrive
then. A timer of the key fires at that moment, and the events are applied in time order.
Another timer drops a state that time has made worthless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from faregrid.session import ship_package

EPOCH = dt.datetime(1970, 1, 1)
TIME_COLUMN = "event_time"


def _stored_type(kind: T.DataType) -> T.DataType:
    """Times and dates are kept as microseconds."""
    return T.LongType() if isinstance(kind, (T.TimestampNTZType, T.DateType)) else kind


class TypedRow:
    """Turns dictionaries into state rows of a schema and back."""

    def __init__(self, schema: T.StructType):
        self.names = schema.names
        self.kinds = [f.dataType for f in schema.fields]
        self.schema = T.StructType([T.StructField(f.name, _stored_type(f.dataType)) for f in schema.fields])

    def pack(self, row: dict | Row) -> tuple:
        out = []
        for name, kind in zip(self.names, self.kinds):
            value = row[name]
            if value is not None and isinstance(kind, T.DateType):
                value = dt.datetime(value.year, value.month, value.day)
            if isinstance(value, dt.datetime):
                value = (value - EPOCH) // dt.timedelta(microseconds=1)
            out.append(value)
        return tuple(out)

    def unpack(self, row) -> dict:
        out = {}
        for name, kind, value in zip(self.names, self.kinds, row):
            if value is not None and isinstance(kind, (T.TimestampNTZType, T.DateType)):
                value = EPOCH + dt.timedelta(microseconds=value)
                value = value.date() if isinstance(kind, T.DateType) else value
            out[name] = value
        return out


def after(ts: dt.datetime) -> int:
    """The first watermark, in milliseconds, that has passed a moment."""
    return (ts - EPOCH) // dt.timedelta(milliseconds=1) + 1


class Replay(StatefulProcessor):
    """Applies a machine to one key's events in (ts, request_id) order."""

    def __init__(self, machine, events: T.StructType):
        self.machine, self.event = machine, TypedRow(events)
        self.value = TypedRow(T.StructType.fromDDL(machine.state_fields))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("machine", self.value.schema)
        self.waiting = handle.getListState("waiting", self.event.schema)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        """Start a key from stored rows; they come as the fields of the machine's state."""
        self.state.update(tuple(initialState[name] for name in self.value.names))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = [self.event.pack(e) for e in rows]
        self.waiting.appendList(new)
        last = max(e[self.event.names.index("ts")] for e in new)
        self.handle.registerTimer(after(EPOCH + dt.timedelta(microseconds=last)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        events = [self.event.unpack(e) for e in self.waiting.get()]
        final = sorted((e for e in events if after(e["ts"]) <= now), key=lambda e: (e["ts"], e["request_id"]))
        known = self.state.get()
        state = self.value.unpack(known) if known else self.machine.initial()
        for e in final:
            state, row = self.machine.step(state, e)
            yield Row(**{name: row[name] for name in self.machine.output_fields})
        if len(final) < len(events):
            self.waiting.put([self.event.pack(e) for e in events if after(e["ts"]) > now])
        elif final:
            self.waiting.clear()
        end = self.machine.matters_until(state)
        if end is None or end > EPOCH and after(end) > now:
            if final:
                self.state.update(self.value.pack(state))
                if end:
                    self.handle.registerTimer(after(end))
        elif known:
            self.state.clear()

    def close(self) -> None:
        pass


def replay_stream(events: DataFrame, key: list[str], machine, output_schema: str,
                  start: DataFrame | None = None) -> DataFrame:
    """The outcomes of ``machine`` for a stream of events with a watermark on ``event_time``.

    ``start`` gives keys their first state: the key columns and the machine's state
    fields, one row for each key. It counts when the stream runs for the first time.
    """
    ship_package(events.sparkSession)
    kept = T.StructType([f for f in events.schema.fields if f.name != TIME_COLUMN])
    return events.groupBy(*key).transformWithState(
        Replay(machine, kept), output_schema, "append", "eventTime",
        initialState=start.groupBy(*key) if start is not None else None)
