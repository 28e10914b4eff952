"""Executor-side reading of CSV file splits.

A split is a byte range. It owns the lines that start within it and the records that begin on those
lines, even if they extend past its end. A split alone does not reveal whether it starts inside a
quoted field, so an earlier pass resolves this from each split's final quote state in both cases.
"""

import codecs
import io
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallyhouse.sources.stores import open_store

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
# The same grammar as in ``functions.csv_text``, in Arrow's regex syntax.
_QUOTED = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}")?(?:[^",][^,]*)?,)*{_QUOTED}\z'
_QUOTED_PART = rf'(^|,){_QUOTED}"'
_BLANK_LINE = r"^[ \t]*\r?\z"


class SplitReader:
    """Reads CSV splits described by metadata rows.

    ``cut``, ``follow_quotes`` and ``survey`` each yield fields to add to the input row.
    """

    def __init__(self, folder: str, split_bytes: int):
        self.store, self.prefix = open_store(folder)
        self.split_bytes = split_bytes

    def cut(self, file: dict) -> Iterator[dict]:
        """Yield a file's byte-range splits. An empty file still yields one split."""
        file_info = self._entry(file)
        for start in range(0, max(file_info.size, 1), self.split_bytes):
            end = min(start + self.split_bytes, file_info.size)
            yield {
                "size": file_info.size,
                "version": file_info.mtime_ns,
                "start": start,
                "end": end,
            }

    def follow_quotes(self, split: dict) -> Iterator[dict]:
        """Yield whether the split ends inside quotes, for both possible starting states."""
        end_states = {"opens": False, "stays_open": True}
        if split["end"] - split["start"] < split["size"]:
            for lines, _ in self._lines(split, read_on=False):
                end_states = {
                    key: bool(_quote_states(state, lines)[-1])
                    for key, state in end_states.items()
                }
        yield end_states

    def survey(self, split: dict) -> Iterator[dict]:
        """Yield the split's first record, record count and histogram of field counts."""
        first_record, width_counts = None, Counter()
        for records in self.records(split):
            first_record = first_record or records[0].as_py()
            comma_counts = pc.count_substring(records, ",").to_numpy().copy()
            if (has_quote := np.asarray(pc.match_substring(records, '"'))).any():
                unquoted = pc.replace_substring_regex(
                    records.filter(has_quote), _QUOTED_PART, r"\1"
                )
                comma_counts[has_quote] = pc.count_substring(unquoted, ",")
            width_counts.update(
                dict(zip(*(arr.tolist() for arr in np.unique_counts(comma_counts + 1))))
            )
        yield {
            "first_record": first_record,
            "records": width_counts.total(),
            "widths": list(width_counts.items()),
        }

    def _entry(self, file: dict):
        file_info = self.store.get_file_info(self.prefix + file["file_path"])
        if file_info.type.name == "NotFound":
            raise FileNotFoundError(file_info.path)
        if not file_info.is_file:
            raise OSError(f"{file_info.path} is no file.")
        return file_info

    def _lines(self, split: dict, read_on: bool) -> Iterator[tuple[pa.Array, bool]]:
        """Yield ``(lines, in_split)`` blocks, continuing past the split's end if ``read_on``."""
        file_info = self._entry(split)
        if (file_info.size, file_info.mtime_ns) != (split["size"], split["version"]):
            raise OSError(f"{file_info.path} has changed while it was being read.")
        with io.BufferedReader(self.store.open_input_file(file_info.path)) as file:
            if split["start"]:
                file.seek(split["start"] - 1)
                file.readline()
            while (in_split := (offset := file.tell()) < split["end"]) or read_on:
                read_size = (
                    split["end"] - offset if in_split else io.DEFAULT_BUFFER_SIZE
                )
                if not (data := file.read(min(read_size, BLOCK_BYTES))):
                    return
                data += b"" if data.endswith(b"\n") else file.readline()
                data = data.removeprefix(
                    b"" if offset else codecs.BOM_UTF8
                ).removesuffix(b"\n")
                yield pc.split_pattern(pa.array([data]), "\n").flatten(), in_split

    def records(self, split: dict) -> Iterator[pa.Array]:
        """Yield the split's records in non-empty blocks, skipping blank lines."""
        in_quotes = skip_first_record = split["starts_open"]
        pending_lines: list[pa.Array] = []
        for lines, in_split in self._lines(split, read_on=True):
            if not (in_split or pending_lines):
                return
            states = _quote_states(in_quotes, lines)
            in_quotes = states[-1]
            record_ends = (np.flatnonzero(~states) + 1)[: None if in_split else 1]
            if len(record_ends):
                offsets = np.append(0, record_ends + sum(map(len, pending_lines)))
                grouped = pa.ListArray.from_arrays(
                    offsets, pa.concat_arrays([*pending_lines, lines])
                )
                records = pc.binary_join(grouped[int(skip_first_record) :], b"\n")
                records = records.filter(
                    pc.invert(pc.match_substring_regex(records, _BLANK_LINE))
                )
                lines = lines[record_ends[-1] :]
                pending_lines = []
                skip_first_record = False
                if len(records):
                    yield _decode_utf8(records)
                if not in_split:
                    return
            if len(lines) and not skip_first_record:
                pending_lines.append(lines)
        if pending_lines:
            raise EOFError(f"{split['file_path']} ends within quotes.")


SplitStep = Callable[[SplitReader, dict], Iterator[dict]]
# The defect code recorded for each read error, ordered with the most specific exception first.
_DEFECT_BY_EXCEPTION = {
    FileNotFoundError: "gone",
    OSError: "unreadable",
    UnicodeError: "not_utf8",
    EOFError: "unclosed_quote",
}


def annotate_splits(
    batches: Iterable[pa.RecordBatch],
    reader: SplitReader,
    step: SplitStep,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Add a step's output fields to each split.

    Read errors are recorded in ``defect``, and later steps pass those splits through unread.
    """
    for batch in batches:
        annotated = []
        for split in batch.to_pylist():
            try:
                new_fields = [{}] if split.get("defect") else list(step(reader, split))
            except tuple(_DEFECT_BY_EXCEPTION) as error:
                new_fields = [
                    {
                        "defect": next(
                            v
                            for k, v in _DEFECT_BY_EXCEPTION.items()
                            if isinstance(error, k)
                        )
                    }
                ]
            annotated += [split | fields for fields in new_fields]
        yield pa.RecordBatch.from_pylist(annotated, schema)


def read_blocks(
    batches: Iterable[pa.RecordBatch], reader: SplitReader
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with the split metadata, first record number and record texts."""
    for batch in batches:
        for i, split in enumerate(batch.to_pylist()):
            record_number = split["records_before"]
            for records in reader.records(split):
                texts = pa.ListArray.from_arrays([0, len(records)], records)
                block_row = batch[i : i + 1].append_column(
                    "first_number", [record_number]
                )
                yield block_row.append_column("texts", texts)
                record_number += len(records)


def _decode_utf8(records: pa.Array) -> pa.Array:
    try:
        return records.cast(pa.string())
    except pa.ArrowInvalid as error:
        raise UnicodeError("A record is not UTF-8.") from error


def _quote_states(starts_in_quotes: bool, lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside a quoted field.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state after
    a line is therefore the value at the last reset, XORed with the parity of the toggles since.
    """
    opens = np.zeros(len(lines), bool)
    stays_open = np.ones(len(lines), bool)
    if (has_quote := np.asarray(pc.match_substring(lines, '"'))).any():
        quoted_lines = lines.filter(has_quote)
        opens[has_quote] = pc.match_substring_regex(quoted_lines, _ENDS_IN_QUOTES)
        prefixed_lines = pc.binary_join_element_wise(b'"', quoted_lines, b"")
        stays_open[has_quote] = pc.match_substring_regex(
            prefixed_lines, _ENDS_IN_QUOTES
        )
    is_reset = np.append(True, opens == stays_open)
    parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    return (
        np.append(starts_in_quotes, opens)[last_reset] ^ parity[last_reset] ^ parity
    )[1:]
