"""Reading SAS transport files (XPORT, version 5) as a Spark data source.

A file holds one table: headers in records of 80 bytes, then rows of a fixed width without any marks between them.
So a row's place follows from its number, and a large file is read by many tasks, each starting at its own row.
Numbers are stored to base 16 with up to 56 bits of fraction, of which a double needs 53.

    spark.dataSource.register(TransportFile)
    spark.read.format("xport").load("/data/DEMO.XPT")
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

CARD = 80
NAME_LENGTH = 140
SPLIT = 32 * 2**20
BATCH_ROWS = 50_000
MISSING = np.frombuffer(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)


@dataclass
class Variable:
    """A column: its name, whether it holds numbers, and its place and width in a row."""

    name: str
    number: bool
    start: int
    width: int


@dataclass
class Layout:
    """What a file's headers say, where its rows begin and how many bytes they and the blanks after them take."""

    variables: list[Variable]
    first: int
    width: int
    size: int

    @property
    def rows(self) -> int:
        """How many rows there may be; the last ones can be blanks."""
        return self.size // self.width if self.width else 0


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; without a scheme, a local one."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def read_layout(path: str) -> Layout:
    """Read the headers of the file at ``path``."""
    system, name = opened(path)
    with system.open_input_file(name) as file:
        size = file.size()
        head = b""
        while b"HEADER RECORD*******OBS     HEADER RECORD" not in head and len(head) < size:
            head += file.read(64 * CARD)
    names = head.find(b"HEADER RECORD*******NAMESTR HEADER RECORD")
    end = head.find(b"HEADER RECORD*******OBS     HEADER RECORD")
    if not head.startswith(b"HEADER RECORD*******LIBRARY HEADER RECORD") or names < 0 or end < 0:
        raise ValueError(f"{path} is not a transport file of version 5")
    variables = []
    for i in range(int(head[names + 54:names + 58])):
        entry = head[names + CARD + i * NAME_LENGTH:][:NAME_LENGTH]
        kind, width, start = (int.from_bytes(entry[a:b], "big") for a, b in ((0, 2), (4, 6), (84, 88)))
        variables.append(Variable(entry[8:16].decode("ascii").strip(), kind == 1, start, width))
    return Layout(variables, end + CARD, sum(v.width for v in variables), size - end - CARD)


def to_doubles(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Doubles from the bytes of numbers to base 16 (n × width, at most 8), and which of them are missing.

    A missing number has a letter, dot or underscore in its first byte and zeros after it.
    """
    whole = np.zeros((len(raw), 8), np.uint8)
    whole[:, :raw.shape[1]] = raw
    bits = whole.view(">u8")[:, 0].astype(np.uint64)
    fraction = bits & np.uint64(2**56 - 1)
    power = ((bits >> np.uint64(56)) & np.uint64(127)).astype(np.int64) * 4 - 256 - 56
    # The fraction is split so that both halves are exact doubles; their sum is exact if 53 bits suffice.
    high, low = (fraction >> np.uint64(28)).astype(float), (fraction & np.uint64(2**28 - 1)).astype(float)
    values = np.ldexp(high, power + 28) + np.ldexp(low, power)
    return np.where(bits >> np.uint64(63), -values, values), (fraction == 0) & np.isin(whole[:, 0], MISSING)


@dataclass
class Rows(InputPartition):
    first: int
    count: int


class TransportReader(DataSourceReader):
    def __init__(self, path: str, split: int):
        self.path, self.layout = path, read_layout(path)
        self.split = max(1, split // max(1, self.layout.width))

    def partitions(self) -> list[Rows]:
        total = self.layout.rows
        return [Rows(i, min(self.split, total - i)) for i in range(0, total, self.split)] or [Rows(0, 0)]

    def read(self, partition: Rows) -> Iterator[pa.RecordBatch]:
        layout, (system, name) = self.layout, opened(self.path)
        with system.open_input_file(name) as file:
            for start in range(partition.first, partition.first + partition.count, BATCH_ROWS):
                count = min(BATCH_ROWS, partition.first + partition.count - start)
                file.seek(layout.first + start * layout.width)
                raw = np.frombuffer(file.read(count * layout.width), np.uint8).reshape(-1, layout.width)
                # Blanks fill the last record of 80 bytes; rows that lie in it and are all blank are no rows.
                in_last = np.arange(start, start + len(raw)) * layout.width > layout.size - CARD
                raw = raw[~(in_last & (raw == 32).all(axis=1))]
                yield pa.RecordBatch.from_arrays([self.column(raw, v) for v in layout.variables], [v.name for v in layout.variables])

    @staticmethod
    def column(raw: np.ndarray, variable: Variable) -> pa.Array:
        part = np.ascontiguousarray(raw[:, variable.start:variable.start + variable.width])
        if variable.number:
            values, missing = to_doubles(part)
            return pa.array(values, pa.float64(), mask=missing)
        texts = [row.tobytes().rstrip(b" ").decode("utf-8", "replace") for row in part]
        return pa.array([t or None for t in texts], pa.string())


class TransportFile(DataSource):
    """``spark.read.format("xport").load(path)``: columns in the file's order, numbers as doubles, texts as strings.

    Missing numbers and blank texts are null. The option ``splitBytes`` says how much of the file a task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "xport"

    def schema(self) -> StructType:
        return StructType([StructField(v.name, DoubleType() if v.number else StringType()) for v in read_layout(self.options["path"]).variables])

    def reader(self, schema: StructType) -> TransportReader:
        return TransportReader(self.options["path"], int(self.options.get("splitBytes", SPLIT)))
