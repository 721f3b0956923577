"""Token ids in Arrow files: sequences of equal length with masks, read at random without copying.

Each file holds the documents of one range of ids, in order, laid end to end and cut into sequences.
Its record batches have a fixed-size-list column ``ids`` of the smallest integer type that fits the
vocabulary, and ``mask``, which is true up to the padding of the file's last sequence. So the place of any
sequence follows from its number, and a memory-mapped file gives it as a view. ``documents`` and
``starts`` list the documents that begin in a sequence, and where.

A file gets its name only when it is complete, and a repeated task writes the same file again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.llm.bpe import default_vocabulary
from civicspark.llm.packing import merging_codec
from civicspark.operators.relational import materialize
from civicspark.sources.lake import scratch_root
from civicspark.sources.raw import read_raw

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
END_OF_DOCUMENT = 2


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, path: str, id_type: pa.DataType, token_type: pa.DataType, length: int):
        self.system, self.path = _located(path)
        self.unfinished = f"{self.path}.{uuid.uuid4().hex}"
        self.length = length
        self.token_type = token_type
        self.schema = pa.schema(
            [("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(id_type)), ("starts", pa.list_(pa.int32()))]
        )
        self.system.create_dir(self.path.rpartition("/")[0])
        self.sink = self.system.open_output_stream(self.unfinished)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.waiting = self.tokens = 0
        self.documents: list = []
        self.starts: list[int] = []

    def add(self, document, ids: np.ndarray) -> None:
        self.documents.append(document)
        self.starts.append(self.waiting)
        self.parts.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= BATCH_SEQUENCES * self.length:
            self._write(self.waiting // self.length)

    def _write(self, sequences: int) -> None:
        """Write the next ``sequences``, the last one padded where its tokens run out."""
        ids = np.concatenate(self.parts)
        size = sequences * self.length
        real, rest = min(size, len(ids)), ids[size:]
        ids = np.pad(ids[:size], (0, size - real)).astype(self.token_type.to_pandas_dtype())
        starts = np.array(self.starts, np.int64)
        begun = int(np.searchsorted(starts, size))
        borders = pa.array(np.searchsorted(starts[:begun], np.arange(0, size + 1, self.length)).astype(np.int32))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < real), self.length),
            pa.ListArray.from_arrays(borders, pa.array(self.documents[:begun], self.schema.field("documents").type.value_type)),
            pa.ListArray.from_arrays(borders, pa.array((starts[:begun] % self.length).astype(np.int32))),
        ]
        for at in range(0, sequences, BATCH_SEQUENCES):
            self.writer.write_batch(pa.RecordBatch.from_arrays([c.slice(at, BATCH_SEQUENCES) for c in columns], schema=self.schema))
        self.parts, self.waiting = [rest], len(rest)
        self.documents, self.starts = self.documents[begun:], (starts[begun:] - size).tolist()

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.writer.close()
        self.sink.close()
        self.system.move(self.unfinished, self.path)


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        system, local = _located(path)
        source = pa.memory_map(local) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(local)
        self.reader = pa.ipc.open_file(source)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``; the ids are a view of the file."""
        row = self.reader.get_batch(k // BATCH_SEQUENCES).slice(k % BATCH_SEQUENCES, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """(document, place of its first id in the file, ids), in order."""
        place, open_document, parts = 0, None, []
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            length = batch.schema.field("ids").type.list_size
            ids = batch["ids"].flatten().to_numpy()[: pc.sum(batch["mask"].flatten()).as_py()]
            rows = np.repeat(np.arange(len(batch)), batch["starts"].value_lengths().to_numpy())
            starts = (rows * length + batch["starts"].flatten().to_numpy()).tolist()
            parts.append(ids[: starts[0]] if starts else ids)
            for document, start, end in zip(batch["documents"].flatten().to_pylist(), starts, [*starts[1:], len(ids)]):
                if open_document is not None:
                    yield *open_document, np.concatenate(parts)
                open_document, parts = (document, place + start), [ids[start:end]]
            place += len(ids)
        if open_document is not None:
            yield *open_document, np.concatenate(parts)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, as Arrow files under ``folder``.

    Returns one row for each file, in order: ``part``, ``file``, ``documents``, ``tokens`` and ``before``,
    the number of ids in earlier files. ``folder`` is a path or URI that all executors can reach.

    Documents are in ascending order of their ids, those without one first; rows that share an id are
    in the order of a hash of their text. Null and empty texts hold just ``end_id``. Other columns are
    ignored. An empty table gives no files.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("row"))
    ordered = docs.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, writer, documents = merging_codec(vocabulary), None, 0
        token_type = pa.uint16() if max(end_id, len(codec.token_bytes) - 1) < 1 << 16 else pa.uint32()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}.arrow"
        for batch in batches:
            if len(batch) and writer is None:
                writer = TokenFileWriter(path, batch.schema.field("id").type, token_type, length)
            for document, text in zip(batch["id"].to_pylist(), batch["text"]):
                writer.add(document, np.append(codec.encode(text.as_py() or ""), np.uint32(end_id)))
            documents += len(batch)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path], "documents": [documents], "tokens": [writer.tokens]})

    files = materialize(ordered.mapInArrow(write, "part bigint, file string, documents bigint, tokens bigint"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(id, start, ids) of every document in ``files``, as :func:`write_token_files` returns them.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                rows, size = [], 0
                for document, start, ids in TokenFile(path).documents():
                    rows.append((document, before + start, ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pydict(dict(zip(("id", "start", "ids"), zip(*rows))), schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(("id", "start", "ids"), zip(*rows))), schema)

    rows = files.sparkSession.createDataFrame([], f"id {id_type}, start bigint, ids binary")
    schema = rows.toArrow().schema
    spread = files.repartitionByRange(max(1, files.count()), "part").select("file", "before")
    return spread.mapInArrow(read, rows.schema)


def stored_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The documents under ``root`` written as token files, and a digest of what those hold."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    folder = f"{scratch_root(spark).rstrip('/')}/tokens-{uuid.uuid4().hex[:12]}"
    files = write_token_files(docs, folder, vocabulary or default_vocabulary())
    stored = read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
    return stored.select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
