"""Token-id files: equal-length sequences and masks in Arrow's stream format.

Documents are encoded in ascending order of their id, each closed by an end id,
and laid end to end into sequences of a fixed length.  Each row of a file holds

* ``ids``: fixed-size list of token ids (16 bits wide if the vocabulary allows);
* ``mask``: fixed-size list of booleans, false only where the last sequence of a file is padded;
* ``documents``: the documents that begin in this sequence, and at which position.

Nothing is compressed, so a memory-mapped file gives any sequence without a copy.
"""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm import encode, text
from sessionlake.runtime import cut_lineage, new_work_dir
from sessionlake.sources.tables import read_table

SEQUENCE_LENGTH = 2048
#: Sequences in each record batch of a file.
BATCH_ROWS = 256

for _module in (text, encode, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def open_sequences(path: str) -> pa.Table:
    """Memory-map a local token file; its columns point into the file."""
    with pa.memory_map(path) as source:
        return ipc.open_stream(source).read_all()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system of a folder given as a path or URI, and the folder's path there."""
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _writer(definition: str, folder: str, end_id: int, length: int, rows: int):
    """Function for ``mapInArrow`` that encodes sorted documents into one file and reports on it."""
    passes, get_encoder = text.text_passes, encode.encoder

    def run(batches):
        encoder = get_encoder(definition)
        dtype, end = encoder.dtype, np.array([end_id], encoder.dtype).tobytes()
        schema = begins = None
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.arrow"
        store, root = _store(folder)
        attempt = f"{root}/_{name}.{task.taskAttemptId()}"
        sink = writer = None
        waiting, held, written, documents = [], 0, 0, 0

        def put(final: bool) -> None:
            nonlocal waiting, held, written, begins
            ids = np.frombuffer(b"".join(waiting), dtype)
            size = len(ids) if final else len(ids) // (length * rows) * length * rows
            whole = -(-size // length)
            padded = np.zeros(whole * length, dtype)
            padded[:size] = ids[:size]
            for at in range(0, whole, rows):
                n = min(rows, whole - at)
                mask = np.arange(at * length, (at + n) * length) < size
                inside = [b for b in begins if at * length <= b[1] - written < (at + n) * length]
                starts = np.array([b[1] - written - at * length for b in inside], np.int64)
                cuts = np.searchsorted(starts, np.arange(n + 1) * length).astype(np.int32)
                struct = pa.StructArray.from_arrays(
                    [pa.array([b[0] for b in inside], schema.field("documents").type.value_type.field(0).type),
                     pa.array((starts % length).astype(np.int32))], ["doc_id", "position"])
                writer.write_batch(pa.record_batch([
                    pa.FixedSizeListArray.from_arrays(pa.array(padded[at * length:(at + n) * length]), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
                    pa.ListArray.from_arrays(pa.array(cuts), struct)], schema=schema))
            begins = [b for b in begins if b[1] >= written + size]
            waiting, held, written = [ids[size:].tobytes()], len(ids) - size, written + size

        for batch, texts in passes(batches):
            if writer is None:
                kind = batch.schema.field("doc_id").type
                schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                    ("mask", pa.list_(pa.bool_(), length)),
                                    ("documents", pa.list_(pa.struct([("doc_id", kind), ("position", pa.int32())])))])
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(attempt)
                writer, begins = ipc.new_stream(sink, schema), []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                begins.append((doc_id, written + held))
                waiting += (ids, end)
                held += len(ids) // np.dtype(dtype).itemsize + 1
                documents += 1
            if held >= length * rows:
                put(False)
        if writer is not None:
            put(True)
            writer.close()
            sink.close()
            store.move(attempt, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([task.partitionId()], pa.int32()),
                                              "documents": [documents], "n_tokens": [written]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      sequence_length: int = SEQUENCE_LENGTH, batch_rows: int = BATCH_ROWS,
                      order: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text and write the ids under ``folder``, one file for each range of ids.

    ``folder`` must be storage that all executors share.  Returns the list of
    files in document order: ``file``, ``part``, ``documents``, ``n_tokens``.
    Null texts count as empty and still get their end id; equal ids follow the
    order of their texts; a null id comes first.  An empty table gives no file.
    A task that is run again replaces its own file by the same content.
    ``order`` names columns to sort by instead of the id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                         *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)])
    by = [f"_order{i}" for i in range(len(order))] or ["doc_id"]
    ordered = chosen.repartitionByRange(*by).sortWithinPartitions(*by, "text").select("doc_id", "text")
    files = ordered.mapInArrow(_writer(definition, folder, end_id, sequence_length, batch_rows),
                               "file string, part int, documents long, n_tokens long")
    return cut_lineage(files, "token-files")


def read_token_files(files: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Read the files back: each document's place in the whole stream of ids and a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches):
        store, root = _store(folder)
        for batch in batches:
            for name, offset in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{name}") as source:
                    yield from _documents(ipc.open_stream(source), offset)

    # About one file for each task, whose size is bounded by its range of documents.  With a stated number of
    # partitions Spark doesn't merge them for holding little more than file names.
    spread = placed.repartitionByRange(max(1, files.count()), "file")
    return spread.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def _documents(batches, offset: int):
    """Rows of one file's documents; one that runs on into the next batch is carried over."""
    doc, start, crc, at = None, None, 0, offset
    for batch in batches:
        ids = batch.column("ids").flatten().to_numpy()
        ids = ids[:int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))].astype("<u4")
        length = batch.schema.field("ids").type.list_size
        lists = batch.column("documents")
        begun = lists.flatten()
        rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        places = rows * length + begun.field("position").to_numpy()
        names = begun.field("doc_id").to_pylist()
        out = []
        crc = zlib.crc32(ids[:places[0] if len(places) else None].tobytes(), crc)
        for k, place in enumerate(places.tolist()):
            if start is not None:
                out.append((doc, start, at + place - start, crc))
            doc, start = names[k], at + place
            crc = zlib.crc32(ids[place:places[k + 1] if k + 1 < len(places) else None].tobytes())
        at += len(ids)
        if out:
            yield _rows(out, begun.field("doc_id").type)
    if start is not None:
        yield _rows([(doc, start, at - start, crc)], begun.field("doc_id").type)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, order: tuple[str, ...] = ()) -> DataFrame:
    """Write the token files of ``docs`` to a new folder in the shared work folder and describe them by document."""
    folder = new_work_dir(docs.sparkSession, "token-ids")
    files = write_token_files(docs, folder, tokenizer_file, end_id, order=order)
    return read_token_files(files, folder, docs.schema["doc_id"].dataType.simpleString())


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of ``documents`` in the word-level vocabulary that TOKENIZER_DIR holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
