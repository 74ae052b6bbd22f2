"""Token ids of a corpus in compact binary files.

The documents' ids, one document after the other in ascending doc_id order, are coded by the
range coder of `rangecoder` and written to files in a shared folder. A file holds

* the mark ``CWIDS001``,
* sections of up to `SECTION_IDS` ids, each with its size in eight bytes before it,
* a table of its documents (doc_id, number of ids) in Arrow's stream format,
* the place of that table in eight bytes.

Readers need only a file's path and the number of ids in the files before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickworks.llm import rangecoder
from clickworks.llm.packing import word_encoder
from clickworks.llm.tables import texts_of
from clickworks.llm.warc import opened
from clickworks.runtime import materialize, scratch_path

MARK = b"CWIDS001"
END_ID = 2
#: Ids that are coded side by side; this bounds the memory of a task.
SECTION_IDS = 16_000_000
#: A section is cut into about this many blocks of at most `LONGEST_BLOCK` ids.
BLOCKS, LONGEST_BLOCK = 4096, 4096
FILES = "path string, part int, ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _sections(parts: Iterator[bytes], most: int) -> Iterator[np.ndarray]:
    """The ids in `parts`, put together to sections of `most` ids."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part) // 4
        while size >= most:
            ids = np.frombuffer(b"".join(held), "<u4")
            yield ids[:most]
            held, size = [ids[most:].tobytes()], size - most
    if size:
        yield np.frombuffer(b"".join(held), "<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, section_ids: int = SECTION_IDS
) -> DataFrame:
    """Writes the token ids of `docs` (doc_id, text), each closed by `end_id`, as files into a shared folder.

    Returns (path, part, ids) for each file; `part` counts files in the order of their
    documents. Null and empty texts have the end id alone; documents with equal doc_id follow
    in the order of their texts, null ids come first. Files get fresh names, and only those of
    tasks that succeeded are listed, so a task that runs again does no harm.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tables, total = word_encoder(tokenizer_path), [], 0

        def coded() -> Iterator[bytes]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    some = batch.slice(start, 1000)
                    parts = [ids + end for ids in encoder.encode(texts_of(some))]
                    sizes = pa.array([len(part) // 4 for part in parts], pa.int64())
                    tables.append(pa.RecordBatch.from_arrays([some.column("doc_id"), sizes], ["doc_id", "n_tokens"]))
                    yield b"".join(parts)

        sections = _sections(coded(), section_ids)
        ids = next(sections, None)
        if ids is None:
            return
        system, root = opened(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(MARK)
            while ids is not None:
                data = rangecoder.encode(ids, min(LONGEST_BLOCK, len(ids) // BLOCKS + 256))
                out.write(len(data).to_bytes(8, "little"))
                out.write(data)
                total += len(ids)
                ids = next(sections, None)
            place = out.tell()
            with pa.ipc.new_stream(out, tables[0].schema) as listing:
                for table in tables:
                    listing.write_batch(table)
            out.write(place.to_bytes(8, "little"))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{name}"], "part": pa.array([part], pa.int32()), "ids": [total]}
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(run, FILES))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in `files` (path, part, ids), read from the files.

    `start` counts the ids of all documents before it. `ids_crc32` is the check sum of the
    document's ids as little-endian unsigned 32-bit integers. A damaged block is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch.column(c).to_pylist() for c in ("path", "before"))):
                system, name = opened(path)
                with system.open_input_file(name) as file:
                    file.seek(file.size() - 8)
                    place = int.from_bytes(file.read(8), "little")
                    file.seek(place)
                    documents = pa.ipc.open_stream(file.read(file.size() - 8 - place)).read_all()
                    file.seek(0)
                    if file.read(len(MARK)) != MARK:
                        raise ValueError(f"{path} is no file of token ids")
                    sizes = documents.column("n_tokens").to_numpy()
                    ends = np.cumsum(sizes)
                    sums, document, at = np.zeros(len(sizes), np.int64), 0, 0
                    while file.tell() < place:
                        data = rangecoder.decode(file.read(int.from_bytes(file.read(8), "little"))).astype("<u4")
                        first, stop = at, at + len(data)
                        while at < stop:  # a document may go on in the next section
                            upto = min(stop, int(ends[document]))
                            sums[document] = zlib.crc32(data[at - first : upto - first].tobytes(), int(sums[document]))
                            at = upto
                            document += at == ends[document]
                columns = [documents.column("doc_id").combine_chunks(), ends - sizes + before, sizes, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file, so one task is enough to add up the ids of the files before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = materialize(files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")))
    spread = placed.sparkSession.sparkContext.defaultParallelism * 4
    return placed.repartition(spread).mapInArrow(run, DOCUMENTS)


def token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files beside the session's checkpoints, which all executors share."""
    return scratch_path(spark, "tokens")
