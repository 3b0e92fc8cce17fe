"""Read and write token ids as Arrow IPC files of fixed-length packed sequences that a trainer can memory-map.

A dataset is a directory. ``data`` contains the files, and ``manifest`` is a Parquet table listing them in order. Each
row of a file is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a file's last sequence is padded.
- ``doc_ids`` and ``doc_ends`` list the documents that end in the sequence and their exclusive end offsets. The
  end-of-document id cannot identify these boundaries, because it may also be an ordinary token.

Every batch in a file except the last has the same number of sequences, which allows random access. Each task attempt
writes unique file names and only files in the manifest belong to the dataset, so retries do not create duplicates.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.frames import limit_text_batches, stored, clean_text_column
from logweir.llm.vocabulary import Vocabulary
from logweir.llm.words import Ragged, iter_bounded_slices
from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.ordering import slice_by_fixed_width, with_running_totals
from logweir.operators.totals import sum_of
from logweir.storage import Location

_EncodedChunk = tuple[pa.Array, Ragged]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Files roll over at a document boundary soon after reaching ``tokens_per_file``."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 28

    def __post_init__(self):
        require_non_negative(end_id=self.end_id, pad_id=self.pad_id)
        require_positive(
            sequence_length=self.sequence_length,
            sequences_per_batch=self.sequences_per_batch,
            tokens_per_file=self.tokens_per_file,
        )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, config: PackingConfig
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write a new dataset in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``start`` (global token offset, excluding padding), ``n_tokens``,
    ``first_sequence`` and ``n_sequences``. ``path`` must be accessible to both Spark and pyarrow.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows are not deduplicated, and rows
    with the same ``doc_id`` are ordered by text hash. Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds a dataset")
    limit_text_batches(spark)
    data_dir = Location(spark, f"{path}/data")
    data_dir.make_folder()
    data_uri = data_dir.uri
    id_dtype = (
        np.uint16
        if max(len(vocabulary) - 1, config.end_id, config.pad_id) < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_batches(batches, vocabulary, config.end_id, id_dtype)
        for part, first_chunk in enumerate(chunks):
            file_name = f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.arrow"
            file_chunks = _take_until_full(
                itertools.chain([first_chunk], chunks), config.tokens_per_file
            )
            n_tokens, n_sequences = _write_file(
                data_uri, file_name, _pack_sequences(file_chunks, config, id_dtype)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "part": part,
                        "file": file_name,
                        "n_tokens": n_tokens,
                        "n_sequences": n_sequences,
                    }
                ]
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), clean_text_column("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = stored(
        sorted_df.mapInArrow(
            write_partition,
            "task long, part long, file string, n_tokens long, n_sequences long",
        )
    )
    totals = {"tokens": sum_of("n_tokens"), "rows": sum_of("n_sequences")}
    with_running_totals(
        files_df, slice_by_fixed_width("task", "part"), totals
    ).selectExpr(
        "file",
        "tokens - n_tokens AS start",
        "n_tokens",
        "rows - n_sequences AS first_sequence",
        "n_sequences",
    ).write.parquet(
        f"{path}/manifest"
    )
    return spark.read.parquet(f"{path}/manifest")


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    id_dtype: type,
) -> Iterator[_EncodedChunk]:
    for batch in batches:
        for span in iter_bounded_slices(batch["text"]):
            ids = vocabulary.encode(batch["text"][span])
            terminated_ids = np.insert(
                ids.values.astype(id_dtype), ids.bounds[1:], end_id
            )
            yield batch["doc_id"][span], Ragged(
                terminated_ids, ids.bounds + np.arange(len(ids) + 1)
            )


def _take_until_full(
    chunks: Iterator[_EncodedChunk], token_budget: int
) -> Iterator[_EncodedChunk]:
    for doc_ids, ids in chunks:
        yield doc_ids, ids
        token_budget -= len(ids.values)
        if token_budget <= 0:
            return


def _pack_sequences(
    chunks: Iterable[_EncodedChunk], config: PackingConfig, id_dtype: type
) -> Iterator[pa.RecordBatch]:
    """Concatenate documents and split them into full batches, followed by a padded batch for any remainder."""
    batch_tokens = config.sequence_length * config.sequences_per_batch
    ids = np.empty(0, id_dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, new_ids in chunks:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        doc_ends = np.append(doc_ends, new_ids.bounds[1:] + len(ids))
        ids = np.append(ids, new_ids.values)
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(doc_ends, batch_tokens, "right")
            yield _build_sequence_batch(
                ids[:batch_tokens], doc_ids[:n_docs], doc_ends[:n_docs], config
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            doc_ends = doc_ends[n_docs:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, config)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, config: PackingConfig
) -> pa.RecordBatch:
    seq_len = config.sequence_length
    padded_ids = np.pad(ids, (0, -len(ids) % seq_len), constant_values=config.pad_id)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, seq_len), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < len(ids), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((doc_ends - 1) % seq_len + 1).astype(np.int32)
            ),
        }
    )


def _write_file(
    data_uri: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> tuple[int, int]:
    """Write one Arrow IPC file and return its token and sequence counts."""
    filesystem, data_dir = fs.FileSystem.from_uri(data_uri)
    first_batch = next(batches)
    n_tokens = n_sequences = 0
    with filesystem.open_output_stream(
        f"{data_dir}/{file_name}"
    ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    return n_tokens, n_sequences


class TokenFile:
    """Reader for one token file, given an absolute path or URI. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = self._reader.get_batch(0).num_rows
        last_index = self._reader.num_record_batches - 1
        self._length = (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of one sequence's token ids and attention mask."""
        batch_index, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[_EncodedChunk]:
        """Yield document ids and their token ids in file order, one batch at a time."""
        remainder = np.empty(0, "<u4")
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            doc_ends = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            bounds = np.append(0, doc_ends + len(remainder))
            ids = np.concatenate(
                [remainder, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
            )
            yield batch["doc_ids"].flatten(), Ragged(ids[: bounds[-1]], bounds)
            remainder = ids[bounds[-1] :]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    data_uri = Location(spark, f"{path}/data").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["start"]
            with TokenFile(f"{data_uri}/{entry['file']}") as token_file:
                for doc_ids, ids in token_file.documents():
                    packed_ids = pa.array(
                        [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + ids.bounds[:-1],
                            "n_tokens": ids.sizes,
                            "ids": packed_ids,
                        }
                    )
                    start += len(ids.values)

    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
