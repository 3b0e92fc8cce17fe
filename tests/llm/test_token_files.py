import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_files,
    write_token_files,
)
from logweir.llm.vocabulary import Vocabulary
from tests.llm import models
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, "byte_bpe_50k.json")


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_edge_case_documents_round_trip_in_order_across_sequences_batches_and_files(
    spark, tmp_path, vocabulary
):
    records = [
        (-n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, *map(prose, range(40))])
    ] + [(7, "twice")] * 2
    path = str(tmp_path / "a b")
    config = PackingConfig(
        2, sequence_length=16, sequences_per_batch=64, tokens_per_file=1000
    )
    manifest = write_token_files(
        with_conflicting_columns(make_df(spark, records, DOCS_SCHEMA), "ids", "start"),
        path,
        vocabulary,
        config,
    )
    assert manifest.count() > 3
    # Simulate an orphan file left by a lost executor.
    shutil.copy(
        f"{path}/data/{manifest.first().file}",
        f"{path}/data/tokens-000000-0000-lost.arrow",
    )
    assert_rows_equal(
        read_token_files(spark, path).withColumn("ids", F.crc32("ids")),
        models.token_receipts(records),
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), path, vocabulary, config)


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_sequences_are_fixed_length_and_reads_are_zero_copy(
    spark, tmp_path, vocabulary, end_id, id_type
):
    config = PackingConfig(end_id, pad_id=9, sequence_length=4, sequences_per_batch=2)
    docs = make_df(spark, [(None, "a b c d e f g h i")], DOCS_SCHEMA)
    (entry,) = write_token_files(docs, str(tmp_path), vocabulary, config).collect()
    ids = [*models.tokenizer().encode("a b c d e f g h i").ids, end_id]
    path = f"{tmp_path}/data/{entry.file}"
    assert pa.ipc.open_file(path).schema.types[:2] == [
        pa.list_(id_type, 4),
        pa.list_(pa.bool_(), 4),
    ]
    with TokenFile(path) as file:
        allocated_bytes = pa.total_allocated_bytes()
        (middle_ids, _), (last_ids, mask) = file[1], file[-1]
        assert (
            pa.total_allocated_bytes() == allocated_bytes and not last_ids.flags.owndata
        )
        assert (len(file), entry.n_sequences, entry.n_tokens) == (3, 3, 10)
        assert [*middle_ids, *last_ids] == [*ids[4:], 9, 9]
        assert mask.to_pylist() == [True, True, False, False]
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)).drop("ids"), [(None, 0, 10)]
    )
