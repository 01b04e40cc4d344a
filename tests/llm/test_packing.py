import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.packing import tokenize_and_chunk, pack_documents, write_buckets
from orderlake.llm.token_cache import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def encode_reference_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_have_power_of_two_lengths_and_cover_each_document(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        "a " * 2047,
        "a " * 2048,
        "z" * 9000,
        generate_text(1, 30_000),
    ]
    path = get_tokenizer_path(name)
    rows = pack_documents(
        create_documents_df(spark, enumerate(texts), length=-1, ids="x"), path
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    ids_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert (row.start, row.offset) == (len(ids_by_doc[row.doc_id]), 0)
        assert row.length == len(row.ids) // 4 and row.length in {
            2**n for n in range(12)
        }
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids_by_doc == {
        n: encode_reference_ids(tokenizer, text) for n, text in enumerate(texts)
    }
    assert all(row.doc_tokens == len(ids_by_doc[row.doc_id]) for row in rows)
    assert (
        max(Counter((r.doc_id, r.length) for r in rows if r.length < 2048).values())
        == 1
    )

    rows.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )


def test_packs_duplicate_rows_and_null_ids_regardless_of_partitioning(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, generate_text(2, 50))]
    )
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    sequences_df = pack_documents(docs_df.coalesce(1), path)
    rows = sequences_df.collect()
    assert Counter(row.length for row in rows if row.doc_id == 1) == {2: 2, 1: 2}
    assert [row.length for row in rows if row.doc_id is None] == [2]
    assert Counter(rows) == Counter(
        pack_documents(docs_df.repartition(3), path).collect()
    )

    write_buckets(sequences_df, str(tmp_path / "out"))
    partition_dirs = {
        directory.name for directory in (tmp_path / "out").glob("length=*")
    }
    assert partition_dirs == {f"length={row.length}" for row in rows}


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert pack_documents(create_documents_df(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(create_documents_df(spark, []), path, max_length=1000)


def test_query_checksums_match_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array(encode_reference_ids(tokenizer, row.text), "<u4")
        for row in docs
    }
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids_by_doc.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
