"""Test that token shards round-trip exactly and that the separator scan matches a simple split."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm.grammar import Grammar
from moodmill.llm.queries import TOKENIZER_FILE, token_shard_digests
from moodmill.llm.token_counts import count_tokens
from moodmill.llm.token_shards import Shard, read_token_shards, write_token_shards
from moodmill.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

TRICKY = [
    "It's  a\tTEST's\n's e ́ é",
    'a<|endoftext|>b "" <|startoftext|>',
    "ΟΣ  x\x1cy\x85z  ",
]
TRICKY += [
    "The the THE, Été!? J\u030c. I\u0307! dogs' (A). A<|endoftext|> <|ENDOFTEXT|>. a×B,"
]


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, resolve_tokenizer_path(TOKENIZER_FILE))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(0, 300)),
        max_size=8,
    ),
    st.sampled_from([4, 61_440, 100_000]),
    st.data(),
)
def test_grammar_decodes_arbitrary_ranges(repeats, n_terminals, data):
    ids = np.array(
        [
            n_terminals - 1 - value
            for pattern, count in repeats
            for value in pattern * count
        ],
        dtype=np.int64,
    )
    grammar = Grammar.compress(ids, n_terminals)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeats_with_nested_rules():
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(0).integers(1_000, size=500), 200), 1_000
    )
    assert len(grammar.symbols) < grammar.n_ids / 10 and grammar.lengths.max() > 8


@pytest.mark.parametrize(
    "name, drops_white_space", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, name, drops_white_space):
    encoder = Encoder.load(spark, resolve_tokenizer_path(name))
    texts = [*TRICKY, *EDGE_CASE_TEXTS[:-1]] * 3
    packed_ids = (
        corpus(spark, texts)
        .select(encoder.token_ids("text").alias("ids"))
        .toArrow()["ids"]
        .to_pylist()
    )
    assert encoder.drops_white_space == encoder.folds_spelling == drops_white_space
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed_ids
    ] == reference_token_ids(texts, name)


def test_query_matches_reference_on_sample_corpus(spark, sample_folder):
    documents = sorted(table(sample_folder, "documents"), key=lambda row: row["doc_id"])
    encoded = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids([row["text"] for row in documents])
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": zlib.crc32(token_ids),
        }
        for row, token_ids, start in zip(
            documents, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert (
        collect_rows(token_shard_digests(spark, sample_folder).orderBy("doc_id"))
        == expected
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, encoder, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        *(generate_text(seed, 100) for seed in range(40)),
    ]
    keys = [3, None, -(2**63), 2**63 - 1, 5, 4, 7, 7, 30, *range(100, 57, -1)]
    documents_df = with_conflicting_columns(corpus(spark, texts, keys))
    output_dir = str(tmp_path / "some tokens")
    shard_index = collect_rows(
        write_token_shards(
            documents_df, output_dir, encoder, 1, text_bytes_per_shard=3_000
        ).orderBy("start")
    )

    sorted_documents = sorted(
        zip(keys, reference_token_ids(texts)),
        key=lambda pair: (pair[0] is not None, pair[0]),
    )
    rows = collect_rows(read_token_shards(spark, output_dir).orderBy("start"))
    assert [
        (row["key"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ] == [(key, [*ids, 1]) for key, ids in sorted_documents]
    assert [row["start"] for row in rows[1:]] == list(
        accumulate(row["n_tokens"] for row in rows[:-1])
    )
    assert (
        collect_rows(read_token_shards(spark, output_dir, (4, 70)).orderBy("start"))
        == rows[3:21]
    )
    assert len(shard_index) > 5 and sum(
        entry["n_bytes"] for entry in shard_index
    ) < sum(entry["n_tokens"] for entry in shard_index)
    assert Shard.open(f"{output_dir}/shards/{shard_index[0]['file']}").document(
        0
    ).tolist() == [1]
    with pytest.raises(ValueError, match="not as long"):
        Shard.from_bytes(
            (tmp_path / "some tokens" / "shards" / shard_index[0]["file"]).read_bytes()[
                :-1
            ]
        )
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, output_dir, encoder, 1)


def test_empty_table_writes_no_shards(spark, encoder, tmp_path):
    assert (
        write_token_shards(
            corpus(spark, []), str(tmp_path / "tokens"), encoder, 1
        ).count()
        == 0
    )
    assert read_token_shards(spark, str(tmp_path / "tokens")).count() == 0


@pytest.mark.parametrize(
    "id_type, tokens_per_block", [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, id_type, tokens_per_block
):
    lengths_by_file = {
        "a.bin": [3, 0, 0, 6, 7, 300, 1, 1],
        "b c.bin": [0, 20, 5],
        "empty.bin": [],
        "open.bin": [30],
    }
    unterminated_files = {"b c.bin", "open.bin"}
    expected = []
    for file_name, lengths in lengths_by_file.items():
        # The byte pattern of separator id 1 also appears, misaligned, across two consecutive ids of 256.
        ids = [token_id for length in lengths for token_id in [256] * length + [1]]
        np.array(ids[:-1] if file_name in unterminated_files else ids, id_type).tofile(
            tmp_path / file_name
        )
        for doc_index, length in enumerate(lengths):
            is_terminated = (
                file_name not in unterminated_files or doc_index < len(lengths) - 1
            )
            expected.append(
                (
                    file_name,
                    doc_index,
                    sum(lengths[:doc_index]) + doc_index,
                    length,
                    is_terminated,
                )
            )
    rows = count_tokens(spark, str(tmp_path), 1, id_type, tokens_per_block).collect()
    assert sorted((os.path.basename(row[0]), *row[1:]) for row in rows) == expected


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_files(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 1).count() == 0
    (tmp_path / "cut.bin").write_bytes(bytes(3))
    with pytest.raises(ValueError, match="whole ids"):
        count_tokens(spark, str(tmp_path), 1)


def test_lowercase_words_bypass_full_tokenizer_pipeline(spark, monkeypatch):
    # The words are randomly generated test data.
    rng = np.random.default_rng(0)
    letters = list("abcdelmrstvzßàçéíñöøÿ")
    words = [
        "".join(rng.choice(letters, length)) for length in rng.integers(1, 15, 2_000)
    ]
    texts = [" ".join(words), "Été it's 42 plain"]
    tokenizer_inputs = []
    original_tokenize = Encoder._tokenize
    monkeypatch.setattr(
        Encoder,
        "_tokenize",
        lambda self, batch: tokenizer_inputs.extend(batch.to_pylist())
        or original_tokenize(self, batch),
    )
    ids, offsets = Encoder.load(spark, resolve_tokenizer_path(TOKENIZER_FILE)).encode(
        pa.array(texts)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)
    assert set(tokenizer_inputs) - {""} == {"Été", "it's", "42"}
