import os
import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termwise.llm import bpe, queries
from termwise.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@settings(database=None, deadline=None)
@given(word=st.text("aeinrstü", min_size=1, max_size=60))
def test_merge_matches_reference_tokenizer(vocabulary, library, word):
    assert vocabulary.merge(word.encode()) == library.encode(word).ids


def test_word_splitter_matches_reference_tokenizer_across_unicode(library):
    split_words = bpe.build_word_splitter()
    for block_start in [
        *range(0, 0xD800, 256),
        *range(0xE000, 0x40000, 256),
        0xE0000,
        0xE0100,
        0x10FF00,
    ]:
        text = "".join(
            f"a{chr(code_point)}1{chr(code_point)}!"
            for code_point in range(block_start, block_start + 256)
        )
        assert split_words(text) == [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_report_matches_reference_tokenizer(spark, small_sample, library):
    def build_expected_row(doc):
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids, skip_special_tokens=False).encode(),
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )

    report_df = queries.token_round_trip(spark, small_sample)
    assert get_executed_plan(report_df).count("encode_texts(") == 1
    assert to_sorted_tuples(report_df) == to_sorted_tuples(
        map(build_expected_row, read_sample_table(small_sample))
    )


def test_round_trip_handles_edge_cases_and_conflicting_columns(
    spark, vocabulary, library
):
    texts = [
        "a<|endoftext|><|endoftext|> b <|endoftext",
        "I'll  don't\n\n\n  X'S 12,345.6 \x1c\x1f\x85　 end  ",
        "a" * 20_001,
        "\u088f's \U000323b0'll 1\U00011de0'd",
        "".join(
            f"{chr(code_point)}a {chr(code_point)}1" for code_point in range(0x800)
        ),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), *enumerate(texts, 20)])
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == len(edge_case_rows()) + len(texts)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded_text, row.score) == (row.text or "", "mine")
    single_pass_rows = bpe.round_trip(docs_df, vocabulary).drop("packed_ids").collect()
    assert [row.asDict() for row in single_pass_rows] == [row.asDict() for row in rows]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary):
    letter_id = vocabulary.byte_ids[ord("a")]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    tokens_df = create_local_df(
        spark,
        [(None,), ([letter_id, None, -1, 10**6, letter_id],), ([lead_byte_id],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded_text for row in bpe.decode(tokens_df, vocabulary).collect()
    ] == ["", "aa", "�"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
