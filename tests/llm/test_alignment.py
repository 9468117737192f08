"""Test token alignment against a brute-force reference that runs both tokenizer libraries on full texts."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from lotwatch.llm import alignment, jobs
from lotwatch.llm.corpus import tokenizer_file
from lotwatch.llm.token_bytes import ByteTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sort_rows, prose
from tests.support import collect_rows, read_table_rows, collect_sorted_values

TEXT_FRAGMENTS = [
    *"ab1.'é😀語\r\n\t\x85\xa0  　\x1cà",
    " ",
    " ",
    " ",
    "  ",
    "'s",
    "the",
    ";\r",
]
SHORT_TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    *(
        " ",
        "a ",
        " a",
        "a  ",
        "a▁b c",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "it 's\n\n  done �",
    ),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=25))
        for seed in range(300)
    ),
]


@cache
def tokenizer_pair():
    return [
        ByteTokenizer.from_file(tokenizer_file(name))
        for name in jobs.ALIGNED_TOKENIZER_FILES
    ]


@cache
def libraries():
    a_file, b_file = (
        str(tokenizer_file(name)) for name in jobs.ALIGNED_TOKENIZER_FILES
    )
    a_tokenizer = tokenizers.Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(model_file=b_file)


def reference_tokens(text):
    """Return each tokenizer's tokens as (id, start, end). Byte-level tokens have one character per byte."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (b_tokenizer.is_byte(token_id), b_tokenizer.id_to_piece(token_id))
        for token_id in b_ids
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]
        for ids, tokens in ((a_encoding.ids, a_encoding.tokens), (b_ids, piece_bytes))
    ]


def reference_groups(text):
    tokenizations = reference_tokens(text)
    shared_boundaries = {end for *_, end in tokenizations[0]} & {
        end for *_, end in tokenizations[1]
    }
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(tokenizations):
        group_index = 0
        for token_id, _, end in tokens:
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def reference_alignment(rows):
    doc_groups = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in doc_groups:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        support = [(pair_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *[len(groups)] * 2,
            sum(count == max_count for count, max_count in support),
            sum(count for count, _ in support),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_job_matches_brute_force_on_sample_and_edge_case_rows(
    spark, small_data, tmp_path
):
    texts = (
        [row["text"] for row in read_table_rows(small_data, "documents")]
        + SHORT_TEXTS
        + EDGE_CASE_TEXTS
        + [prose(1, 30_000)]
    )
    rows = [*enumerate(texts), (None, "no id"), (-1, "said twice"), (-1, "said twice")]
    table = pa.Table.from_pylist(
        [dict(doc_id=doc_id, text=text, pairs=1, n_a=2) for doc_id, text in rows]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    result = jobs.tokenizer_alignment(spark, str(tmp_path))
    assert collect_sorted_values(result, *result.columns) == sort_rows(
        reference_alignment(rows)
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_links_match_all_overlapping_token_pairs(spark, by_word):
    a_tokenizer, b_tokenizer = (
        tokenizer._replace(by_word=by_word) for tokenizer in tokenizer_pair()
    )
    rows = collect_rows(
        alignment.align(
            make_documents(spark, list(enumerate(SHORT_TEXTS))),
            a_tokenizer,
            b_tokenizer,
        )
    )
    assert len(rows) == len(SHORT_TEXTS)
    for row in rows:
        text = SHORT_TEXTS[row["doc_id"]]
        a_tokens, b_tokens = reference_tokens(text)
        for side, (column, tokens) in enumerate(
            [("a_tokens", a_tokens), ("b_tokens", b_tokens)]
        ):
            group_indices = [
                index
                for index, group in enumerate(reference_groups(text))
                for _ in group[side]
            ]
            assert [tuple(token.values()) for token in row[column]] == [
                (*token, index) for token, index in zip(tokens, group_indices)
            ]
        pairs = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1]))
            for i, x in enumerate(a_tokens)
            for j, y in enumerate(b_tokens)
        ]
        assert [tuple(link.values()) for link in row["links"]] == [
            pair for pair in pairs if pair[2] > 0
        ]


def test_partitions_without_tokens_return_zero_counts(spark):
    documents = make_documents(spark, [(1, None), (2, ""), (3, "▁")], partitions=8)
    aligned = alignment.align(
        documents, *tokenizer_pair(), columns=list(alignment.COLUMNS)
    )
    result = alignment.with_support(aligned)
    assert collect_sorted_values(result, *result.columns) == [
        (n, 0, 0, 0, 0, [], [], [], "", 0, 0) for n in (1, 2, 3)
    ]


def test_broadcast_and_join_compute_same_support(spark):
    documents = make_documents(
        spark,
        [*enumerate(SHORT_TEXTS), (None, "a b"), (None, "c"), (3, SHORT_TEXTS[3])],
    )
    aligned = alignment.align(documents, *tokenizer_pair(), columns=["pairs"])
    broadcast_df = alignment.with_support(aligned)
    joined_df = alignment.with_support(aligned, max_broadcast_pairs=0)
    assert collect_sorted_values(
        broadcast_df, *broadcast_df.columns
    ) == collect_sorted_values(joined_df, *joined_df.columns)


def test_rejects_tokenizer_that_does_not_preserve_bytes():
    with pytest.raises(ValueError, match="bytes"):
        ByteTokenizer.from_file(tokenizer_file(jobs.COUNTING_TOKENIZER_FILE))
