"""Test token counts against the tokenizer libraries and check that caching avoids redundant work."""

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from lotwatch.llm import jobs, token_counts
from lotwatch.llm.corpus import tokenizer_file
from lotwatch.llm.token_counts import TokenizerModel, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sort_rows, prose
from tests.support import read_table_rows, collect_sorted_values

BY_WORD = jobs.COUNTING_TOKENIZER_FILE
BY_BYTE = "byte_bpe_50k.json"
BY_PIECE = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|ENDOFTEXT|> <s>",
    "ΟΔΟΣ ́x it 's\n\n12  3",
    " one ",
    prose(1, 80_000),
]


def make_reference_counter(name):
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def model(name):
    return TokenizerModel.from_file(tokenizer_file(name), by_word=name == BY_WORD)


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE, BY_PIECE])
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    reference_count = make_reference_counter(name)
    actual = collect_sorted_values(
        count_tokens(make_documents(spark, rows), model(name), str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert actual == sort_rows(
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in rows
    )


def test_encodes_only_distinct_cache_misses_per_tokenizer_version(spark, tmp_path):
    def get_cache_hits(name, *texts):
        counts_df = count_tokens(
            make_documents(spark, list(enumerate(texts))), model(name), str(tmp_path)
        )
        return [hit for _, hit in collect_sorted_values(counts_df, "doc_id", "cached")]

    def count_cache_entries():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    assert (get_cache_hits(BY_WORD, "a b", "a\n b", "c"), count_cache_entries()) == (
        [False] * 3,
        2,
    )
    assert (get_cache_hits(BY_WORD, "a b", "d", "d"), count_cache_entries()) == (
        [True, False, False],
        3,
    )
    assert (get_cache_hits(BY_WORD, "c", "d"), count_cache_entries()) == (
        [True, True],
        3,
    )
    assert (get_cache_hits(BY_PIECE, "c"), count_cache_entries()) == ([False], 4)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TokenizerModel.from_file(tokenizer_file(BY_BYTE), by_word=True)


def test_job_flags_documents_over_token_limit(spark, small_data):
    reference_count = make_reference_counter(BY_WORD)
    counts = sorted(
        (row["doc_id"], reference_count(row["text"]))
        for row in read_table_rows(small_data, "documents")
    )
    actual = collect_sorted_values(
        jobs.document_token_counts(spark, small_data),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert actual == [
        (doc_id, n_tokens, n_tokens > 2048) for doc_id, n_tokens in counts
    ]


def test_cached_texts_are_filtered_out_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def make_corpus(size):
        return spark.range(size).selectExpr(
            "id AS doc_id", "concat('text ', id) AS text"
        )

    count_tokens(make_corpus(2_000), model(BY_PIECE), str(tmp_path))
    miss_dfs = []
    original_likely_misses = token_counts._likely_misses
    monkeypatch.setattr(
        token_counts,
        "_likely_misses",
        lambda *args: miss_dfs.append(original_likely_misses(*args)) or miss_dfs[0],
    )
    assert (
        count_tokens(make_corpus(2_020), model(BY_PIECE), str(tmp_path))
        .filter("NOT cached")
        .count()
        == 20
    )
    assert collect_sorted_values(miss_dfs[0], "doc_id") == list(range(2_000, 2_020))
    miss_dfs[0].explain()
    assert "Exchange" not in capsys.readouterr().out
