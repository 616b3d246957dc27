"""Test token counts against reference tokenizers, and incremental totals against a full recount."""

import os
from random import Random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from cartlake.llm.token_counts import (
    GROUP_COLUMNS,
    TokenRollup,
    Vocabulary,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    build_token_counter,
)
from tests.builders import tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    normalize_documents,
    corpus,
    make_overlapping_texts,
)


def path(filename: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(spark, path("byte_bpe_50k.tiktoken"))


def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, vocabulary):
    rng = Random(9)
    whitespace_rows = [
        (2000 + i, "".join(rng.choices("  \n\t\xa0a1.'s", k=30))) for i in range(200)
    ]
    doc_rows = [
        *make_overlapping_texts(9),
        *whitespace_rows,
        (3000, "before <|endoftext|> after"),
    ]
    reference = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    assert sorted(
        tuples(
            count_tokens(corpus(spark, doc_rows), vocabulary),
            "doc_id",
            "n_tokens",
            "n_bytes",
        )
    ) == [
        (doc_id, len(reference.encode(text)), len(text.encode()))
        for doc_id, text in normalize_documents(doc_rows).items()
    ]


def test_handles_all_tokenizer_formats_and_long_whitespace_runs(spark, vocabulary):
    def get_token_count(filename: str, text: str) -> int:
        return build_token_counter(
            filename, Vocabulary.read(spark, path(filename)).content
        )(text)

    text = "Grüße, world! " * 500
    assert get_token_count("byte_bpe_50k.json", text) == get_token_count(
        vocabulary.name, text
    )
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=path("piece_bpe_32k.model")
    )
    assert get_token_count("piece_bpe_32k.model", text) == len(
        sp_processor.encode(text)
    )
    assert get_token_count("word_bpe_49k.json", "hello " * 500) == 500
    assert get_token_count(vocabulary.name, " " * 2_000_000 + "x") == 2_000_000
    with pytest.raises(ValueError):
        Vocabulary.read(spark, path("README.md"))


def test_totals_match_recount_after_inserts_deletes_updates_and_replays(
    spark, vocabulary, tmp_path
):
    new_vocabulary = Vocabulary.read(spark, path("piece_bpe_32k.model"))

    def make_counts_df(*rows, tokenizer=vocabulary):
        return count_tokens(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1), tokenizer
        )

    unchanged_row = (1, "one two", "en", "web")
    null_row = (2, None, None, None)
    deleted_row = (3, "drei", "de", "wiki")
    old_row = (4, "four", "fr", "web")
    updated_row = (4, "four and more", "en", "web")
    change_feed = {
        "load": insert_deltas(
            make_counts_df(unchanged_row, null_row, deleted_row, old_row)
        ),
        7: delete_deltas(make_counts_df(deleted_row)),
        "edit-1": update_deltas(make_counts_df(old_row), make_counts_df(updated_row)),
        "nothing": insert_deltas(make_counts_df()),
        "upgrade": insert_deltas(
            make_counts_df(unchanged_row, tokenizer=new_vocabulary)
        ),
    }
    for batch_id, deltas in change_feed.items():
        assert TokenRollup(spark, tmp_path).commit(deltas, batch_id)
    rollup = TokenRollup(spark, tmp_path)
    assert not any(
        rollup.commit(deltas, batch_id) for batch_id, deltas in change_feed.items()
    )
    assert rollup.batches() == list(map(str, change_feed))
    assert set(tuples(rollup.totals())) == {
        ("web", "en", vocabulary.version, 2, 5, 20),
        (None, None, vocabulary.version, 1, 0, 0),
        ("web", "en", new_vocabulary.version, 1, 2, 7),
    }


def test_failed_commit_leaves_state_unchanged_and_can_be_retried(spark, tmp_path):
    counts_df = (
        spark.range(4)
        .selectExpr("'a'", "'b'", "'c'", "id", "1")
        .toDF(*GROUP_COLUMNS, "n_tokens", "n_bytes")
    )
    failing_df = counts_df.withColumn(
        "n_bytes", F.when(F.col("n_tokens") == 3, F.raise_error("lost")).otherwise(1)
    )
    rollup = TokenRollup(spark, tmp_path)
    with pytest.raises(Exception, match="lost"):
        rollup.commit(insert_deltas(failing_df), 0)
    assert rollup.batches() == [] and rollup.totals().collect() == []
    assert rollup.commit(insert_deltas(counts_df), 0) and tuples(rollup.totals()) == [
        ("a", "b", "c", 4, 6, 4)
    ]
    with pytest.raises(ValueError):
        rollup.commit(insert_deltas(counts_df), "../elsewhere")
