"""Test the secret scanner on held-out findings. All credentials here are made up for the test."""

import hashlib
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from cartlake.llm.secrets import (
    DICTIONARY,
    features,
    find_candidates,
    scan_secrets,
    train_forest,
)
from tests.builders import tuples
from tests.llm.corpora import corpus, with_conflicting_columns

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)
FAKE_SECRET = "q7Zx0Vb2Lm9Kd4Rt8Yw1Hn5C"


def make_findings(spark, seed: int):
    """Build labelled findings where each negative differs from a secret in one way, so every feature group is needed."""
    rng, rows = Random(seed), []

    def make_random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(80):
        key = make_random_string(
            string.ascii_letters + string.digits, rng.randint(20, 40)
        )
        words = "".join(rng.choices(DICTIONARY, k=5))
        rows += [
            *[(key, "app/main.py", 'token = "', '"', True)] * 2,
            *[
                (
                    make_random_string(string.ascii_lowercase, len(words)),
                    None,
                    "password: ",
                    "",
                    True,
                )
            ]
            * 2,
            (words, None, "password: ", "", False),
            (key, "tests/main.py", 'token = "', '"', False),
            (key, "app/main.py", 'checksum = "', '"', False),
            (key * 9, "app/main.py", 'token = "', '"', False),
            (
                "-".join(make_random_string(string.digits, 4) for _ in range(6)),
                "app/main.py",
                'token = "',
                '"',
                False,
            ),
        ]
    rows += [(None, None, None, None, False), (FAKE_SECRET, "", "", "", None)]
    return with_conflicting_columns(spark.createDataFrame(rows, FINDINGS_SCHEMA))


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(make_findings(spark, seed=1))


def test_classifies_held_out_findings_accurately(spark, forest):
    scored_df = forest.score(make_findings(spark, seed=2))
    assert (
        scored_df.agg(
            F.avg(((F.col("score") >= 0.5) == F.col("is_secret")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_training_is_independent_of_partitioning(spark, forest):
    assert train_forest(make_findings(spark, seed=1).repartition(5)) == forest


def test_features_match_hand_computed_values(spark):
    finding_df = spark.createDataFrame(
        [("getUser_42x", "docs/a.md", "Key: ", " (sample)", None)], FINDINGS_SCHEMA
    )
    expected = 11, 2 / 11, 1 / 11, 2 / 11, 7 / 11, 0, 1, 1, 1, 1
    assert tuple(finding_df.select(features()).first()) == pytest.approx(expected)


def test_harmless_word_feature_matches_only_standalone_words(spark):
    suffixes = [" an example.", " to ann@mail.example.com", " with Betageuze"]
    features_df = spark.createDataFrame(
        [(FAKE_SECRET, None, None, suffix, None) for suffix in suffixes],
        FINDINGS_SCHEMA,
    ).select(features())
    assert [row.harmless_word for row in features_df.collect()] == [1, 0, 0]


def test_candidates_include_offset_and_line_context(spark):
    text = (
        f"né\nurl?pwd=hunter2222&x 😀 key: 'a!b@c#d$' short words\n{FAKE_SECRET}== end"
    )
    actual = sorted(
        tuples(
            find_candidates(corpus(spark, {1: text})),
            "start",
            "candidate",
            "before",
            "after",
        )
    )
    assert actual == [
        (text.index("hunter"), "hunter2222", "url?pwd=", "&x 😀 key: '"),
        (text.index("a!b"), "a!b@c#d$", "&x 😀 key: '", "' short words"),
        (text.index(FAKE_SECRET), f"{FAKE_SECRET}==", "", " end"),
    ]


def test_unquoted_settings_and_passwords_in_urls_are_candidates(spark):
    # These credentials are made up for the test.
    lines = [
        ("password: ", "hunter22", ""),
        ("password = ", "a!b&c;d,e#9", " # main"),
        ("password =", "hunter22", ""),
        ("password:", "hunter22", ""),
        ("password: \t   ", f"{FAKE_SECRET}!x7", ""),
        ("url: postgres://ann:", "p@ss:w0rd!", "@db.test/shop"),
        ("redis://:", "pw1", "@cache"),
        ("Cookie: session=", "hunter22", "; ok"),
        ("token: ", FAKE_SECRET, ", ok"),
    ]
    candidates_df = find_candidates(corpus(spark, dict(enumerate(map("".join, lines)))))
    assert sorted(
        tuples(candidates_df, "doc_id", "start", "before", "candidate", "after")
    ) == [(doc_id, len(parts[0]), *parts) for doc_id, parts in enumerate(lines)]


def test_scan_handles_edge_case_rows_without_udfs(spark, forest):
    leak = f'token = "{FAKE_SECRET}"\n'
    padding = "plain words " * 100_000
    doc_rows = [
        (1, leak * 2),
        (1, leak * 2),
        (2, None),
        (3, ""),
        (None, leak),
        (4, padding + leak),
        (5, "A" * 500_000),
    ]
    report = scan_secrets(
        corpus(spark, doc_rows).withColumn("source", F.lit(None)), forest
    )
    assert sorted(tuples(report, "doc_id", "start", "length", "is_secret")) == [
        (1, 9, 24, True),
        (1, len(leak) + 9, 24, True),
        (4, len(padding) + 9, 24, True),
        (5, 0, 500_000, False),
    ]
    assert (
        report.filter("doc_id = 1").first().sha256
        == hashlib.sha256(FAKE_SECRET.encode()).hexdigest()
    )
    assert "UDF" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_handles_empty_input_and_single_class_labels(spark, forest):
    docs = corpus(spark, {1: FAKE_SECRET})
    labelled_df = make_findings(spark, seed=3)
    assert scan_secrets(corpus(spark, {}), forest).collect() == []
    assert scan_secrets(docs, train_forest(labelled_df.limit(0))).first().is_secret
    assert (
        not scan_secrets(docs, train_forest(labelled_df.filter("NOT is_secret")))
        .first()
        .is_secret
    )
