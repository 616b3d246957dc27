"""Test the corpus pipeline with one synthetic case per stage. The toxic word is made up for the test."""

from random import Random
from textwrap import wrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlake.workspace import materialize
from tests.builders import tuples
from tests.llm.corpora import corpus, make_random_text

TOXIC = range(0, 200, 5)
FOOTER = "Subscribe to our newsletter today"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(6)
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: make_random_text(rng, 40) + (" you zorgling" if doc_id in TOXIC else "")
        for doc_id in range(200)
    }
    article = make_random_text(rng, 400)
    benchmark_text = make_random_text(rng, 12)
    texts |= {
        201: f"{make_random_text(rng, 30)}\n{FOOTER}!",
        202: f"{make_random_text(rng, 30)}\n{FOOTER.upper()} (2)",
        203: article,
        204: "\n".join(wrap(article, 200)),
        205: f"{make_random_text(rng, 30)} {benchmark_text}",
        206: None,
        207: "",
        208: make_random_text(rng, 60_000),
    }
    docs = corpus(spark, [*texts.items(), (1, texts[1]), (None, "nameless")])
    source = F.when(F.col("doc_id") > 150, "books").when(F.col("doc_id") > 9, "web")
    docs = docs.withColumns(
        {"source": source, "n_chars": F.length("text").cast("long")}
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(120)] + [
        (1, None),
        (None, 1),
        (5, 1),
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, doc_deduped, decontaminated, _ = (
        dict(tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    assert raw.keys() - non_toxic.keys() == {*TOXIC, None} and stage_dfs[
        1
    ].count() == len(non_toxic)
    assert (
        line_deduped.keys() == non_toxic.keys()
        and line_deduped[201] == raw[201]
        and line_deduped[202] == raw[202].split("\n")[0]
    )
    assert stage_dfs[2].filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()
    assert line_deduped.keys() - doc_deduped.keys() == {204, 207}
    assert doc_deduped.keys() - decontaminated.keys() == {205}
    copies = dict(tuples(stage_dfs[-1].groupBy("doc_id").count()))
    assert (
        copies.keys() <= decontaminated.keys()
        and copies[1] == copies[11] == 3
        and copies[208] == 1
    )


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
