"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.queries import BYTE_TOKENIZER
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import rows

COPY, NEAR_COPY, QUOTING, EXCERPT, FOREIGN, LONG = range(200, 206)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = {
        n: generate_text(n, 150) if n % 4 else generate_text(n, 150).upper()
        for n in range(80)
    }
    texts[COPY], texts[NEAR_COPY], texts[EXCERPT] = (
        texts[1],
        texts[2] + " kato",
        texts[5][:600],
    )
    texts[QUOTING] = f"{generate_text('own', 100)} glued{texts[3][:400]}on end"
    texts[LONG] = generate_text("long", 60_000)
    texts[FOREIGN] = generate_text("foreign", 150, ("яз", "ык", "не", "ве", "ст"))
    records = [
        *texts.items(),
        (6, texts[6]),
        (None, generate_text("no id", 150)),
        (300, None),
        (301, ""),
    ]
    docs = make_documents(spark, records).selectExpr(
        "*", "if(doc_id < 80, 'aa', NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    labels = make_documents(
        spark, [(n, min(n % 4, 1)) for n in range(80)], "doc_id long, quality int"
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir), texts


def test_applies_each_stage_and_resumes_on_rerun(spark, corpus, tmp_path, monkeypatch):
    corpus_dir, texts = corpus
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)

    clean_ids = [n for n in range(80) if n % 4]
    quality_ids, language_ids, deduped_ids, final_ids = (
        [n for (n,) in rows(df, "doc_id")] for df in stage_dfs
    )
    assert set(quality_ids) == {*language_ids, FOREIGN}
    assert set(language_ids) == {
        None,
        *clean_ids,
        COPY,
        NEAR_COPY,
        QUOTING,
        EXCERPT,
        LONG,
    }
    assert (deduped_ids, final_ids) == (
        [*clean_ids, QUOTING, EXCERPT, LONG],
        [*clean_ids, QUOTING, LONG],
    )
    assert rows(stage_dfs[-1].filter(f"doc_id = {LONG}"), "text") == [(texts[LONG],)]
    assert set(rows(stage_dfs[-1], "n_chars = length(text)", "score", "removed")) == {
        (True, "mine", "mine")
    }

    quoting_pieces = rows(pieces.filter(f"doc_id = {QUOTING}"), "start", "ids")
    ids = np.frombuffer(b"".join(part for _, part in quoting_pieces), "<i4")[:-1]
    (decoded,) = Tokenizer.load(BYTE_TOKENIZER).decode(pa.array([ids])).to_pylist()
    assert decoded.decode() == f"{generate_text('own', 100)}  end"

    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == pieces.count()
    )


def test_retries_failed_stage_in_new_directory(spark, corpus, tmp_path, monkeypatch):
    def run_with(expr):
        stages = [("only", lambda _, docs, __: docs.selectExpr(f"{expr} AS value"))]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus[0], str(tmp_path)).distinct()

    with pytest.raises(Exception, match="cut short"):
        run_with("if(doc_id = 7, raise_error('cut short'), 0)")
    assert rows(run_with("1")) == rows(run_with("2")) == [(1,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["only", "only-2"]


def test_rejects_checkpoints_from_different_or_modified_corpus(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", lambda _, docs, __: docs)])
    other_dir = str(tmp_path / "other")
    output_dir = str(tmp_path / "output")
    for table in ("documents", "labels"):
        spark.range(3).write.parquet(f"{other_dir}/{table}.parquet")
    assert corpus_pipeline.run(spark, other_dir, output_dir).count() == 3
    spark.range(1).write.parquet(f"{other_dir}/labels.parquet", "append")
    for corpus_dir in (corpus[0], other_dir):
        with pytest.raises(ValueError, match="another input"):
            corpus_pipeline.run(spark, corpus_dir, output_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_blank_text(spark, corpus, name, stage):
    corpus_dir, _ = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert stage(spark, docs.filter("false"), corpus_dir).collect() == []
    blank_ids = rows(stage(spark, docs.filter("doc_id >= 300"), corpus_dir), "doc_id")
    assert blank_ids == ([] if name in ("quality", "language") else [(300,), (301,)])
