"""The corpus pipeline from documents to packed sequences, on rows the test makes up."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repograph.llm.reports import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "How many old boats can pass below the narrow stone bridge in one day?"
KIND = "The {0} walks along river {0} and looks at tree {0} while bird {0} sings above house {0} in spring"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with a labelled half of friendly and of made-up hostile texts, and odd rows."""
    rows = [(i, KIND.format(f"w{i}") if i % 2 else f"zork{i} blarg you grumpf {i} blarg snarl{i} grumpf you blarg", "en", "s", 1) for i in range(200)]
    rows += [(300, KIND.format("w301") + " now", "en", None, None), (301, KIND.format("w301"), None, "s", 1), (302, f"So. {QUESTION} Well.", "en", "s", 1)]
    rows += [(303, "Please write to river.walker@example.org about the boats", "en", "s", 1), (304, None, None, None, None), (305, "", "en", "s", 0)]
    rows += [(None, KIND.format("w400"), "en", "s", 1), (306, KIND.format("w306") * 400, "en", "s", 1)]
    base = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, 1 - i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everyone = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    found = {name: stage(spark, docs, folder) for name, stage in stages.items() if name != "packing"}
    assert all(df.columns == docs.columns for df in found.values())
    assert not ids(found["toxicity"]) & set(range(0, 200, 2)) and ids(found["toxicity"]) >= set(range(1, 200, 2))
    assert everyone - ids(found["near-duplicates"]) == {301}
    assert everyone - ids(found["decontamination"]) == {302}
    masked = {r.doc_id: r.text for r in found["personal data"].collect()}
    assert masked[303] == "Please write to [email] about the boats" and masked[304] is None and set(masked) == everyone


def test_the_pipeline_returns_every_token_of_what_it_keeps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert kept >= set(range(1, 200, 2)) | {None, 300, 303, 306} and not kept & {301, 302, *range(0, 200, 2)}
    long = sorted((r for r in pieces if r.doc_id == 306), key=lambda r: r.piece)
    ids = Tokenizer.from_file(tokenizer_file()).encode(KIND.format("w306") * 400, add_special_tokens=False).ids
    assert [i for r in long for i in r.ids] == [*ids, 0]


def test_the_pipeline_on_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
