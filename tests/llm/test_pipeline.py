"""What each stage of the corpus pipeline keeps and changes."""

import os

import pytest

import corpus_pipeline
from activity_warehouse.llm.cluster import read_table

PLAIN = "a walk along the river before breakfast led past two mills and an old garden where nobody had been for years "


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder():
    """Tables with enough labelled documents to learn from."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    toxic = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels").where("toxic = 1"), "doc_id").orderBy("doc_id").first().text
    item = read_table(spark, folder, "benchmark").where("length(text) > 100").orderBy("item_id").first().text
    key = "password = Zx81kQ07vbnm22"  # made up for this test
    texts = [PLAIN * 3, PLAIN * 3, toxic, f"{PLAIN} {item} {PLAIN}", f"On Monday {key} was changed", "", None, "short note"]
    rows = [(i, t, "en", "made up", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string")


@pytest.mark.parametrize("name, dropped", [("toxicity", {2}), ("near duplicates", {1}), ("benchmark leaks", {3})])
def test_filters_drop_what_they_name(spark, folder, documents, stages, name, dropped):
    kept = stages[name](spark, documents, folder)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(range(8)) - dropped
    assert stages[name](spark, documents.limit(0), folder).count() == 0


def test_secrets_are_masked_and_other_columns_stay(spark, folder, documents, stages):
    rows = {r.doc_id: r for r in stages["secrets"](spark, documents, folder).collect()}
    assert len(rows) == 8 and all(r.secrets == "kept" for r in rows.values())
    assert "Zx81kQ07vbnm22" not in rows[4].text and rows[4].n_chars == len(rows[4].text)
    assert rows[0].text == PLAIN * 3 and rows[6].text is None


def test_pieces_of_every_document(spark, folder, documents, stages):
    rows = {r.doc_id: r for r in stages["piece ids"](spark, documents, folder).collect()}
    assert len(rows) == 8 and all(len(r.ids) == r.n_tokens for r in rows.values()) and rows[6].n_tokens == 1
