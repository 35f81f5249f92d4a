"""Tables whose own columns carry names that the operators use for their own work.

All texts are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickmart.llm import bpe, language, near_copies, personal, repeats, secrets, templates, toxicity

NAMES = [
    "row", "row_key", "copy_key", "copy_root", "root", "found", "guess", "fresh", "codes", "dropped", "windows", "cut", "a", "n",
]
TEXTS = [None, "", "one line of a made up text\nand another one of it", "one line of a made up text\nand another one of it", "x" * 900, "the end"]
TOKENS = [bytes([i]) for i in range(256)] + [b"th", b"the"]


@pytest.fixture(scope="module")
def table(documents):
    return documents(TEXTS).select("*", *(F.concat(F.lit(f"{n} of "), "doc_id").alias(n) for n in NAMES)).checkpoint()


def _kept(found, rows, ids):
    """Every document of ``ids`` is there once, with its own columns as they were."""
    assert sorted(r.doc_id for r in rows) == list(ids)
    assert all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in NAMES)
    assert len(set(found.columns)) == len(found.columns)


@pytest.fixture(scope="module")
def operators():
    tagger = personal.train(passes=5)
    guesser = language.fit(["the made up one", "das ist eins"] * 8, ["en", "de"] * 8, steps=2)
    return {
        "bpe": lambda d: bpe.with_tokens(d, TOKENS),
        "near_copies": near_copies.with_classes,
        "repeats": repeats.without_repeats,
        "language": lambda d: language.with_language(d, guesser),
        "templates": templates.drop_recurring_lines,
        "personal": lambda d: personal.with_spans(d, tagger),
        "redaction": lambda d: personal.redact(d, tagger),
        "secrets": secrets.with_secrets,
    }


@pytest.mark.parametrize("name", ["bpe", "near_copies", "repeats", "language", "templates", "personal", "redaction", "secrets"])
def test_own_columns_stay(table, operators, name):
    found = operators[name](table)
    _kept(found, found.collect(), range(len(TEXTS)))
    # a second pass replaces what the first added
    again = operators[name](found)
    assert again.columns == found.columns
    assert operators[name](table.limit(0)).isEmpty()


def test_filtering_stages_return_the_columns_of_their_input(spark, table, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    labels = spark.createDataFrame([(i, i % 2) for i in range(2, 6)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    docs = table.withColumn("toxicity", F.lit("own")).withColumn("class_id", F.lit("own"))
    scored = stages["toxicity"](spark, docs, str(tmp_path))
    assert scored.columns == docs.columns
    assert all(r.toxicity == "own" for r in scored.collect())
    single = stages["near_dedup"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    rows = single.collect()
    _kept(single, rows, [0, 1, 2, 4, 5])
    assert {r.class_id for r in rows} == {"own"}
