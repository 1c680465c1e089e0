"""The cleaning pipeline on a small corpus in which each stage has something to do.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from markstar.llm import line_templates
from markstar.llm.token_ids import Encoder, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOUNS = ("river house garden winter letter market bridge forest doctor station island kitchen morning village engine "
         "painter harbour valley library teacher sailor candle mirror orchard tunnel castle meadow ferry lantern baker").split()
VERBS = "crosses follows reaches remembers paints repairs leaves visits describes measures".split()
FOOTER = "Subscribe to our newsletter for more stories"


def _prose(seed: int, sentences: int = 14) -> str:
    rng = random.Random(seed)
    return " ".join(f"The {rng.choice(NOUNS)} of the {rng.choice(NOUNS)} {rng.choice(VERBS)} a {rng.choice(NOUNS)} "
                    f"and that is with {rng.choice(NOUNS)} {rng.choice(NOUNS)} to be." for _ in range(sentences))


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    root, item = str(tmp_path_factory.mktemp("corpus")), _prose(900, 2)
    texts = {k: _prose(k) + (f"\n{FOOTER}" if k < 15 else "") for k in range(20)}
    texts |= {30: texts[18] + " Ending.", 31: _prose(31) + " " + item, 32: "too short", 33: None, 34: "spam " * 80}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return texts, corpus_pipeline.run(spark, root).collect()


def test_only_documents_with_a_fault_go(kept):
    assert {row.doc_id for row in kept[1]} == set(range(20))


def test_packed_ids_are_those_of_the_cleaned_texts(kept):
    texts, rows = kept
    encode = Encoder(vocabulary())
    for k in range(20):
        text = texts[k].removesuffix(f"\n{FOOTER}") if k else texts[k]
        ids = [i for row in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start) for i in row.ids]
        assert ids == [*np.frombuffer(encode.whole(text), "<u4").tolist(), 0]


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_keeps_columns_with_any_name(spark):
    names = ["_key", "_hash", "_drops", "_text", "_others", "_line"]
    rows = [(k, f"{' '.join(NOUNS[k:k + 2] * (k + 1))}\n{FOOTER}", "old", *[f"{name}{k}" for name in names]) for k in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_lines string, {', '.join(f'{x} string' for x in names)}")
    got = line_templates.drop_boilerplate(docs)
    assert got.columns == [*docs.columns, "n_dropped"]
    for row in got.collect():
        assert [row[name] for name in names] == [f"{name}{row.doc_id}" for name in names]
        assert (row.n_lines, row.n_dropped) == (2, int(row.doc_id > 0))
