"""Piece encoding with a byte-pair model, beside what its own library gives.  The long texts are made up for the test."""

from __future__ import annotations

import os
import time

import pytest
from sentencepiece import SentencePieceProcessor

from precis.llm import piece_lattice


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("text", ["-" * 10_000, "=-" * 3_000, "a" * 3_000])
def test_runs_of_one_character_are_solved_at_once(path, text):
    vocabulary, start = piece_lattice.read_vocabulary(path), time.perf_counter()
    ids, scores, _ = piece_lattice.encode_with_changes(text, vocabulary, 3)
    assert time.perf_counter() - start < 5 and len(scores) == 3 and len(ids) < 4 * len(text)


def test_as_many_tokens_as_the_library(spark, root, path):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").where("text is not null")
    library = SentencePieceProcessor(model_file=path)
    want = sum(map(len, library.encode([r["text"] for r in rows.collect()], num_threads=1)))
    got = piece_lattice.encoded(rows, path).agg({"n_tokens": "sum"}).first()[0]
    assert abs(got - want) < 0.02 * want


def test_most_words_have_the_library_ids(spark, root, path):
    vocabulary, library = piece_lattice.read_vocabulary(path), SentencePieceProcessor(model_file=path)
    text = " ".join(r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").limit(60).collect())
    words = [w for w in text.split() if w.isalpha()]
    same = [piece_lattice.segmentations("\u2581" + w, vocabulary, 1)[0][1] == ids for w, ids in zip(words, library.encode(words))]
    assert sum(same) > 0.75 * len(same)


@pytest.mark.parametrize("word", ["\u2581segmentation", "aaaaaaa", "x", "\u2581\u2581", "caf\u00e9\u2603\U0001d518n", "\n", "\u2581if(a==b){c[0]=-1;}"])
def test_the_best_and_its_lead_are_those_of_the_whole_search(path, word):
    vocabulary = piece_lattice.read_vocabulary(path)
    (best, ids), *others = piece_lattice.segmentations(word, vocabulary, 2)
    lead = best - others[0][0] if others else float("inf")
    assert piece_lattice.best_and_loss(word, vocabulary) == (ids, best, lead)


def test_texts_are_encoded_without_a_search_for_each_word(path, monkeypatch):
    vocabulary, searched, search = piece_lattice.read_vocabulary(path), [], piece_lattice.segmentations
    monkeypatch.setattr(piece_lattice, "segmentations", lambda unit, *more: searched.append(unit) or search(unit, *more))
    piece_lattice.encode_with_changes("every word of this text is new to the vocabulary", vocabulary, 3)
    assert len(searched) == 2  # those that lose least, for the alternatives
