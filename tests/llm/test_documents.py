"""Corpus operators on small made-up texts, compared with brute-force versions.

The texts, keys and tokens are made up for the tests.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from precis.llm import (benchmark_overlap, line_dedup, near_duplicates, piece_lattice, quality_model, quality_rules,
                        secret_scan, shard_table, token_counts)
from precis.llm.words import shingle_sets, word_hashes

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n ", "one", "One two\tthree", "one two three", "é ü 😀 <|endoftext|> x", "a" * 3000, "\n".join("ab" for _ in range(200))]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def lowered(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_word_hashes_tell_words_apart():
    texts = ["a b", None, "A\x0bB c", "ab", "", "a b a"]
    hashes, first = word_hashes(pa.array(texts))
    assert np.diff(first).tolist() == [len(lowered(t)) for t in texts]
    words = [w for t in texts for w in lowered(t)]
    assert len(set(hashes.tolist())) == len(set(words))
    assert shingle_sets(pa.array([], pa.string()))[1].tolist() == [0]


def test_near_duplicates_match_brute_force(spark, documents):
    base = prose(1, 80)
    texts = [*ODD, " ".join(base), " ".join(base)]
    for i in range(60):  # a chain of copies, each with one word changed more
        base[(i * 7) % 80] = f"new{i}"
        texts.append(" ".join(base))
    sets = [frozenset(itertools.batched(w, 5)) if len(w := lowered(t)) < 5 else frozenset(zip(*(w[k:] for k in range(5))))
            for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert [(got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) for i in range(len(texts))] \
        == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates.without_near_duplicates(documents(texts)).columns == documents(texts).columns
    assert near_duplicates.near_duplicates(documents(texts).limit(0)).count() == 0


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark, documents):
    texts = []
    for k in range(40):
        words = prose(3000 + k, 104)
        texts += [" ".join(words), " ".join([*words[:50], "changed", *words[51:70], "too", *words[71:]])]  # 90 of 110 shingles
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each(spark, documents(texts), "").collect()} == set(range(0, 80, 2))


def test_chance_of_a_miss_does_not_depend_on_the_percentage():
    assert [(near_duplicates.posted_coordinates(p), near_duplicates.least_matches(p)) for p in (85, 80)] == [(6, 88), (8, 79)]


def test_long_lists_are_compared_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    base = prose(2, 200)
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(20)]
    assert {r["component_id"] for r in near_duplicates.near_duplicates(documents(texts)).collect()} == {0}


def test_repeated_passages_stay_once(documents):
    passage = [" ".join(prose(k, 12)) for k in range(100, 120)]
    long_line = " ".join(prose(10, 60))
    texts = ["\n".join([*passage]), "\n".join(["own first", *passage, "own last"]), f"start\n{long_line}\nend", f"{long_line}\nother",
             "short\nshared", None, ""]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[3] == "other" and got[5] is None and got[6] == ""
    assert len(got[1]) < len(texts[1]) / 2 and "own first" in got[1]
    assert line_dedup.without_repeated_lines(documents(texts)).columns == documents(texts).columns


@pytest.mark.parametrize("sizes", [(30, 30), (20, 20, 20), (15, 0, 15, 15, 15)])
def test_passages_of_few_lines_go_whatever_stands_around_them(documents, sizes):
    passages = [[" ".join(prose(1000 * k + j, n)) for j, n in enumerate(sizes)] for k in range(1, 9)]
    texts = ["\n".join([f"before {k} {i}", *passage, f"after {k} {i}"]) for i in range(2) for k, passage in enumerate(passages)]
    got = {r["doc_id"]: (r["text"], r["n"]) for r in line_dedup.without_repeated_lines(documents(texts), "n").collect()}
    assert got == {i: (t, 0) if i < 8 else (f"before {i - 8} 1\nafter {i - 8} 1", len(sizes)) for i, t in enumerate(texts)}


def test_words_between_tabs_count_and_a_first_place_stays_whole(documents):
    line, verse = "\t".join(prose(60, 60)), " ".join(prose(61, 20))
    texts = [line, f"own\n{line}", "\n".join(["own", verse, "and", verse, "and", verse, "and", verse, "and", verse, "and", verse])]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert got[0] == line and got[1] == "own" and got[2].startswith("own\n" + verse)


def test_chunks_cover_all_lines_and_end_alike_after_an_insertion():
    lines = [" ".join(prose(k, 6)) for k in range(100)]
    chunks = line_dedup.chunk_lines(lines)
    assert [i for a, n in chunks for i in range(a, a + n)] == list(range(100))
    moved = line_dedup.chunk_lines(["inserted", *lines])
    ends, moved_ends = ({a + n - shift for a, n in c} for c, shift in ((chunks, 0), (moved, 1)))
    assert all(end < 20 for end in ends ^ moved_ends)


def test_tiles_are_greedy_and_find_reordered_passages(spark, documents):
    item = prose(20, 30)
    a, b, c = item[:10], item[10:20], item[20:]
    assert benchmark_overlap.tiles([1, 2, 3, 4, 5, 6], [4, 5, 6, 9, 1, 2, 3], 3) == [(0, 4, 3), (3, 0, 3)]
    texts = [" ".join(["x", *c, "y", *a, "z", *b]), " ".join([*a, "x", *prose(21, 30)]), " ".join(item).upper(), *ODD]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "one two three")], "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_overlap.contamination(documents(texts), bench).collect()}
    assert [i for i, r in got.items() if not r["kept"]] and {i: r["item_ids"] for i, r in got.items() if not r["kept"]} \
        == {0: [7], 2: [7], 7: [10], 8: [10]}
    assert benchmark_overlap.leaks(documents(texts), bench.limit(0)).count() == 0
    assert benchmark_overlap.contamination(documents(texts).limit(0), bench).count() == 0


def test_joined_seeds_find_what_tiling_every_pair_finds(spark, documents):
    rng = np.random.default_rng(8)
    items = [prose(100 + k, int(n)) for k, n in enumerate(rng.integers(2, 40, 12))]
    items += [items[3][:9] * 3, items[4] + items[5]]
    texts = []
    for k in range(80):
        parts = []
        for item in rng.choice(len(items), 3):
            a = int(rng.integers(0, 6))
            parts.append(items[item][a:] + items[item][:a] if k % 2 else items[item][a:])
        texts.append(" ".join(w for part in parts for w in [f"own{k}", *part]))
    texts += texts[:2]
    number = {w: i for i, w in enumerate(sorted({w for text in [*texts, *map(" ".join, items)] for w in text.split()}))}
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            found = benchmark_overlap.tiles([number[w] for w in item], [number[w] for w in text.split()], min(5, len(item)))
            covered = sum(n for _, _, n in found) / len(item)
            if covered >= 0.8:
                expected.add((d, i, round(covered, 6)))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] * 2, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], round(r["covered"], 6)) for r in benchmark_overlap.leaks(documents(texts), bench).collect()]
    assert len(expected) > 50 and sorted(found) == sorted(expected)


def der(tag: int, body: bytes) -> bytes:
    size = len(body)
    return bytes([tag, size]) + body if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + body


def test_secrets_are_confirmed_by_structure():
    key = der(0x30, der(2, b"\0") + der(2, b"\x01" * 200) + b"".join(der(2, bytes([i])) for i in range(1, 8)))
    part = lambda o: base64.urlsafe_b64encode(json.dumps(o).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2ln"
    good, bad = base64.b64encode(key).decode(), base64.b64encode(key[:-1]).decode()
    spans = lambda t: secret_scan.written(secret_scan.plain_spans(t) + secret_scan.confirmed_spans(t))
    assert spans(f"x {good} y") == f"key:2:{2 + len(good)}" and spans(f"x {bad} y") == ""
    assert spans(key.hex().upper()).startswith(f"key:0:{2 * len(key)}")
    assert spans(token) == f"jwt:0:{len(token)}" and spans(token.replace(".", ".x", 1)) == ""
    assert spans("😀 API_KEY = 'abcdefghijkl' AKIA12345678901234 0123456789abcdef") == "assign:2:25,access:27:45,hex:46:62"
    assert spans("token=short token=api_key:longenoughvalue") == ""


def test_keys_are_found_in_json_and_in_encoded_files():
    # The key is made up for the test: its numbers are 0 to 7 and a row of ones.
    key = der(0x30, der(2, b"\0") + der(2, b"\x01" * 200) + b"".join(der(2, bytes([i])) for i in range(1, 8)))
    pem = lambda data: f"-----BEGIN PRIVATE KEY-----\n{base64.encodebytes(data).decode()}-----END PRIVATE KEY-----\n"
    spans = lambda t: secret_scan.written(secret_scan.confirmed_spans(t))
    escaped = json.dumps(pem(key))
    assert spans(f"k: {escaped}") == f"key:4:{4 + len(escaped) - 4}" and spans(json.dumps(pem(key[:-1]))) == ""
    assert spans(json.dumps(escaped)).startswith("key:")
    for before in ("", "x", "xy"):
        whole = base64.b64encode(f"-----BEGIN CERTIFICATE-----\n{before}\n-----END CERTIFICATE-----\n{pem(key)}".encode()).decode()
        assert spans(f"key: {whole} and more words") == f"key:5:{5 + len(whole)}"
        lines = "\n  ".join(whole[i:i + 76] for i in range(0, len(whole), 76))
        assert spans(f"key: {lines}\nother: words") == f"key:5:{5 + len(lines)}"
    assert spans(base64.b64encode(pem(key[:-1]).encode()).decode()) == ""


def test_token_counts_equal_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, "It's 42.5, isn't it?\x1cΑΣ İx ½", " ".join(prose(30, 300))]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(documents(texts), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_rule_counts_match_brute_force(documents):
    texts = [*ODD, "a b c a b c d", "x y\n\nx y\nx  y\n#* |", " ".join(prose(40, 60)), " ".join(["spam"] * 80)]
    got = {r["doc_id"]: r for r in quality_rules.rule_verdicts(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert [got[i][c] for c in quality_rules.COUNTS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                                             len(lines) - len(set(lines)), len(covered)]
    assert got[len(texts) - 1]["base_failed"] and not got[len(texts) - 1]["kept"]


def test_a_host_of_junk_loses_its_good_documents(spark):
    good = " ".join(prose(50, 60))
    rows = [(i, "bad" if i < 50 else f"h{i % 5}", "junk" if i < 45 else good) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sorted(r["doc_id"] for r in quality_rules.passing_documents(docs).collect()) == list(range(50, 300))
    assert quality_rules.rule_verdicts(docs.limit(0)).count() == 0


def test_model_separates_held_out_junk(spark):
    texts = [(" ".join(prose(i, 60)), 1) if i % 3 else (" | ".join(["###"] * 40 + prose(i, 5)), 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)], "doc_id long, quality int")
    rows = quality_model.quality_scores(docs, labels).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 401 and len(held) > 50 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == texts[r["doc_id"]][1] for r in held) > 0.95 * len(held)
    assert {r["score"] for r in quality_model.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_levels_never_fall():
    x, level = quality_model.isotonic(np.array([1.0, 2, 2, 3, 4]), np.array([0.0, 1, 1, 0, 1]))
    assert (np.diff(x) > 0).all() and np.allclose(level, [0, 2 / 3, 1])


def test_shards_are_even_and_few_slots_move():
    names = [f"n{i}" for i in range(20)]
    size = shard_table.prime_from(2000)
    owners = shard_table.slot_owners(names, size)
    counts = Counter(owners)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    fewer = shard_table.slot_owners(names[:-1], size)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 19)
    assert moved < 0.25 * size


def test_every_row_gets_one_shard(documents, tmp_path):
    placed = shard_table.with_shards(documents(["a"] * 500), shards=["x", "y", "z"])
    assert placed.columns[-2:] == ["slot", "shard_"] and placed.count() == 500
    assert {r["shard_"] for r in placed.collect()} == {"x", "y", "z"}
    shard_table.write_shards(placed, str(tmp_path / "out"), "shard_")
    assert len(list((tmp_path / "out").glob("shard_=*"))) == 3


def all_segmentations(text: str, pieces: dict) -> list[float]:
    if not text:
        return [0.0]
    return [pieces[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in pieces for rest in all_segmentations(text[k:], pieces)]


def test_best_segmentations_match_all_of_them():
    draw = random.Random(5)
    names = {"".join(draw.choices("ab", k=draw.randint(1, 4))) for _ in range(25)} | {"a", "b", "▁", "▁a", "▁ab"}
    pieces = {p: (i, -draw.random() * len(p)) for i, p in enumerate(sorted(names))}
    vocabulary = piece_lattice.Vocabulary(pieces, list(range(100, 356)))
    for text in ("abab", "ab ba abba", "a  b", "b"):
        _, scores, plans = piece_lattice.encode(text, vocabulary, 6)
        want = sorted(all_segmentations("▁" + text.replace(" ", "▁"), pieces), reverse=True)[:6]
        assert np.allclose(scores, want)
        ids = [piece_lattice.chosen_ids(text, plan, vocabulary) for plan in plans]
        assert all(piece_lattice.decode(i, vocabulary) == text for i in ids) and len(set(map(tuple, ids))) == len(ids)


def test_alternatives_decode_to_the_text_and_have_their_scores(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = piece_lattice.read_vocabulary(path)
    scores = {i: s for i, s in vocabulary.pieces.values()}
    texts = ["The committee met again, then left.", "one", "two  blanks\nand a line", " ".join(prose(70, 200))]
    for row, text in zip(sorted(piece_lattice.encoded(documents(texts), path).collect()), texts):
        ids = [row["ids"], *(piece_lattice.changed_ids(row["ids"], changes) for changes in row["alternatives"])]
        assert len(ids) == len(row["best_scores"]) == len(set(map(tuple, ids))) == 3
        assert [piece_lattice.decode(i, vocabulary) for i in ids] == [text] * 3
        if all(i in scores for i in ids[0]):
            assert np.allclose([sum(scores[i] for i in best) for best in ids], row["best_scores"])


def test_encoding_decodes_to_the_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_lattice.encoded(documents(ODD), path).collect()
    assert len(rows) == len(ODD) and all(r["round_trip"] for r in rows)
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows)
