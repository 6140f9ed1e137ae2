"""The name tagger: its search against all sequences, and its finds against a capital-letter rule."""

import itertools
import re

import numpy as np
import pandas as pd

from precis.models import name_tagger as nt
from precis.plans import names
from precis.sources.tables import read_table


def test_search_finds_the_best_allowed_sequence():
    rng, tags = np.random.default_rng(1), nt.Tags(["ORG", "PERSON"])
    weights = rng.normal(size=(nt.FEATURES + tags.count, tags.count))
    for size in (1, 2, 5):
        features = rng.integers(0, nt.FEATURES, (size, 3))

        def total(path):
            steps = sum(weights[nt.FEATURES + a, b] + tags.allowed[a, b] for a, b in zip(path, path[1:]))
            return steps + sum(weights[f, t].sum() for f, t in zip(features, path))

        every = [p for p in itertools.product(range(tags.count), repeat=size) if p[0] in (0, 1, 3)]
        assert tuple(nt.best_tags(features, weights, tags)) == max(every, key=total)


def test_taggers_learn_together_as_they_do_alone():
    """The sentences are made up for the test."""
    tags = nt.Tags(["ORG", "PERSON"])
    texts = [(f"We met {a} Brask of {b} Guild . They left {a} there .".split(), [(2, 2, "PERSON"), (5, 2, "ORG")])
             for a in ("Marin", "Tolva", "Gedok") for b in ("Soreth", "Pelund")]
    told = {0: lambda names: names[:1], 1: lambda names: names[1:], 2: lambda names: names}

    def learned(taggers):
        examples = [e for tokens, names in texts for e in nt.examples_of(tokens, {i: told[k](names) for i, k in enumerate(taggers)}, tags)]
        return nt.one_pass(examples, np.zeros((len(taggers), nt.FEATURES + tags.count, tags.count)), tags)

    together, steps = learned([0, 1, 2])
    assert steps.tolist() == [12, 12, 12] and together.any(axis=(1, 2)).all()
    for k in told:
        assert np.array_equal(learned([k])[0][0], together[k])


def test_long_texts_in_one_file_are_shared_out(spark):
    texts = spark.range(8).selectExpr("id", f"repeat('word ', {names.CHARACTERS_PER_TASK // 10}) AS text").coalesce(1)
    assert names.tasks_for(texts) == 5


def test_tags_hold_names():
    tags = nt.Tags(["ORG", "PERSON"])
    found = tags.of_names(6, [(0, 2, "ORG"), (1, 1, "PERSON"), (2, 1, "PERSON"), (3, 1, "PERSON")])
    assert tags.names(found) == [(0, 2, "ORG"), (2, 1, "PERSON"), (3, 1, "PERSON")]


def f1(found, truth):
    return 2 * len(found & truth) / (len(found) + len(truth))


def test_unlisted_names_are_found_better_than_by_capitals(spark, root):
    found = names.entity_tagger(spark, root).toPandas()
    texts = read_table(spark, root, "prompts").toPandas().set_index("prompt_id")["prompt_text"]
    gazetteer = read_table(spark, root, "gazetteer").toPandas()
    phrases = sorted(set(gazetteer["phrase"].str.lower()))
    assert set(found["label"]) <= set(gazetteer["label"])
    truth, capitals = set(), set()
    for prompt, text in texts.items():
        tokens = [(m.start(), m.end()) for m in re.finditer(r"\w+|[^\w\s]", text)]
        first, last, low = {a for a, _ in tokens}, {b for _, b in tokens}, text.lower()
        for i, phrase in enumerate(phrases):
            for m in re.finditer(f"(?={re.escape(phrase)})", low):
                if m.start() in first and m.start() + len(phrase) in last:
                    truth.add((i % 4, prompt, m.start(), m.start() + len(phrase)))
        runs = itertools.groupby(tokens, key=lambda t: text[t[0]].isupper())
        for run in [list(r) for upper, r in runs if upper]:
            a, b = run[0][0], run[-1][1]
            capitals |= {(k, prompt, a, b) for k in range(4) if low[a:b] not in phrases or phrases.index(low[a:b]) % 4 == k}
    mine = set()
    for r in found.itertuples():
        assert texts[r.prompt_id][r.start:r.start + len(r.phrase)] == r.phrase
        assert r.phrase.lower() not in phrases or phrases.index(r.phrase.lower()) % 4 == r.fold
        mine.add((r.fold, r.prompt_id, r.start, r.start + len(r.phrase)))
    assert len(mine) == len(found)
    print("F1", f1(mine, truth), "capitals", f1(capitals, truth))
    assert f1(mine, truth) > 1.3 * f1(capitals, truth)


def test_saved_tagger_tells_persons_from_organisations(spark, tmp_path):
    """The names are made up for the test."""
    people = [f"{a}{b} {c}" for a in ("Mar", "Tol", "Ged") for b in ("in", "va", "ok") for c in ("Brask", "Welter", "Dunn")]
    groups = [f"{a}{b} Guild" for a in ("Sor", "Pel", "Kin") for b in ("eth", "und", "ami")]
    gazetteer = spark.createDataFrame([(p, "PERSON") for p in people] + [(g, "ORG") for g in groups], "phrase string, label string")
    texts = spark.createDataFrame([("t", f"We met {people[0]} and the {groups[0]} there. They left.")], "id string, text string")
    listed = names.name_list(gazetteer)
    weights = nt.train(names.training_texts(texts, listed, "id"), [names.FULL], ["ORG", "PERSON"])[names.FULL]
    names.save_tagger(spark, weights, ["ORG", "PERSON"], str(tmp_path / "tagger"))
    loaded, labels = names.load_tagger(spark, str(tmp_path / "tagger"))
    assert np.allclose(loaded, weights) and labels == ["ORG", "PERSON"]
    catalog = spark.createDataFrame(pd.DataFrame({"catalog_row": [1, 2, 3, 4], "author": ["Hilva Marsk", "Torund Guild", "", None]}))
    found = {r["catalog_row"]: r["author_class"] for r in names.author_classes(catalog, loaded, labels).collect()}
    assert found == {1: "person", 2: "organisation", 3: "organisation", 4: None}
