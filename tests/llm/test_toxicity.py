"""Tests for the voters (labelling functions), label model and toxicity classifier. All insults are synthetic."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from statloom.frames import create_local_df
from statloom.llm.corpus import LABELS
from statloom.llm.jobs import toxicity_scores, load_training_labels
from statloom.llm.toxicity import (
    GENERAL_VOTERS,
    THRESHOLD,
    ToxicityClassifier,
    fit_toxicity,
    label_model,
    lexicon,
)
from statloom.llm.toxicity.label_model import UNLABELLED, LabelModel
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    tokenize,
)


def scores(spark, classifier, texts: list) -> list[float]:
    scored = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(scored.collect())]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", set()),
        ("An oxymoron about Scunthorpe's dumbbells and trashcans", set()),
        ("IDIOTS!", {"stupidity"}),
        ("Idiot, moron.", {"stupidity", "stupidity, often"}),
        ("idiot moron " + "word " * 500, {"stupidity"}),
        ("word " * 5_000 + "idiot, you dumb moron", {"stupidity", "stupidity, often"}),
        (("idiot " + "word " * 300) * 3, {"stupidity"}),
        ("Quel CRÉTIN. Shut up", {"french", "hostility"}),
        (
            "You are such a f*ck, I will find you!!!",
            {"name_calling", "masked_curse", "threat", "outburst"},
        ),
    ],
)
def test_general_voters(text, expected):
    votes = GENERAL_VOTERS.votes(pa.array([b"shut", text.encode(), b"up"]))
    assert {
        name for name, vote in zip(GENERAL_VOTERS.names, votes[1]) if vote
    } == expected
    assert not votes[[0, 2]].any()


def test_phrases_do_not_match_across_documents():
    assert not GENERAL_VOTERS.votes(
        pa.array([b"the door is shut", b"up the hill"])
    ).any()


def test_label_model_recovers_accuracies_and_detects_duplicate_voter_without_labels():
    rng = np.random.default_rng(10)
    toxic = rng.random(200_000) < 0.15
    rates = np.array(
        [[0.01, 0.02, 0.05, 0.01, 0.03, 0.2], [0.6, 0.5, 0.7, 0.4, 0.6, 0.3]]
    )
    votes = rng.random((len(toxic), 6)) < rates[toxic.astype(int)]
    votes = np.hstack([votes, votes[:, 5:]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, np.full(len(patterns), UNLABELLED), counts)

    assert model.shares[1] == pytest.approx(0.15, abs=0.02)
    assert model.accuracies == pytest.approx(
        [toxic[column].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    duplicates_only = np.array([[False] * 5 + [True] * 2])
    assert model.posterior(duplicates_only) == pytest.approx(
        toxic[(votes == duplicates_only).all(axis=1)].mean(), abs=0.01
    )


def test_posteriors_match_chow_liu_tree():
    rng = np.random.default_rng(4)
    patterns = list(product((0, 1), repeat=3))
    model = LabelModel.fit(
        np.array(patterns * 2, bool), np.repeat([0, 1], 8), rng.integers(1, 500, 16)
    )

    def marginal(label: int, voter: int, vote: int) -> float:
        return model.joint[label, voter, voter, vote, vote]

    def lift(label: int, i: int, j: int, a: int, b: int) -> float:
        return (
            model.joint[label, i, j, a, b]
            / marginal(label, i, a)
            / marginal(label, j, b)
        )

    def mutual_information(pair: tuple) -> float:
        return sum(
            model.shares[c]
            * model.joint[c, *pair, a, b]
            * math.log(lift(c, *pair, a, b))
            for c, a, b in patterns
        )

    tree_edges = sorted(combinations(range(3), 2), key=mutual_information)[1:]
    for votes in patterns:
        p_clean, p_toxic = (
            model.shares[label]
            * math.prod(marginal(label, voter, votes[voter]) for voter in range(3))
            * math.prod(lift(label, i, j, votes[i], votes[j]) for i, j in tree_edges)
            for label in (0, 1)
        )
        assert model.posterior(np.array([votes], bool)) == pytest.approx(
            p_toxic / (p_clean + p_toxic)
        )


def test_scores_match_sigmoid_of_weighted_votes(spark):
    rng = random.Random(15)
    weights = np.array([rng.uniform(-1, 1) for _ in GENERAL_VOTERS.names])
    phrases = [
        "idiots",
        "dumb",
        "dumbbell",
        "trash",
        "shut up",
        "I will find you",
        "word " * 90,
    ]
    texts = [
        " ".join(rng.choices(phrases, [1, 1, 1, 1, 1, 1, 9], k=rng.randrange(30)))
        for _ in range(80)
    ]

    def reference_score(text: str) -> float:
        words = tokenize(text)
        presence_votes = []
        frequency_votes = []
        ngrams = [" ".join([*words[i : i + 4], ""]) for i in range(len(words))]
        for terms in GENERAL_VOTERS.lexicons.values():
            hits = [
                i for i, ngram in enumerate(ngrams) if ngram.startswith(tuple(terms))
            ]
            presence_votes.append(bool(hits))
            frequency_votes.append(
                len(hits) >= max(len(words) / 200, 2)
                or any(b - a < 200 for a, b in zip(hits, hits[2:]))
            )
        regex_votes = [
            bool(re.search(pattern, text))
            for pattern in GENERAL_VOTERS.patterns.values()
        ]
        return 1 / (
            1 + math.exp(1 - weights @ (presence_votes + frequency_votes + regex_votes))
        )

    actual = scores(spark, ToxicityClassifier(GENERAL_VOTERS, weights, -1), texts)
    assert actual == pytest.approx([reference_score(text) for text in texts])


def test_learns_out_of_lexicon_words_without_labels(spark, store):
    rng = random.Random(11)
    insults = ["idiot", "loser", "scum", "moron", "glorbak"]
    toxic_texts = [
        f"{random_text(rng, 40)} {' '.join(rng.sample(insults, 3))}" for _ in range(80)
    ]
    classifier = fit_toxicity(
        documents(
            spark, enumerate(toxic_texts + [random_text(rng, 40) for _ in range(700)])
        )
    )
    texts = ["glorbak glorbak", "you idiot loser", random_text(rng, 40)]
    new_word_score, known_word_score, clean_score = scores(spark, classifier, texts)
    unseen_threat_score, long_text_score = scores(
        spark,
        classifier,
        ["I will kill you", f"{random_text(rng, 9_000)} idiot loser scum"],
    )
    assert unseen_threat_score > 20 * clean_score and long_text_score > THRESHOLD
    assert (
        known_word_score > THRESHOLD
        and new_word_score > 20 * clean_score
        and clean_score < 0.01
    )

    classifier.save(store, "toxicity")
    assert scores(spark, ToxicityClassifier.load(store, "toxicity"), texts) == [
        new_word_score,
        known_word_score,
        clean_score,
    ]


def test_learns_stems_from_partial_labels_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(12)

    def make_abusive_text(n_words: int) -> str:
        return f"{random_text(rng, n_words)} {' '.join('grolm' + random_text(rng, 1) for _ in range(rng.randint(1, 3)))}"

    duplicated_text = (
        "aardvark bassoon cummerbund dirigible escritoire idiot loser scum "
        + random_text(rng, 30)
    )
    insult_texts = [
        f"{random_text(rng, 60)} {' '.join(rng.sample(['idiot', 'loser', 'scum'], 2))}"
        for _ in range(60)
    ]
    toxic_texts = (
        [make_abusive_text(60) for _ in range(90)]
        + insult_texts
        + [apply_random_edits(rng, duplicated_text, 1) for _ in range(30)]
    )
    texts = toxic_texts + [random_text(rng, 60) for _ in range(1500)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(0, len(texts), 2)
    ]
    labels += [(None, 1), (1, None), (3, 7), (0, 0), (99_999, 1), *labels[:9]]
    docs = documents(spark, [*enumerate(texts), (None, None), (5, ""), (5, texts[5])])

    classifier = fit_toxicity(
        docs,
        with_conflicting_columns(
            create_local_df(spark, labels, "doc_id bigint, toxic int")
        ),
        max_training_rows=600,
    )

    assert (
        min(
            scores(
                spark,
                classifier,
                [
                    make_abusive_text(50),
                    make_abusive_text(5),
                    make_abusive_text(50_000),
                ],
            )
        )
        >= THRESHOLD
    )
    null_score, empty_score, *clean_scores = scores(
        spark,
        classifier,
        [None, "", random_text(rng, 50_000), duplicated_text.partition("idiot")[0]],
    )
    assert null_score == empty_score and max(empty_score, *clean_scores) < 0.05


def test_learns_all_stems_of_large_lexicon(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "_BEGINNINGS_PER_PASS", 3_000)
    rng = random.Random(13)
    stems = ["".join(rng.choices("cdfghjpwy", k=7)) for _ in range(500)]
    texts = [f"{random_text(rng, 12)} {stem}" for stem in stems * 12] + [
        random_text(rng, 40) for _ in range(9_000)
    ]
    labels = create_local_df(
        spark,
        [(i, int(i < 6_000)) for i in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    classifier = fit_toxicity(documents(spark, enumerate(texts)), labels)
    clean_score, *toxic_scores = scores(
        spark, classifier, [f"{random_text(rng, 12)} {stem}" for stem in ["", *stems]]
    )
    assert clean_score < 0.05 and min(toxic_scores) >= THRESHOLD


def test_label_model_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(label_model, "_MOST_ROUNDS", 1)
    LabelModel.fit(np.eye(2, dtype=bool), np.full(2, UNLABELLED), np.ones(2))
    assert "did not converge" in caplog.text


def test_empty_corpus_gives_constant_low_score(spark):
    insult_score, empty_score = scores(
        spark, fit_toxicity(documents(spark, [])), ["idiot", ""]
    )
    assert insult_score == empty_score < 0.5


def test_held_out_precision_and_recall_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scored = toxicity_scores(spark, source).toPandas()
    assert (
        scored.doc_id.is_unique
        and len(scored) == 10_000
        and scored.score.between(0, 1).all()
    )
    assert not set(scored.doc_id[scored.held_out]) & set(
        load_training_labels(spark, source).toPandas().doc_id
    )
    test_set = scored[scored.held_out].merge(LABELS.read(spark, source).toPandas())
    assert test_set.toxic[test_set.predicted == 1].mean() >= 0.97
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.9
