"""Test the toxicity model's held-out accuracy, pairwise term interactions and scoring."""

import random
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from masterloom.llm.toxicity import (
    TrainingConfig,
    fit,
    hash_terms,
)


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


def make_bigram_toxic_texts(count, seed):
    """Generate texts and labels where a word pair predicts toxicity but no single word does."""
    rng = random.Random(seed)
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    filler = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(
            [("martians", "puppies")[a], ("swarm", "drown")[b], *rng.sample(filler, 4)]
        )
        for a, b in index_pairs
    ]
    return pa.array(texts), np.array([a == b for a, b in index_pairs])


def fit_on_texts(texts, labels, **options):
    hashes, bounds = hash_terms(texts)
    return fit(np.split(hashes, bounds[1:-1]), labels, TrainingConfig(**options))


def test_factors_learn_interactions_that_linear_model_cannot():
    train_set, (texts, labels) = make_bigram_toxic_texts(
        600, seed=1
    ), make_bigram_toxic_texts(400, seed=2)
    fm_scores, linear_scores = (
        fit_on_texts(*train_set, factors=n).score(texts) for n in (8, 0)
    )
    assert ((fm_scores >= 0.7) == labels).mean() > 0.98 and (
        (linear_scores >= 0.5) == labels
    ).mean() < 0.65


def test_learns_rare_toxic_term_in_large_vocabulary():
    # 160,000 synthetic words occur in 12 texts each; the synthetic toxic term occurs in only 10.
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=4)]
    rng, texts = random.Random(5), []
    for _ in range(12):
        rng.shuffle(words)
        texts += [
            " ".join(words[start : start + 400]) for start in range(0, len(words), 400)
        ]
    labels = np.arange(len(texts)) % 480 == 0
    texts[::480] = [f"{text} zorv" for text in texts[::480]]
    model = fit_on_texts(pa.array(texts), labels)
    benign_texts = [" ".join(rng.sample(words, 400)) for _ in range(300)]
    assert model.score(pa.array(benign_texts)).max() < 0.1
    assert model.score(pa.array([f"{text} zorv" for text in benign_texts])).min() >= 0.7


def test_generalizes_to_unseen_words_with_shared_long_stem():
    # Both classes of synthetic words share their first four letters, so those carry no signal.
    labels = np.arange(200) % 2 == 0
    texts = pa.array(
        [f"{'despicab' if toxic else 'despatch'}{n}" for n, toxic in enumerate(labels)]
    )
    toxic_score, benign_score = fit_on_texts(texts, labels).score(
        pa.array(["despicably", "despatched"])
    )
    assert toxic_score > 0.9 and benign_score < 0.1


def test_score_matches_factorization_machine_formula():
    model = fit_on_texts(*make_bigram_toxic_texts(100, seed=3), min_steps=30)
    text = pa.array(["Puppies swarm w1 w2"])
    indices, values, _ = model.features(*hash_terms(text))
    terms = model.parameters[indices] * values[:, None]
    logit = (
        model.bias
        + terms[:, 0].sum()
        + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)
