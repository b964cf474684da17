"""Language and toxicity models against direct computations."""

import math

import numpy as np

from quarry.llm import languages, toxicity


def probability(word, chances):
    """Sum over every way to cut a word into pieces."""
    ways = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        ways[end] = math.fsum(ways[b] * chances.get(word[b:end], 0) for b in range(end))
    return ways[-1]


def segmentations(word):
    yield [word]
    for i in range(1, len(word)):
        for rest in segmentations(word[i:]):
            yield [word[:i], *rest]


def test_word_probabilities_equal_the_sum_over_all_segmentations():
    pieces = languages.read_pieces()
    assert max(map(len, pieces)) > 8
    model = languages.fit([("en", "the cat naturally and the dog"), ("de", "der hund natürlich und die katze")], pieces)
    numbers = np.searchsorted(model.pieces.hashes, [languages.Stretches([p]).hashes(len(p))[0, 0] for p in pieces])
    assert len(set(numbers)) == len(pieces)
    words = [b" the", b" naturally", " natürl".encode(), b" xyzzy", b"t"]
    found = model.log_probability([*words, b" international" * 40, b" " + b"z" * 9000])
    for k in range(2):
        chances = dict(zip(pieces, model.probability[numbers, k]))
        for word, row in zip(words, found):
            total = math.fsum(math.prod(chances.get(piece, 0) for piece in cut) for cut in segmentations(word))
            assert math.isclose(row[k], math.log(total), rel_tol=1e-9)
        assert math.isclose(found[5][k], math.log(probability(b" international" * 4, chances)) * 10, rel_tol=0.1)
    assert np.isfinite(found).all()


def test_folded_scores_equal_the_filters_strongest_responses():
    rows = [(text, toxic, "en") for text, toxic in [("calm kind words", 0), ("vile words here", 1)] for _ in range(20)]
    texts = [b"vile words", b"", b"calm and kind and unknown", b"here"]
    unfolded = {}

    class Kept(toxicity.ToxicityModel):
        def fold(self):
            features = toxicity.Features(texts, self.vocabulary)
            response, _ = self.respond(features)
            unfolded["raw"] = np.maximum.reduceat(response, features.start) @ self.weights + self.bias
            super().fold()

    original, toxicity.ToxicityModel = toxicity.ToxicityModel, Kept
    try:
        model = toxicity.fit(rows)
    finally:
        toxicity.ToxicityModel = original
    assert np.allclose(model.logits(texts)[0], unfolded["raw"], atol=1e-4)
