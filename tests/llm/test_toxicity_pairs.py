"""The toxicity model on numbered terms, made up for the tests, whose labels depend on pairs alone."""

from __future__ import annotations

import numpy as np

from starload.llm import toxicity


def test_a_label_that_depends_on_a_pair_alone_is_learned():
    draw = np.random.default_rng(1)

    def texts(count):
        documents, labels = [], []
        for _ in range(count):
            first, second = draw.integers(0, 2, 2)
            others = draw.integers(100, 400, 20)
            documents.append(np.unique(np.concatenate([others, [7] * first, [9] * second]).astype(np.int32)))
            labels.append(int(first == second))
        return documents, np.array(labels)

    model = toxicity.fit(*texts(5000))
    documents, labels = texts(1000)
    right = np.mean([(model.score(d) >= 0.5) == label for d, label in zip(documents, labels, strict=True)])
    assert {7, 9} <= set(model.terms.tolist()) and right >= 0.95
