from __future__ import annotations

import numpy as np
import pytest

from chartveil.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteConvNet,
    chunk_texts,
)
from chartveil.llm.quality import drop_low_quality, score_quality, train_quality_model
from chartveil.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    prose,
    make_texts,
)

LABELS_DDL = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate synthetic, deliberately corrupted text to use as a low-quality example."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def network(spark) -> ByteConvNet:
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 60)) for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (3, 1),
        (500, 0),
    ]
    documents = make_documents(spark, [*rows, rows[0], (None, "x")])
    return train_quality_model(
        documents, create_local_df(spark, labels, LABELS_DDL), max_examples=60, steps=60
    )


@pytest.mark.parametrize(
    "length", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 249, 3001]
)
def test_chunks_cover_every_convolution_window(length):
    data = np.random.default_rng(length).bytes(length)
    chunks = [
        chunk.astype(np.uint8).tobytes() for chunk in chunk_texts(make_texts([data]))[0]
    ]
    windows = (
        data[start : start + FILTER_BYTES] for start in range(length - FILTER_BYTES + 1)
    )
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    base_model = ByteConvNet(
        *(rng.normal(0, 0.2, weight.shape) for weight in ByteConvNet.untrained(rng))
    )
    texts = make_texts([rng.bytes(200) for _ in range(4)])
    labels = np.array([0.0, 1, 1, 0])
    gradients = base_model.gradient(chunk_texts(texts)[0], labels)

    def compute_loss(model: ByteConvNet) -> float:
        return -np.mean(np.log(np.abs(1 - labels - model.probabilities(texts))))

    for name, weight in base_model._asdict().items():
        step = 1e-7 * rng.normal(size=weight.shape)
        loss_delta = compute_loss(
            base_model._replace(**{name: weight + step})
        ) - compute_loss(base_model._replace(**{name: weight - step}))
        assert loss_delta / 2 == pytest.approx(
            np.sum(step * getattr(gradients, name)), rel=1e-3
        )


def test_unseen_documents_are_classified_on_full_text(spark, network):
    rows = [
        (1, prose(901, 50)),
        (2, junk(902, 50)),
        (3, f"{prose(3, 500)} {junk(3, 30_000)}"),
    ]
    documents = make_documents(
        spark, [*rows, (4, f"{junk(4, 500)} {prose(4, 30_000)}")]
    )
    filtered_df = drop_low_quality(documents, network)
    assert filtered_df.columns == documents.columns
    assert set(collect_multiset(filtered_df, "doc_id", "score")) == {
        (1, "score"),
        (4, "score"),
    }


def test_score_depends_only_on_text(spark, network):
    rows = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, None)
    ]
    actual = collect_multiset(score_quality(make_documents(spark, rows), network))
    scores = dict(actual.keys())
    assert actual.total() == len(rows) and len(actual) == len(EDGE_CASE_TEXTS) + 1
    assert scores[None] == scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_default_to_one_half_without_labels(spark):
    documents = make_documents(spark, [(1, "text"), (2, None)])
    untrained_model = train_quality_model(
        documents, create_local_df(spark, [], LABELS_DDL)
    )
    assert collect_multiset(score_quality(documents, untrained_model), "score") == {
        (0.5,): 2
    }
