"""Tasks process texts in batches, but a text's result must not depend on the rest of its batch."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import (
    arrays,
    context_mixing,
    language_id,
    license_templates,
    licenses,
    text_cnn,
)
from meterlake.llm.latent_space import Passages, TfIdf, Vocabulary
from meterlake.llm.shingles import SortedSets
from tests.llm.support import generate_text

FRAGMENTS = [
    "All rights",
    "reserved",
    "under the MIT",
    " ",
    ". ",
    "\n",
    "é",
    "«",
    generate_text(1, 20),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map(" ".join), min_size=1, max_size=5
)
RNG = np.random.default_rng(0)


def licence_matches():
    catalogue = licenses.Catalogue(license_templates.standard_templates(), 0.8)
    return lambda texts: [
        [match[1:] for match in matches] for matches in catalogue.scan(texts)[-1]
    ]


def language_scores():
    log_likelihoods = RNG.normal(-11, 0.1, (2, 1 << language_id._BUCKET_BITS))
    model = language_id.Model(("a", "b"), np.log([0.5, 0.5]), log_likelihoods)
    return lambda texts: language_id._predict(model, texts)[1]


def toxicity_scores():
    model = text_cnn.train(
        text_cnn.EncodedTexts.of(pa.array(FRAGMENTS * 3)), np.arange(27) % 3 // 2
    )
    return lambda texts: model.predict(text_cnn.EncodedTexts.of(texts))


def code_lengths():
    tables = tuple(RNG.integers(0, 9, (5, 4096, 2)).astype(np.float32))
    model = context_mixing.Model(tables, context_mixing.initial_parameters())
    return lambda texts: model.code_lengths(context_mixing.tokenize(texts))[0]


def shingle_sets():
    levels = RNG.integers(0, 100, 1 << 20)

    def compute(texts):
        sets = SortedSets.of_texts(texts, 3, levels)
        return [
            shingles % 1000 for shingles in np.split(sets.values, sets.offsets[1:-1])
        ]

    return compute


def passage_vectors():
    weights = np.append(0, RNG.random((1 << 20) - 1)).astype(np.float32)
    vocabulary = Vocabulary.of(Passages.of_texts(pa.array(FRAGMENTS[1:])), weights)
    basis = RNG.random((len(vocabulary.terms), 3))

    def compute(texts):
        passages = Passages.of_texts(texts)
        offsets = passages.owners.searchsorted(np.arange(len(texts) + 1))
        return arrays.row_sums(TfIdf(passages, vocabulary).times(basis), offsets)

    return compute


@pytest.fixture(
    scope="module",
    params=[
        licence_matches,
        language_scores,
        toxicity_scores,
        code_lengths,
        shingle_sets,
        passage_vectors,
    ],
)
def compute(request):
    return request.param()


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_batched_result_matches_single_text_result(compute, texts):
    for text, batched_result in zip(texts, compute(pa.array(texts)), strict=True):
        (single_result,) = compute(pa.array([text]))
        np.testing.assert_allclose(batched_result, single_result, rtol=1e-4)
