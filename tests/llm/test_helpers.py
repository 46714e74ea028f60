"""Tests for the tokenization, batching and connected components helpers that operators share."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from meterlake.llm import arrays, batches, components, corpus
from meterlake.llm.words import Fingerprints, Words
from meterlake.sources import workspace
from tests.llm.support import words_of
from tests.support import values

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x1c\x00é ", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    strings = words.strings()
    assert arrays.to_list_array(strings, words.offsets).to_pylist() == list(
        map(words_of, texts)
    )
    word_hash_pairs = set(zip(strings.to_pylist(), words.hashes()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_normalisation_lowercases_and_strips_punctuation():
    words = Words.normalised(pa.array(["«Été», IT’S 4.0—naïve。ok", None]))
    assert words.strings().to_pylist() == ["été", "it", "s", "4", "0", "naïve", "ok"]


def test_fingerprint_depends_on_words_and_order_but_not_position():
    fingerprints = Fingerprints(Words.between_spaces(pa.array(["a b a", " a\n b"])))
    original, reordered, repeated = fingerprints.of(np.array([0, 1, 3]), 2)
    assert original == repeated != reordered


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 7))
def test_groups_are_complete_regardless_of_batch_boundaries(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    actual = [
        group["key"].to_pylist()
        for group in batches.groups(table.to_batches(batch_size), "key")
    ]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_total_counts_retried_task_once(spark):
    def update_counts(counts, record_batches):
        for batch in record_batches:
            np.add.at(counts, batch["id"].to_numpy() % len(counts), 1)
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("a failure made up for the test")

    assert (
        batches.total(spark.range(60_000, numPartitions=3), update_counts, (20_000,))
        == 3
    ).all()


def test_most_frequent_never_exceeds_limit(spark):
    counts = spark.createDataFrame([(1,), (5,), (5,), (90,)], "n bigint")
    actual = [values(corpus.most_frequent(counts, "n", limit)) for limit in (0, 2, 3)]
    assert actual == [[], [(90,)], [(5,), (5,), (90,)]]


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(1).sample(range(10_000), 600)
    groups = [nodes[:200], sorted(nodes[200:400]), nodes[400:]]
    pairs = [pair for chain in groups[:2] for pair in zip(chain, chain[1:])]
    pairs += [(max(groups[2]), node) for node in sorted(groups[2])[:-1]]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node bigint, parent bigint"
    )
    with workspace.staging(spark) as stage:
        actual = values(components.connected_components(edges, stage))
    assert actual == sorted(
        (n, min(group)) for group in groups for n in group if n != min(group)
    )
