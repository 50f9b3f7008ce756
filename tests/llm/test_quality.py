"""Test sharded perplexity against the reference Kneser-Ney model, and per-language cutoffs."""

import random
from collections import Counter
from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pytest

from masterloom.llm import parcels, tasks
from masterloom.llm.ngram_model import perplexities
from masterloom.llm.quality import apply_quantiles
from masterloom.llm.tables import read
from masterloom.workspace import checkpoint, stage
from tests.llm.brute_force import VOCABULARY_SIZE, KneserNey, quality_verdicts
from tests.support import collect_sorted, table


def random_texts(count, seed):
    rng = random.Random(seed)
    words = ["The", "the", ",", "é", *(f"w{n}" for n in range(200))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize("context", [("<s>", "<s>"), ("the", ","), ("w90", "w91")])
def test_reference_probabilities_sum_to_one(context):
    model = KneserNey(random_texts(150, seed=1), 3)
    known_mass = sum(
        model.probability((*context, word)) for word in [*model.known, "</s>"]
    )
    assert known_mass + VOCABULARY_SIZE * model.probability(
        (*context, "unseen")
    ) == pytest.approx(1)


def test_packing_round_trips_full_int64_range():
    keys = np.array([2**63 - 1, -(2**63), 0, 7])
    batch = parcels.pack(np.array([1, 1, 0, 1]), 5, keys, -keys[::-1])
    unpacked = [
        columns.tolist()
        for _, route in parcels.group_by_route([batch])
        for _, columns in route
    ]
    assert unpacked == [
        [[0], [-(2**63)]],
        [[2**63 - 1, -(2**63), 7], [-7, 0, 1 - 2**63]],
    ]
    zeros = np.zeros(3, np.int64)
    assert parcels.unpack(
        parcels.pack(zeros, 0, zeros)["payload"][0].as_py()
    ).tolist() == [[0] * 3]


@pytest.mark.parametrize("distinct", [30, 5000])
def test_count_aggregation_has_bounded_sort_cost(monkeypatch, distinct):
    sort_sizes, sum_by_keys = [], parcels.sum_by_keys

    def sum_by_keys_spy(keys, *columns):
        sort_sizes.append(len(keys[0]))
        return sum_by_keys(keys, *columns)

    monkeypatch.setattr(parcels, "sum_by_keys", sum_by_keys_spy)
    monkeypatch.setattr(parcels, "SUM_PILE", 100)
    numbers = np.random.default_rng(2).permutation(5000) % distinct
    entries = np.stack([numbers % 7, numbers // 7, np.ones_like(numbers)])
    *keys, counts = parcels.total(np.split(entries, 100, axis=1), n_keys=2)
    assert list(zip(zip(*keys), counts)) == sorted(Counter(zip(*entries[:2])).items())
    assert sum(sort_sizes) <= 3 * len(numbers)
    assert max(sort_sizes) <= 2 * max(distinct, parcels.SUM_PILE)


def test_shuffle_bytes_per_entry_are_stable_from_40_to_80_000_routes():
    rng = np.random.default_rng(1)
    total_entries = 350_000
    cum_weights = np.cumsum(1 / np.arange(1, 30_000))

    def make_batch(exchange, routes, n_entries, first_doc_id=0):
        """Pack trigrams of Zipf-distributed words, routed by first word as in the n-gram model."""
        points = np.sort(rng.uniform(routes.start, routes.stop, n_entries))
        quantiles = points / exchange.routes, *rng.random((2, n_entries))
        words = [
            np.searchsorted(cum_weights, quantile * cum_weights[-1])
            for quantile in quantiles
        ]
        keys = first_doc_id + rng.integers(600, size=n_entries)
        return exchange.pack(points.astype(np.int64), 0, *words, keys)

    def bytes_per_entry(batch):
        assert len(batch) <= parcels.FAN_OUT
        return batch["payload"].nbytes / total_entries

    small_exchange = parcels.Exchange(40)
    large_exchange = parcels.Exchange(80_000)
    size, _ = large_exchange.group_sizes
    # A relay receives its route group's payload from enough input splits to fill one buffer.
    group = range(150 * size, 151 * size)
    (relayed,) = large_exchange.relay(
        1,
        [
            make_batch(large_exchange, group, total_entries // size, 600 * n)
            for n in range(size)
        ],
    )
    assert relayed["route"].to_pylist() == list(group)
    baseline = bytes_per_entry(make_batch(small_exchange, range(40), total_entries))
    assert (
        max(
            map(
                bytes_per_entry,
                (make_batch(large_exchange, range(80_000), total_entries), relayed),
            )
        )
        < 1.4 * baseline
    )


@pytest.mark.parametrize("store", [stage, checkpoint])
def test_shuffle_files_are_deleted_after_materialization(spark, store):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files():
        return {
            file
            for directory in local_dirs
            for file in Path(directory).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    with tasks.frugally(spark):
        stored_df = store(shuffled_df).rows
    deadline = monotonic() + 5
    while list_shuffle_files() - initial_files and monotonic() < deadline:
        sleep(0.05)
    assert list_shuffle_files() <= initial_files and stored_df.count() == 1000
    assert spark.conf.get(tasks.CLEANUP_SETTING) == "false"


def test_quantile_cutoff_is_computed_per_language(spark):
    rows = [("labelled", 8.0, True)] * 4 + [
        ("labelled", 2048.0, False),
        ("labelled", None, True),
    ]
    rows += [("labelled", 100.0, None), ("labelled", 200.0, None)]
    rows += [(None, perplexity, None) for perplexity in (1e4, 2e4, 2e4, 3e4)]
    scored_df = table(
        spark, {"lang": "string", "perplexity": "double", "good": "boolean"}, rows
    )
    rejected_df = apply_quantiles(scored_df, default_quantile=0.5).filter("NOT kept")
    assert collect_sorted(rejected_df, "lang", "perplexity", "keep_quantile") == [
        (None, 3e4, 0.5),
        ("labelled", None, None),
        ("labelled", 200.0, 5 / 7),
        ("labelled", 2048.0, 5 / 7),
    ]


def test_sparsely_labelled_languages_use_pooled_cutoff(spark):
    rows = [("labelled", 10.0 * n, n <= 8) for n in range(1, 11)] * 3
    rows += [(None, 1e4 * n, None) for n in range(1, 11)]
    rows += [("thin", 1e3 * n, n == 9 or None) for n in range(1, 11)]
    rows += [("single", 1e6, None)]
    scored_df = table(
        spark, {"lang": "string", "perplexity": "double", "good": "boolean"}, rows
    )
    rejected = set(
        collect_sorted(
            apply_quantiles(scored_df).filter("NOT kept"), "lang", "perplexity"
        )
    )
    assert rejected == {
        (None, 9e4),
        (None, 1e5),
        ("labelled", 90),
        ("labelled", 100),
        ("thin", 1e4),
    }


def test_computes_cutoff_with_only_positive_labels(spark):
    rows = [("en", 10.0 * n, n <= 7 or None) for n in range(1, 11)]
    scored_df = table(
        spark, {"lang": "string", "perplexity": "double", "good": "boolean"}, rows
    )
    assert collect_sorted(
        apply_quantiles(scored_df).filter("NOT kept"), "perplexity"
    ) == [(100.0,)]
