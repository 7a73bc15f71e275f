import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.elias_fano import EliasFano, encode
from obsflow.llm.lm_scoring import score_documents
from obsflow.llm.lm_training import Smoothing, train_language_model
from obsflow.llm.ngram_trie import PROBABILITIES, quantise
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, column, to_tuples

END_TOKEN = None


@cache
def rounded(probability):
    return float(PROBABILITIES[quantise(np.array([probability]))][0])


def ngrams_by_token(text, order):
    tokens = [END_TOKEN, *words_of(ascii_lower(text)), END_TOKEN]
    for stop in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[stop - size : stop]) for size in range(1, min(order, stop) + 1)
        ]


def reference_scores(training, rows, order=3, smoothing=Smoothing()):
    counts = Counter(
        g
        for _, text in training
        for ngrams in ngrams_by_token(text, order)
        for g in ngrams
    )
    discounted_counts = {
        g: n - smoothing.discount for g, n in counts.items() if n >= smoothing.min_count
    }
    context_totals = Counter()
    discounted_totals = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        discounted_totals[ngram[:-1]] += discounted_counts.get(ngram, 0)
    unigram_denominator = (
        context_totals[()] + sum(len(ngram) == 1 for ngram in counts) + 1
    )
    for doc_id, text in rows:
        token_count = 0
        known_count = 0
        baseline = 0.0
        score = 0.0
        for unigram, *higher_order_ngrams in ngrams_by_token(text, order):
            probability = (counts[unigram] + 1) / unigram_denominator
            token_count = token_count + 1
            known_count = known_count + (unigram in counts)
            baseline += math.log10(probability)
            for ngram in higher_order_ngrams:
                if total := context_totals[ngram[:-1]]:
                    backoff = rounded(1 - discounted_totals[ngram[:-1]] / total)
                    probability = (
                        rounded(discounted_counts.get(ngram, 0) / total)
                        + backoff * probability
                    )
            score += math.log10(probability)
        yield doc_id, token_count, known_count, baseline, score


@settings(deadline=None, database=None)
@given(
    st.sampled_from([4, 20, 63]).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1))
    )
)
def test_elias_fano_round_trips_and_finds_values_in_range(values):
    values = np.array(sorted(values), np.int64)
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    queries = np.concatenate([values, values ^ 1, [0, 2**63 - 1]])
    start = len(values) // 3
    indices = encoded.find(
        queries, np.full(len(queries), start), np.full(len(queries), 2 * start)
    )
    assert (indices >= 0).tolist() == np.isin(
        queries, values[start : 2 * start]
    ).tolist()
    assert (values[indices[indices >= 0]] == queries[indices >= 0]).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert len(encode(np.arange(10_000) * 256 + 256)) * 8 < 10_000 * (8 + 2.1)


def test_quantisation_error_is_within_ten_percent():
    exact = np.append(np.logspace(-9, 0, 1000), 0)
    assert PROBABILITIES[quantise(exact)] == pytest.approx(exact, rel=0.1, abs=0)


@pytest.mark.parametrize(
    "order, smoothing, shard_tokens",
    [
        (3, Smoothing(), 1 << 20),
        (3, Smoothing(), 128),
        (2, Smoothing(), 999),
        (4, Smoothing(0.5, 1), 500),
        (3, Smoothing(min_count=2), 1 << 20),
        (3, Smoothing(min_count=2), 128),
        (2, Smoothing(min_count=2), 999),
    ],
)
def test_scores_match_reference_for_any_sharding(spark, order, smoothing, shard_tokens):
    rows = [
        (n, generate_text(n, n % 60, ["a", "B"]).replace(" a", " the a"))
        for n in range(200)
    ]
    training = rows[:150] + [(None, "same old song")] * 300
    model = train_language_model(
        make_documents_df(spark, training), order, smoothing, None, shard_tokens
    )
    assert (len(model.shard_files) > 1) == (shard_tokens < 1000)
    rows += [(300, "the never seen words"), (301, "same old song")]
    result = score_documents(make_documents_df(spark, rows), model).drop("perplexity")
    assert_same_rows(
        to_tuples(result), reference_scores(training, rows, order, smoothing)
    )


@pytest.mark.parametrize(
    "training, rows",
    [(edge_case_rows(), edge_case_rows()), ([], [(1, "a b")]), ([(1, "a")], [])],
)
def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path, training, rows):
    model = train_language_model(
        make_documents_df(spark, training), folder=str(tmp_path / "my model")
    )
    result = score_documents(make_documents_df(spark, rows), model).drop("perplexity")
    assert_same_rows(to_tuples(result), reference_scores(training, rows))


def test_skewed_context_is_balanced_across_shards(spark, many_partitions, tmp_path):
    docs_df = make_documents_df(spark, [(n, f"the {n} the {n}") for n in range(4000)])
    train_language_model(docs_df, folder=str(tmp_path), shard_tokens=3333)
    sizes = [path.stat().st_size for path in tmp_path.glob("*.trie")]
    assert len(sizes) >= 5 and max(sizes) < 0.35 * sum(sizes)


def test_learns_word_order_from_single_example(spark):
    model = train_language_model(make_documents_df(spark, [(1, "the cat sat on mat")]))
    docs_df = make_documents_df(
        spark, [(1, "the cat sat on mat"), (2, "mat on sat cat the")]
    )
    seen_perplexity, shuffled_perplexity = column(
        score_documents(docs_df, model), "perplexity", "doc_id"
    )
    assert 2 * seen_perplexity < shuffled_perplexity


def test_seen_word_order_has_lower_perplexity(spark):
    model = train_language_model(
        make_documents_df(spark, [(n, f"the cat sat on mat {n}") for n in range(20)])
    )
    docs_df = make_documents_df(
        spark, [(1, "the cat sat on mat"), (2, "mat on sat cat the")]
    )
    seen_perplexity, shuffled_perplexity = column(
        score_documents(docs_df, model), "perplexity", "doc_id"
    )
    assert 10 * seen_perplexity < shuffled_perplexity
