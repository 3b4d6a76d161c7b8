from collections import Counter
from itertools import combinations
from math import log, sqrt
from random import Random

import pytest

from starmill.operators import similarity
from starmill.operators.similarity import approximate_search, exact_search
from starmill.operators.tfidf import compute_tfidf, l2_normalize
from tests.support.brute_force import shortest_first
from tests.support.compare import assert_same_rows, collect_sorted_rows


def count_ngrams(text):
    words = [f" {word} " for word in text.lower().split()]
    return Counter(
        word[start : start + size]
        for word in words
        for size in (2, 3, 4)
        for start in range(len(word) - size + 1)
    )


@pytest.fixture(scope="module")
def texts():
    """Generate names with variants and edge cases, using a small alphabet so that no n-gram is rare."""
    rng = Random(3)
    names = {"", "A", "A A", "𝐀𝐁 É", "É 𝐀𝐁"}
    for word_count in [1, 2, 3] * 25 + [200]:
        name = " ".join(
            "".join(rng.choices("ABCDE", k=rng.randint(1, 9)))
            for _ in range(word_count)
        )
        names |= {
            name,
            f"{name}S",
            f"{name} AIR",
            name.replace("A", "E", 1),
            " ".join(reversed(name.split())),
        }
    return sorted(names, key=shortest_first)


@pytest.fixture(scope="module")
def vectors(texts):
    doc_freq = Counter(gram for text in texts for gram in count_ngrams(text))
    vectors = {}
    for text in texts:
        scores = {
            gram: count * (log((1 + len(texts)) / (1 + doc_freq[gram])) + 1)
            for gram, count in count_ngrams(text).items()
        }
        norm = sqrt(sum(score**2 for score in scores.values()))
        vectors[text] = {gram: score / norm for gram, score in scores.items()}
    return vectors


@pytest.fixture(scope="module")
def cosines(vectors):
    return {
        (a, b): sum(
            weight * vectors[b].get(gram, 0) for gram, weight in vectors[a].items()
        )
        for a, b in combinations(vectors, 2)
    }


@pytest.fixture(scope="module")
def terms(spark, texts):
    return compute_tfidf(
        spark.createDataFrame(
            [(text,) for text in [*texts, texts[5], None]], "text string"
        )
    )


def test_tfidf_weights_match_reference_formula(terms, vectors):
    expected = [
        (text, gram, weight)
        for text, vector in vectors.items()
        for gram, weight in vector.items()
    ]
    assert_same_rows(
        l2_normalize(terms).select("text", "gram", "weight").collect(), expected
    )


@pytest.mark.parametrize(
    "threshold, texts_per_tile", [(0.8, 2000), (0.8, 5), (0.5, 40)]
)
def test_exact_search_matches_brute_force(
    terms, cosines, threshold, texts_per_tile, monkeypatch
):
    monkeypatch.setattr(similarity, "TEXTS_PER_TILE", texts_per_tile)
    expected = [
        (*pair, cosine)
        for pair, cosine in cosines.items()
        if round(cosine, 12) > threshold
    ]
    assert_same_rows(exact_search(terms, threshold).pairs().collect(), expected)


def test_pairs_from_restricts_search_to_query_texts(spark, texts, terms, cosines):
    query_texts = texts[::3]
    pairs_df = exact_search(terms, 0.8).pairs_from(
        spark.createDataFrame([(text,) for text in query_texts], "text string")
    )
    expected = [
        (a, b, cosine)
        for (a, b), cosine in cosines.items()
        if round(cosine, 12) > 0.8 and a in query_texts
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_approximate_search_returns_deterministic_high_recall_subset(
    spark, texts, terms, cosines, configure, monkeypatch
):
    true_pairs = {pair for pair, cosine in cosines.items() if round(cosine, 12) > 0.8}
    approx_pairs = collect_sorted_rows(
        approximate_search(terms, 0.8).pairs(), "earlier", "later"
    )
    assert set(approx_pairs) <= true_pairs and len(approx_pairs) >= 0.97 * len(
        true_pairs
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(similarity, "TEXTS_PER_TILE", 2)
    monkeypatch.setattr(similarity, "CROWD_SIZE", 2)
    reordered_df = compute_tfidf(
        spark.createDataFrame([(text,) for text in reversed(texts)], "text string")
    )
    assert (
        collect_sorted_rows(
            approximate_search(reordered_df, 0.8).pairs(), "earlier", "later"
        )
        == approx_pairs
    )


def test_low_threshold_search_prunes_dissimilar_pairs_before_verification(
    terms, cosines, monkeypatch
):
    monkeypatch.setattr(
        similarity.SimilarityIndex,
        "_verified",
        lambda self, candidates: candidates.distinct(),
    )
    candidates = set(collect_sorted_rows(exact_search(terms, 0.6).pairs()))
    assert candidates >= {pair for pair, cosine in cosines.items() if cosine > 0.6}
    assert sum(cosines[pair] < 0.55 for pair in candidates) <= 0.01 * len(candidates)


def test_tfidf_avoids_ngram_shuffle_when_vocabulary_exceeds_broadcast_threshold(
    spark, texts, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    compute_tfidf(
        spark.createDataFrame([(text,) for text in texts], "text string")
    ).explain()
    assert "hashpartitioning(gram" not in capsys.readouterr().out


def test_both_sides_of_pair_join_reuse_vector_shuffle(terms, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    exact_search(terms, 0.8).pairs().explain()
    assert "ReusedExchange" in capsys.readouterr().out
