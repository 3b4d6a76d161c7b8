from hashlib import sha256
from random import Random

import pytest

from starmill.llm.decontamination import benchmark_overlap, drop_contaminated
from starmill.llm.queries import benchmark_contamination
from tests.llm.support import generate_words, make_overlap_finder
from tests.support.compare import sort_rows, collect_sorted_rows

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def contaminated_corpus():
    """Generate documents and benchmark items of varying lengths.

    The documents mix excerpts of the items with random words from the same small vocabulary.
    """
    rng = Random(3)
    items = [
        (size, " ".join(generate_words(rng, size, 60)))
        for size in (2, 3, 5, 6, 7, 9, 10, 11, 25, 40, 80)
    ]
    items += [
        (100, "Ünique"),
        (101, None),
        (102, " ?! "),
        (103, "la " * 30),
        (104, items[-1][1]),
        items[-2],
    ]
    items += [(None, " ".join(generate_words(rng, 12)))]
    texts = [
        None,
        "",
        "ÜNIQUE, ünique",
        "la " * 9,
        "LA-la_la " * 40,
        "filler " * 200_000 + items[-1][1],
    ]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(4)):
            item_words = (rng.choice(items)[1] or "").split()
            start = rng.randrange(max(len(item_words) - 8, 1))
            words += item_words[start : start + rng.choice([9, 10, 11, 30])]
            words += generate_words(rng, rng.randrange(3), 60)
        texts.append(rng.choice([" ", ",\n"]).join(words).upper())
    return [
        *enumerate(texts),
        (None, items[6][1]),
        (None, "clean"),
        (4, texts[4]),
        (1, items[7][1]),
    ], items


@pytest.mark.parametrize("blocks", [2**19 - 1, 1])
def test_finds_all_shared_ngrams_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, without_broadcasts, blocks
):
    monkeypatch.setattr("starmill.llm.bloom.MAX_BLOCKS", blocks)
    rows, items = contaminated_corpus()
    documents = spark.createDataFrame(rows, DOCUMENTS).selectExpr(
        "*", "1 AS row", "2 AS key", "3 AS item_id"
    )
    overlap = benchmark_overlap(documents, spark.createDataFrame(items, ITEMS))
    actual = [
        (
            doc_id,
            n_words,
            n_matched,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, n_words, n_matched, spans, item_ids in overlap.collect()
    ]
    find_overlap = make_overlap_finder(items)
    expected = [(doc_id, *find_overlap(text)) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, n, len(positions), sorted(positions), sorted(ids))
        for doc_id, n, positions, ids in expected
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_drops_only_contaminated_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("starmill.llm.tables.BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, "say Red fox!"),
        (1, "red"),
        (None, "red fox"),
        (None, "fox"),
        (2, None),
        (3, "a"),
        (3, "a"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "0 AS text_hash")
    clean_df = drop_contaminated(
        documents, spark.createDataFrame([(1, "red fox")], ITEMS)
    )
    assert collect_sorted_rows(clean_df) == [
        (None, "fox", 0),
        (1, "red", 0),
        (2, None, 0),
        (3, "a", 0),
        (3, "a", 0),
    ]


def test_benchmark_overlap_handles_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], DOCUMENTS)
    items = spark.createDataFrame([(1, "a")], ITEMS)
    assert collect_sorted_rows(benchmark_overlap(documents, items.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert benchmark_overlap(documents.limit(0), items).collect() == []


def test_sample_matches_brute_force(spark, sample_dir, sample):
    find_overlap = make_overlap_finder(
        (item["item_id"], item["text"]) for item in sample("benchmark")
    )
    expected = []
    for document in sample("documents"):
        n_words, matched_positions, item_ids = find_overlap(document["text"])
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                document["doc_id"],
                n_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(benchmark_contamination(spark, sample_dir)) == sort_rows(
        expected
    )
