from itertools import accumulate

import numpy as np
import pytest

from ratemill.llm import jaccard
from ratemill.llm.corpus import DOCUMENTS_SCHEMA
from ratemill.llm.jaccard import (
    SimilarityConfig,
    jaccard_components,
    near_copy_components,
    remove_near_duplicates,
)
from ratemill.llm.shingles import compute_shingle_rarity, shingle_set
from ratemill.llm.token_groups import TokenGroup, jaccard_adjacency_matrix
from ratemill.specs import spec_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_table, values


def brute_force_jaccard(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= similarity.min_percent * len(a | b)

    adjacency = np.array(
        [[a is b or is_similar(a, b) for b in shingle_sets] for a in shingle_sets]
    )
    reachability = np.linalg.matrix_power(adjacency, len(rows))
    results = []
    for (doc_id, _), shingles, neighbors, component in zip(
        rows, shingle_sets, adjacency, reachability
    ):
        member_ids = [rows[index][0] for index in np.flatnonzero(component)]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        results.append((doc_id, len(shingles), min_id, int(neighbors.sum()) - 1))
    return results


def make_edge_case_rows() -> list[tuple]:
    """Build near-threshold clusters, an edit chain, a shared passage, short texts and edge cases."""
    generator = TextGenerator()
    base = generator.text(150)
    passage = generator.text(120)
    long_text = generator.text(6000)
    texts = [generator.edited(base, n % 5) for n in range(60)]
    texts += accumulate(
        range(25), lambda text, _: generator.edited(text, 1), initial=generator.text(80)
    )
    texts += [f"{passage} {generator.text(n)}" for n in range(0, 60, 2)]
    texts += [" ".join(generator.random.choices("ab", k=n % 12)) for n in range(40)]
    texts += [
        long_text,
        generator.edited(long_text, 20),
        base.upper(),
        base.replace(" ", "\t\n"),
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.random.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "other words"),
        (None, base),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    "similarity, group_nodes",
    [(SimilarityConfig(3, 90), 7), (SimilarityConfig(), 1024)],
)
def test_components_and_link_counts_match_brute_force(make, similarity, group_nodes):
    rows = make_edge_case_rows()
    actual = jaccard_components(
        make.frame(DOCUMENTS_SCHEMA, rows), similarity, group_nodes
    )
    expected = brute_force_jaccard(rows, similarity)
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def test_components_without_link_counts_match_brute_force(make):
    rows = make_edge_case_rows()
    actual = jaccard_components(
        make.frame(DOCUMENTS_SCHEMA, rows), group_nodes=4, count_links=False
    )
    expected = [row[:3] for row in brute_force_jaccard(rows, SimilarityConfig())]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("data", ["medium_dir", "empty_corpus"])
def test_components_match_sql_spec(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = run_corpus_sql(spec_sql("near_copy_components"), data_dir)
    assert_same_table(near_copy_components(spark, data_dir).toArrow(), expected)


def test_deduplication_keeps_one_row_per_component(make):
    # The first two share exactly 8 of their 10 shingles, and the third has only 6 of them.
    words = [f"w{n}" for n in range(14)]
    original, similar, dissimilar = (" ".join(words[:n]) for n in (14, 12, 10))
    rows = [
        (7, original),
        (4, similar),
        (4, similar),
        (None, original),
        (5, dissimilar),
        (8, None),
        (9, None),
    ]
    documents = add_conflicting_columns(
        make.frame(DOCUMENTS_SCHEMA, rows), "first_row_key", "size", "node"
    )
    deduplicated = remove_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert values(deduplicated, "doc_id", "text") == [
        (4, similar),
        (5, dissimilar),
        (8, None),
        (9, None),
    ]


def test_prefix_filter_keeps_similar_sets_when_shared_tokens_rank_last():
    sizes = np.arange(1, 500)
    for percent in range(1, 101):
        prefix_lengths, required_overlaps = np.array(
            list(map(SimilarityConfig(3, percent).prefix_rule, sizes))
        ).T
        min_overlaps = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
        can_link = min_overlaps <= np.minimum(sizes[:, None], sizes)
        suffix_lengths = sizes - prefix_lengths
        prefix_overlaps = min_overlaps - np.maximum(
            suffix_lengths[:, None], suffix_lengths
        )
        assert (prefix_overlaps >= required_overlaps)[can_link].all(), percent


def test_group_with_low_union_overlap_is_pruned_without_reading_members():
    def serialize_group(*token_sets: range) -> dict:
        serialized = TokenGroup.stored(
            [1] * len(token_sets),
            [1] * len(token_sets),
            list(map(np.array, token_sets)),
        )
        return dict(zip(["nodes", "copies", "sizes", "tokens", "members"], serialized))

    queries = TokenGroup.load(serialize_group(range(10)))
    unreadable_group = TokenGroup.load(
        serialize_group(range(3, 20), range(2, 9)) | {"members": None}
    )
    assert not jaccard_adjacency_matrix(queries, unreadable_group, min_percent=90).any()
    overlapping_group = TokenGroup.load(
        serialize_group(range(5), range(5, 10), range(9))
    )
    assert jaccard_adjacency_matrix(
        queries, overlapping_group, min_percent=90
    ).tolist() == [[False, False, True]]


def test_frequent_shingles_rank_last(numbered):
    generator = TextGenerator()
    passage = " ".join(f"rare{n}" for n in range(50))
    texts = [f"{generator.text(100)} {passage}" for _ in range(40)]
    ranked = compute_shingle_rarity(numbered(texts), 5).ranked(texts[0].encode())
    assert set(ranked[-46:]) == set(shingle_set(passage.encode(), 5))


def test_skipping_link_counts_gives_same_components_with_fewer_candidate_pairs(
    numbered, monkeypatch
):
    pair_counts, original_links = [], jaccard._links

    def links_spy(candidates, *args):
        pair_counts.append(candidates.count())
        return original_links(candidates, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    words = [f"w{number}" for number in range(200)]
    cluster = [
        [*words[: n % 100], f"edit{n}", *words[n % 100 + 1 : 100]] for n in range(1200)
    ]
    # Each leaf links to a single text in the cluster, so a spanning tree of groups may miss it.
    leaves = [
        [*cluster[n], *(f"own{n}-{k}" for k in range(24))] for n in range(50, 1200, 300)
    ]
    singletons = [[*words[:100], *(f"far{n}-{k}" for k in range(26))] for n in range(4)]
    chain = [words[start : start + 100] for start in range(0, 100, 10)]
    documents = numbered(
        [" ".join(text) for text in cluster + leaves + singletons + chain] + [None]
    )

    expected = values(jaccard_components(documents, group_nodes=8).drop("n_links"))
    assert (
        values(jaccard_components(documents, group_nodes=8, count_links=False))
        == expected
    )
    assert len({component for *_, component in expected}) == 1 + len(singletons) + 1
    baseline_count, *optimized_counts = pair_counts
    assert sum(optimized_counts) < baseline_count / 5
