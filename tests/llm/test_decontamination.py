import pytest

from ratemill.llm import decontamination
from ratemill.llm.corpus import BENCHMARK_SCHEMA
from ratemill.llm.decontamination import (
    WindowMatcher,
    benchmark_overlap,
    with_benchmark_hits,
    remove_contaminated,
)
from ratemill.specs import spec_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    count_python_plan_nodes,
    run_corpus_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, assert_same_table, values

TEXT_GENERATOR = TextGenerator()
LONG = TEXT_GENERATOR.words(30)
OTHER = TEXT_GENERATOR.words(15)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[5:20])),
    (9, "Two words"),
    (2, " ".join(OTHER)),
    (2, " ".join(OTHER)),
    (3, "ΛΟΓΟΣ"),
    (None, "without an id"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    " ".join(LONG[:12]),
    " ".join(LONG[:13]),
    ", ".join(LONG).upper() + "\n" + " ".join(OTHER),
    "two-words; TWO  WORDS, atwo words, two wordsb",
    "λογος, without an id",
    "filler " * 38 + "two words",
    "filler " * 39 + "two words",
    "filler " * 1000 + " ".join(OTHER),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, spark):
    documents = [*enumerate(TEXTS), (1, TEXTS[1]), (None, TEXTS[2])]
    return write_corpus(
        tmp_path_factory.mktemp("leaks"), documents=documents, benchmark=BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus", "empty_corpus"])
def test_benchmark_overlap_matches_sql_spec(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = run_corpus_sql(spec_sql("benchmark_overlap"), data_dir)
    assert_same_table(benchmark_overlap(spark, data_dir).toArrow(), expected)


def test_passage_offsets_refer_to_original_text(make, numbered):
    benchmark = make.frame(
        "item_id string, q string, a string", [("k", "Größe, wozu?", "42 m")]
    )
    text = "filler " * 100_000 + "😀 Die  gRöße -- WOZU? Etwa 42\tM."
    documents = add_conflicting_columns(
        numbered([text]), "items", "n_words", "passages"
    )
    (row,) = with_benchmark_hits(documents, benchmark, fields=["q", "a"]).collect()
    assert [text[span.start : span.end] for span in row.passages] == [
        "gRöße -- WOZU",
        "42\tM",
    ]
    assert (row.n_words, row.n_hit, row["items"]) == (100_007, 4, ["k"])


def test_sharded_benchmark_matches_single_automaton_results(make, numbered):
    documents = add_conflicting_columns(
        numbered(TEXTS * 2), "digest", "findings", "items"
    )
    benchmark = make.frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    sharded_hits = with_benchmark_hits(documents, benchmark, automaton_item_bytes=150)
    assert collect_sorted_by_id(sharded_hits) == collect_sorted_by_id(
        with_benchmark_hits(documents, benchmark)
    )


def test_splitting_oversized_item_preserves_all_windows(make, numbered, monkeypatch):
    item_bytes = []

    def matcher_spy(items, window_words):
        item_bytes.append(sum(len(text) for _, text in items))
        return WindowMatcher(items, window_words)

    monkeypatch.setattr(decontamination, "WindowMatcher", matcher_spy)
    words = [f"é{number:04}" for number in range(2000)]
    windows, short_windows = (
        [" ".join(words[n : n + size]) for n in range(1988)] for size in (13, 12)
    )
    benchmark = make.frame(BENCHMARK_SCHEMA, [(1, ", ".join(words))])
    hits = with_benchmark_hits(
        numbered(windows + short_windows), benchmark, automaton_item_bytes=4000
    )
    assert [row.n_hit for row in hits.orderBy("doc_id").collect()] == [13] * 1988 + [
        0
    ] * 1988
    assert max(item_bytes) < 4000


def test_only_contaminated_documents_are_dropped(make, numbered):
    documents = add_conflicting_columns(numbered(TEXTS), "n_hit", "items")
    decontaminated = remove_contaminated(
        documents, make.frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert (
        decontaminated.columns == documents.columns
        and count_python_plan_nodes(decontaminated) == 1
    )
    assert values(decontaminated, "doc_id") == [0, *range(6, len(TEXTS))]
    empty_benchmark_result = remove_contaminated(
        numbered(TEXTS), make.frame(BENCHMARK_SCHEMA, [])
    )
    assert_same_rows(empty_benchmark_result, numbered(TEXTS))
