import json

from pyspark.sql.functions import col

from ratemill.llm.fingerprints import (
    SKETCH_DEPTH,
    SKETCH_WIDTH,
    TextVersion,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    select_paragraphs_by_digest,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    count_python_plan_nodes,
    add_conflicting_columns,
)


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {number}." for number in range(start, stop))


def paragraphs(text: str | None) -> set[str]:
    return {
        line
        for line in (text or "").replace("\r", "\n").split("\n")
        if line.encode().strip()
    }


def fingerprint_pairs(make, pairs):
    df = make.frame(
        "doc_id int, old string, new string", [(n, *p) for n, p in enumerate(pairs)]
    )
    return df.withColumns(
        {"old_print": fingerprint("old"), "new_print": fingerprint("new")}
    )


def test_compare_versions_recovers_exact_paragraph_diff(make):
    pairs = [
        (make_paragraphs(0, 60), make_paragraphs(shift, 60 + 2 * shift))
        for shift in range(0, 70, 3)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in (None, "one")]
    pairs += [
        ("a\nb\na\n\n", "b\r\na"),
        (make_paragraphs(0, 3000), make_paragraphs(2000, 4000)),
    ]
    diff = compare_versions(
        TextVersion("old", "old_print"), TextVersion("new", "new_print")
    )
    compared = fingerprint_pairs(make, pairs).withColumn("found", diff)
    recovered = compared.select(
        "doc_id",
        select_paragraphs_by_digest("old", col("found.removed")).alias("removed"),
        select_paragraphs_by_digest("new", col("found.added")).alias("added"),
        "found.likeness",
    )
    assert not count_python_plan_nodes(recovered)
    for row, texts in zip(collect_sorted_by_id(recovered), pairs, strict=True):
        old, new = map(paragraphs, texts)
        assert (set(row.removed), set(row.added)) == (old - new, new - old)
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_compare_fingerprints_decodes_small_diff_and_returns_null_for_large_diff(make):
    fingerprints = fingerprint_pairs(
        make,
        [
            (make_paragraphs(0, 5000), make_paragraphs(2, 5003)),
            (make_paragraphs(0, 200), ""),
        ],
    )
    diff = compare_fingerprints("old_print", "new_print").alias("found")
    small_edit, large_edit = collect_sorted_by_id(
        fingerprints.select("doc_id", "old_print", diff)
    )
    assert (len(small_edit.found.removed), len(small_edit.found.added)) == (2, 3)
    assert len(json.loads(small_edit.old_print)) == SKETCH_DEPTH * SKETCH_WIDTH
    assert large_edit.found is None


def test_edit_at_end_of_long_line_changes_only_last_chunk(make):
    first, second = ("word " * 50 + ending for ending in ("one. ", "two! "))
    fingerprints = fingerprint_pairs(
        make, [(f"{first}{second}Short. Old", f"{first}{second}Short. New")]
    )
    diff = compare_fingerprints("old_print", "new_print")
    (row,) = fingerprints.select(
        select_paragraphs_by_digest("new", diff["added"]), diff["likeness"]
    ).collect()
    assert tuple(row) == (["Short. New"], 2 / 4)


def test_fingerprints_match_only_for_equal_paragraphs(numbered):
    documents = add_conflicting_columns(
        numbered(["a\nb", "a\nb", "a\nc", None, ""]), "fingerprint"
    )
    original, duplicate, edited, null, empty = (
        r.fingerprint for r in collect_sorted_by_id(with_fingerprints(documents))
    )
    assert original == duplicate != edited
    assert null == empty == "[]"
    assert with_fingerprints(numbered([])).isEmpty()
