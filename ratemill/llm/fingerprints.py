"""Fingerprints for recovering the paragraphs that differ between two versions of a text.

A fingerprint is a sketch of a text's paragraph digests: an invertible Bloom lookup table (Goodrich
and Mitzenmacher, 2011). Each digest is hashed to one cell in each of three rows. A cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels their
shared digests. Decoding peels *pure* cells, which hold a single digest; this can make others pure.

A paragraph is a non-blank line. Long lines are split at sentence boundaries, so that editing a
text without line breaks does not mark all of it as changed. Paragraph order and duplicates are
ignored, and null text is treated as empty. Only column expressions are used, so there is no shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ratemill.llm.corpus import null_to_empty

SKETCH_DEPTH = 3
# Cells per row. Enough to recover about 30 differing paragraphs, regardless of text length.
SKETCH_WIDTH = 16
RETRY_WIDTHS = [SKETCH_WIDTH * 4**attempt for attempt in range(1, 13)]
# Each step peels all pure cells. A sketch that needs more steps is retried like any decode failure.
MAX_PEELING_STEPS = 24

# Matches to the end of the line, or to the first sentence boundary after 200 characters.
_PARAGRAPH_PATTERN = r"[^\r\n]{200,}?[.!?] |[^\r\n]+"
_CELL_FIELDS = ("place", "count", "digests", "checksums")


class TextVersion(NamedTuple):
    """A text and its :func:`fingerprint`."""

    text: Column | str
    fingerprint: Column | str


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), lambda computed: func(computed))[0]


def _make_cell(*values: Column) -> Column:
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(_CELL_FIELDS, values))
    )


def _split_paragraphs(text: Column | str) -> Column:
    paragraphs = regexp_extract_all(null_to_empty(text), lit(_PARAGRAPH_PATTERN), 0)
    return F.filter(paragraphs, lambda paragraph: paragraph.rlike(r"\S"))


def _hash_paragraphs(text: Column | str) -> Column:
    return array_distinct(
        transform(_split_paragraphs(text), lambda line: xxhash64(line))
    )


def _entries(digests: Column, count: int, width: Column) -> Column:
    """Build the cell updates that insert (1) or delete (-1) digests, one per digest and row."""

    def build_cells(digest: Column) -> Column:
        columns = (
            pmod(xxhash64(digest, lit(row)), width) for row in range(SKETCH_DEPTH)
        )
        indices = (row * width + column for row, column in enumerate(columns))
        return array(
            *(
                _make_cell(index, lit(count), digest, F.hash(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, build_cells))


def _merge_cells(a: Column, b: Column) -> Column:
    xor_sums = (a[name].bitwiseXOR(b[name]) for name in ("digests", "checksums"))
    return _make_cell(a["place"], a["count"] + b["count"], *xor_sums)


def _table(entries: Column) -> Column:
    """Merge entries by cell index (``place``) into a sparse sketch of sorted, non-empty cells."""

    def merge_runs(cells: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            return ~get(cells, index)["place"].eqNullSafe(
                get(cells, index - 1)["place"]
            )

        def merge_run(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(cells, start + 2, end - start - 1), cells[start], _merge_cells
            )

        def merge_between(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, size(boundaries))
            return transform(ends, lambda end, i: merge_run(boundaries[i], end))

        return _bind_once(
            F.filter(sequence(lit(0), size(cells)), is_run_start), merge_between
        )

    merged = _bind_once(sort_array(entries), merge_runs)
    return F.filter(
        merged,
        lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checksums"] != 0),
    )


def _decode_sketch(sketch: Column, width: Column) -> Column:
    """Decode a sketch into ``removed`` (1) and ``added`` (-1) digests, or null on failure."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            F.hash(cell["digests"]) == cell["checksums"]
        )

    def get_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells, lambda cell: (cell["count"] == count) & is_pure(cell)
        )
        return array_distinct(pure_cells["digests"])

    def make_state(remaining: Column, removed: Column, added: Column) -> Column:
        return struct(
            remaining.alias("rest"), removed.alias("removed"), added.alias("added")
        )

    def peel(state: Column, _: Column) -> Column:
        removed = get_pure_digests(state["rest"], 1)
        added = get_pure_digests(state["rest"], -1)
        updates = concat(_entries(removed, -1, width), _entries(added, 1, width))
        next_state = make_state(
            _table(concat(state["rest"], updates)),
            concat(state["removed"], removed),
            concat(state["added"], added),
        )
        return when(exists(state["rest"], is_pure), next_state).otherwise(state)

    empty_digests = array().cast("array<bigint>")
    return aggregate(
        array_repeat(lit(0), MAX_PEELING_STEPS),
        make_state(sketch, empty_digests, empty_digests),
        peel,
        lambda state: when(size(state["rest"]) == 0, state.dropFields("rest")),
    )


def fingerprint(text: Column | str = "text") -> Column:
    """Return a text's sketch as JSON: at most ``SKETCH_DEPTH * SKETCH_WIDTH`` four-integer cells."""
    sketch = _table(_entries(_hash_paragraphs(text), 1, lit(SKETCH_WIDTH)))
    return to_json(
        transform(sketch, lambda cell: array(*(cell[name] for name in _CELL_FIELDS)))
    )


def _parse_fingerprint(serialized: Column | str, sign: int) -> Column:
    cells = from_json(serialized, "array<array<bigint>>")
    return transform(
        cells, lambda cell: _make_cell(cell[0], sign * cell[1], cell[2], cell[3])
    )


def _diff_sketches(old: Column | str, new: Column | str, otherwise: Column) -> Column:
    def summarize_diff(old_sketch: Column, diff: Column) -> Column:
        n_old = (
            aggregate(old_sketch["count"], lit(0).cast("long"), lambda a, b: a + b)
            / SKETCH_DEPTH
        )
        similarity = try_divide(
            n_old - size(diff["removed"]), n_old + size(diff["added"])
        )
        summary = struct(
            sort_array(diff["removed"]).alias("removed"),
            sort_array(diff["added"]).alias("added"),
            coalesce(similarity, lit(1.0)).alias("likeness"),
        )
        return when(diff.isNotNull(), summary)

    def diff_against_new(old_sketch: Column) -> Column:
        diff_sketch = _table(concat(old_sketch, _parse_fingerprint(new, -1)))
        diff = coalesce(_decode_sketch(diff_sketch, lit(SKETCH_WIDTH)), otherwise)
        return _bind_once(diff, lambda digests: summarize_diff(old_sketch, digests))

    return _bind_once(_parse_fingerprint(old, 1), diff_against_new)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their fingerprints; return null if the diff is too large to decode.

    The result is a struct with the ``removed`` and ``added`` paragraph digests and ``likeness``,
    the Jaccard similarity of the two paragraph sets (1 if both are empty).
    """
    return _diff_sketches(old, new, otherwise=lit(None))


def compare_versions(old: TextVersion, new: TextVersion) -> Column:
    """Diff like :func:`compare_fingerprints`, retrying failures with progressively wider sketches."""

    def retry_with_width(diff: Column, width: Column) -> Column:
        entries = _entries(_hash_paragraphs(old.text), 1, width), _entries(
            _hash_paragraphs(new.text), -1, width
        )
        return coalesce(diff, _decode_sketch(_table(concat(*entries)), width))

    null_diff = lit(None).cast("struct<removed:array<bigint>,added:array<bigint>>")
    fallback_diff = aggregate(lit(RETRY_WIDTHS), null_diff, retry_with_width)
    return _diff_sketches(old.fingerprint, new.fingerprint, otherwise=fallback_diff)


def select_paragraphs_by_digest(text: Column | str, digests: Column) -> Column:
    """Return the paragraphs whose digest is in ``digests``, such as a diff's ``added`` array."""
    return F.filter(
        _split_paragraphs(text), lambda line: array_contains(digests, xxhash64(line))
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``."""
    return documents.withColumn("fingerprint", fingerprint())
