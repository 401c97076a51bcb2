from zlib import crc32

import pytest
from pyspark.sql.functions import desc

from ratemill.llm.corpus import DOCUMENTS_SCHEMA
from ratemill.llm.sharding import assign_shards, shard_manifest, write_shards
from ratemill.specs import spec_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_python_plan_nodes,
    run_corpus_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, values


def test_manifest_matches_sql_spec_and_is_balanced(spark, medium_dir):
    manifest = shard_manifest(spark, medium_dir)
    expected = run_corpus_sql(spec_sql("shard_slots"), medium_dir)
    assert_same_table(manifest.toArrow().select(expected.column_names), expected)
    assert not count_python_plan_nodes(manifest)

    rows = expected.to_pandas()
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < rows["size"].max()


def test_assigns_slots_to_nulls_ties_and_duplicates(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "again")] * 30,
        (None, "no id"),
        (None, None),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    manifest = shard_manifest(spark, data_dir).toArrow()
    expected = run_corpus_sql(spec_sql("shard_slots"), data_dir)
    assert_same_table(manifest.select(expected.column_names), expected)
    checksums = [crc32((text or "").encode()) for _, text in rows]
    assert sorted(manifest["text_crc32"].to_pylist()) == sorted(checksums)


def test_distributes_duplicates_evenly_and_preserves_extra_columns(make):
    duplicates = make.frame(DOCUMENTS_SCHEMA, [(1, "same")] * 120).repartition(6)
    sharded = assign_shards(
        add_conflicting_columns(duplicates, "shard", "weight", "key"), n_shards=4
    )
    assert values(sharded, "shard", "slot") == [(n // 30, n % 30) for n in range(120)]
    assert set(values(sharded, "weight", "key", "row", "`a.b`")) == {
        ("weight", "key", "row", "a.b")
    }


def test_written_shards_contain_documents_in_order(spark, numbered, tmp_path):
    write_shards(
        numbered(["abc"] * 6).orderBy(desc("doc_id")), str(tmp_path / "out"), 3
    )
    written = spark.read.parquet(str(tmp_path / "out"))
    assert values(written, "shard", "slot", "doc_id") == [
        (n // 2, n % 2, n) for n in range(6)
    ]


def test_empty_corpus_produces_empty_manifest(spark, empty_corpus):
    assert shard_manifest(spark, empty_corpus).isEmpty()


def test_rejects_invalid_shard_count(numbered):
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(numbered([]), n_shards=0)
