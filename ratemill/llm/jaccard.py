"""Exact similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Tokens are
64-bit shingle hashes, and documents with identical token sets collapse into one *node*.

1. Similar nodes are assigned to *buckets* (the ``family`` column), split into size-limited *groups*.
2. Each group is stored with the union of its tokens, which is its column of the matrix.
3. A node's overlap with that union is an upper bound on its overlap with any member, so members
   are compared only with the nodes that this bound does not prune.

The matrix is sparse, and only rows for *prefix* tokens are indexed. A prefix holds enough of a
set's rarest tokens that similar sets must share a minimum number of them. This prefix filter
prunes candidates before any groups are joined.

Counting links compares every pair of groups in a bucket. If only connected components are needed,
each group in a large bucket is first compared with one other, along a tree. Large components then
become *resolved* buckets, whose groups are still compared with other buckets but not each other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from ratemill.llm.corpus import Corpus, digest, null_to_empty, encode_utf8
from ratemill.llm.shingles import compute_shingle_rarity, shingle_set
from ratemill.llm.tasks import make_arrow_udf, save, share, workspace
from ratemill.llm.token_groups import GROUP, TokenGroup, summarize_links
from ratemill.operators.components import component_roots
from ratemill.operators.spread import ensure_parallelism

# Prefixes are sized so that similar sets share this many prefix tokens, plus this fraction of the
# tokens they may differ by. Chance overlap or a single common passage falls below that threshold.
SHARED_PREFIX_TOKENS = 4
SHARED_PREFIX_PORTION = 1 / 3
MAX_GROUP_NODES = 1024
MAX_GROUP_TEXT_BYTES = 3 << 20
# Replaces ``n_nodes`` in a resolved bucket's key, so that it sorts after all unresolved buckets.
_RESOLVED_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity required to link two texts."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def prefix_rule(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and its minimum prefix overlap with any linked set."""
        min_overlap = -(-size * self.min_percent // 100)
        max_missing = size - min_overlap
        min_prefix_overlap = min(
            SHARED_PREFIX_TOKENS + int(SHARED_PREFIX_PORTION * max_missing), min_overlap
        )
        return max_missing + min_prefix_overlap, min_prefix_overlap


def _row_key(documents: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` into a composite join key."""
    doc_id = null_to_empty(documents["doc_id"].cast("string"))
    return digest(concat_ws(" ", doc_id, null_to_empty(documents["text"])))


def _build_shingle_profiles(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each row's shingle set digest, size, prefix and minimum prefix overlap (``needs``)."""
    spark = documents.sparkSession
    rarity = share(spark, compute_shingle_rarity(documents, config.shingle_words))

    def build_profile(text: bytes) -> tuple:
        tokens = rarity.value.ranked(text)
        prefix_length, min_prefix_overlap = config.prefix_rule(len(tokens))
        return (
            xxh3_128_digest(tokens.tobytes()),
            len(tokens),
            min_prefix_overlap,
            tokens[:prefix_length],
        )

    schema = "set_key binary, size bigint, needs int, prefix array<bigint>"
    profiled = documents.select(
        "doc_id",
        _row_key(documents).alias("row_key"),
        length(encode_utf8()).alias("n_bytes"),
        make_arrow_udf(spark, build_profile, schema)(encode_utf8()).alias("profile"),
    )
    return profiled.select("doc_id", "row_key", "n_bytes", "profile.*")


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set. Duplicates are counted before the shuffle."""
    return (
        profiles.filter("size > 0")
        .groupBy("set_key", "size", "needs")
        .agg(
            count("*").alias("copies"),
            F.min("row_key").alias("row_key"),
            F.max("n_bytes").alias("n_bytes"),
            first("prefix").alias("prefix"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_postings(nodes: DataFrame) -> DataFrame:
    """Return the postings of prefix tokens shared by multiple nodes, with their node counts."""
    postings = nodes.select("node", "needs", explode("prefix").alias("token"))
    shared_tokens = (
        postings.groupBy("token").agg(count("*").alias("n_nodes")).filter("n_nodes > 1")
    )
    return postings.join(save(shared_tokens), "token")


def _assign_buckets(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each candidate node to the bucket (``family``) of its most frequent prefix token.

    A frequent token then co-locates its nodes instead of generating many bucket pairs.
    """
    assignments = postings.groupBy("node", "needs").agg(
        F.max(struct("n_nodes", "token")).alias("family"), count("*").alias("n_shared")
    )
    candidates = assignments.filter("n_shared >= needs").select("node", "family")
    return candidates.join(nodes.select("node", "row_key", "n_bytes", "copies"), "node")


def _with_n_parts(nodes: DataFrame, key: str, group_nodes: int) -> DataFrame:
    """Add ``n_parts``, the number of groups needed per ``key``, or null if one is enough."""
    load_factor = greatest(
        count("*") / group_nodes, F.sum("n_bytes") / MAX_GROUP_TEXT_BYTES
    )
    part_counts = (
        nodes.groupBy(key).agg(ceil(load_factor).alias("n_parts")).filter("n_parts > 1")
    )
    return nodes.join(save(part_counts), key, "left")


def _assign_bucket_parts(buckets: DataFrame, group_nodes: int) -> DataFrame:
    """Add ``part``, each node's hash partition within its bucket."""
    part = zeroifnull(pmod(xxhash64("row_key"), col("n_parts")))
    return _with_n_parts(buckets, "family", group_nodes).withColumn("part", part)


def _build_shingle_groups(
    documents: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build groups by re-shingling one text per member, which is cheaper than storing all sets."""

    def build_group(records: list[dict]) -> tuple:
        nodes, copies = (
            [record[name] for record in records] for name in ("node", "copies")
        )
        shingle_sets = [
            shingle_set(record["text"], shingle_words) for record in records
        ]
        return TokenGroup.stored(nodes, copies, shingle_sets)

    texts = documents.select(
        _row_key(documents).alias("row_key"), encode_utf8().alias("text")
    )
    grouped_texts = (
        texts.join(members, "row_key")
        .groupBy("family", "part")
        .agg(collect_set(struct("node", "copies", "text")).alias("texts"))
    )
    group = make_arrow_udf(documents.sparkSession, build_group, GROUP)("texts")
    return grouped_texts.select("family", "part", group.alias("group"))


def _find_candidate_buckets(
    postings: DataFrame, members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find the buckets each group must probe: its own, and any where a node passes the prefix filter.

    The lower-keyed bucket probes the higher, so a large group is not shuffled to many small ones.
    """
    bucketed_postings = save(
        postings.join(members.select("node", "family", "part"), "node")
    )
    matrix = bucketed_postings.select(
        "token", col("family").alias("other_family")
    ).distinct()
    candidates = (
        bucketed_postings.join(save(matrix), "token")
        .filter("family < other_family")
        .groupBy("node", "needs", "family", "part", "other_family")
        .count()
        .filter("count >= needs")
        .select("family", "part", "other_family")
        .distinct()
    )
    unresolved = groups.filter(f"part > 0 AND family.n_nodes < {_RESOLVED_SENTINEL}")
    return candidates.union(unresolved.select("family", "part", "family"))


def _pair_with_one_group(askers: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each probing group with one group per target bucket. Intra-bucket pairs form a tree."""
    group_counts = groups.groupBy(col("family").alias("other_family")).count()
    return askers.join(group_counts, "other_family").selectExpr(
        "family", "part", "other_family", "(part DIV 2) % count AS other_part"
    )


def _pair_with_all_groups(askers: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each probing group with all other groups in the target bucket, once per pair."""
    groups_by_bucket = groups.groupBy(col("family").alias("other_family"))
    return (
        askers.join(
            groups_by_bucket.agg(collect_list("part").alias("other_parts")),
            "other_family",
        )
        .repartition("family", "part")
        .select(
            "family", "part", "other_family", explode("other_parts").alias("other_part")
        )
        .filter("family < other_family OR part > other_part")
    )


def _links(candidates: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Return connected (``node``, ``reached``) pairs with partial ``n_links`` counts for ``node``."""

    def compare_groups(probe_group: dict, target_group: dict) -> list[tuple]:
        return summarize_links(
            TokenGroup.load(probe_group), TokenGroup.load(target_group), min_percent
        )

    return_type = "array<struct<node:bigint,reached:bigint,n_links:bigint>>"
    compare_udf = make_arrow_udf(groups.sparkSession, compare_groups, return_type)
    other_groups = groups.toDF("other_family", "other_part", "other_group")
    pairs = candidates.join(groups, ["family", "part"]).join(
        other_groups, other_groups.columns[:2]
    )
    intra_group = groups.select(inline(compare_udf("group", "group")))
    inter_group = pairs.select(inline(compare_udf("group", "other_group")))
    return (
        intra_group.union(inter_group)
        .groupBy("node", "reached")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _rebucket_large_components(
    buckets: DataFrame, links: DataFrame, group_nodes: int
) -> DataFrame:
    """Move each connected component too large for one group into its own resolved bucket."""
    roots = component_roots(links.select("node", "reached"))
    with_roots = buckets.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    resolved_key = struct(
        lit(_RESOLVED_SENTINEL).alias("n_nodes"), col("root").alias("token")
    )
    bucket_key = when(col("n_parts").isNotNull(), resolved_key).otherwise(col("family"))
    with_part_counts = _with_n_parts(with_roots, "root", group_nodes)
    return with_part_counts.withColumn("family", bucket_key).select(buckets.columns)


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each shingle set's component ``root`` and the ``n_links`` of each row with that set."""
    roots = component_roots(links.select("node", "reached"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    return joined.select(
        "set_key",
        coalesce("root", "node").alias("root"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )


def _assign_components(
    documents: DataFrame, config: SimilarityConfig, group_nodes: int, count_links: bool
) -> DataFrame:
    def find_links(
        members: DataFrame, pair_groups: Callable[..., DataFrame]
    ) -> DataFrame:
        with workspace(documents.sparkSession) as materialize_temp:
            groups = materialize_temp(
                _build_shingle_groups(documents, members, config.shingle_words)
            )
            candidates = pair_groups(
                _find_candidate_buckets(postings, members, groups), groups
            )
            return materialize(_links(candidates, groups, config.min_percent))

    with workspace(documents.sparkSession) as materialize:
        profiles = materialize(_build_shingle_profiles(documents, config))
        nodes = materialize(_build_nodes(profiles))
        postings = materialize(_find_shared_postings(nodes))
        buckets = materialize(_assign_buckets(postings, nodes))
        members = _assign_bucket_parts(buckets, group_nodes)
        if count_links:
            links = find_links(members, _pair_with_all_groups)
        else:
            tree_links = find_links(
                materialize(members.filter("n_parts > 1")), _pair_with_one_group
            )
            members = _assign_bucket_parts(
                materialize(
                    _rebucket_large_components(buckets, tree_links, group_nodes)
                ),
                group_nodes,
            )
            links = tree_links.union(find_links(members, _pair_with_all_groups))
        components = save(
            profiles.drop("prefix").join(
                _summarize_components(nodes, links), "set_key", "left"
            )
        )

    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key")
    representatives = save(
        components.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return components.join(representatives, "root", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("first.row_key", "row_key").alias("first_row_key"),
    )


def jaccard_components(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    group_nodes: int = MAX_GROUP_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the lowest id in the row's connected component, and ``n_links`` is the number
    of other rows it links to. Text that is null or has no words has no links. Repeated rows count as
    ordinary duplicates, and a shared id does not create a link. Rows with a null id can link but never
    supply a component's id. Other columns are ignored, and ``group_nodes`` does not affect the result.

    With ``count_links=False``, ``n_links`` is omitted. The components are the same, but a large
    cluster of near-duplicates takes linear rather than quadratic time.
    """
    components = _assign_components(documents, config, group_nodes, count_links).drop(
        "first_row_key"
    )
    return components if count_links else components.drop("n_links")


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, choosing the lowest id.

    All columns are preserved. Rows without words are deduplicated by id and text only.
    """
    components = _assign_components(
        documents, config, MAX_GROUP_NODES, count_links=False
    )
    representative_keys = save(components.select("first_row_key").distinct())
    keyed = documents.select(
        struct("*").alias("row"), _row_key(documents).alias("first_row_key")
    )
    deduplicated = keyed.join(
        representative_keys, "first_row_key", "semi"
    ).dropDuplicates(["first_row_key"])
    return deduplicated.select("row.*")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    documents = ensure_parallelism(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return jaccard_components(
        documents, SimilarityConfig(shingle_words=3, min_percent=90)
    )
