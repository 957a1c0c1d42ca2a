"""Group near-duplicate documents using MinHash LSH and exact Jaccard verification.

Comparing all pairs in a bucket would be quadratic for a large group of duplicates, or for unrelated texts that share
one passage. Instead:

1. Documents with identical shingle sets are deduplicated to one representative, their *node*.
2. Every node in a bucket is verified against a single pivot, which connects most near-duplicates in linear time.
3. A bucket is resolved if its non-pivot nodes are now connected. For nodes in unresolved buckets, an exact prefix
   filter on their rarest shingles yields the few cross-component pairs that could still match, and those are verified
   too. Bucket sizes are not capped, so no match found by LSH is lost.

Every step is staged in the shared directory. Joins read staged tables so adaptive query execution can split skewed keys.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.columns import pack_row_struct
from leadloom.llm.minhash import SimilarityConfig, shingle_documents, sketch_documents
from leadloom.llm.tables import read_corpus_table
from leadloom.operators.components import connected_components
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, stage_result

# Maximum number of 64-bit words in the prefilter bitmap, which limits its broadcast to 16 MB of data.
_BITMAP_WORDS = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Null texts and
    texts without words have no shingles and match nothing, not even each other. Long texts are compared in full. Each
    input row produces one output row. Rows with the same id share the matches of all their texts, and rows with a null
    id are kept and have no component. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return stage_result(
        documents.sparkSession, partial(_group_near_duplicates, texts, similarity)
    )


def _group_near_duplicates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = stage(sketch_documents(texts, similarity))
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_fingerprint = sketches.filter(is_matchable).groupBy("fingerprint")
    nodes = stage(
        by_fingerprint.agg(
            F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    members = _get_shared_bucket_members(nodes)
    candidate_ids = members.select(F.explode(F.array("node", "pivot")).alias("doc_id"))
    sets = stage(
        shingle_documents(
            _filter_by_doc_ids(texts, candidate_ids), similarity
        ).withColumnRenamed("doc_id", "node")
    )
    pivot_edges = _verified(
        members.select(F.col("node").alias("a"), F.col("pivot").alias("b")),
        sets,
        similarity,
    )
    unresolved = _find_unresolved_nodes(members, connected_components(pivot_edges))
    extra_edges = _verified(
        _generate_candidate_pairs(sets.join(unresolved, "node"), similarity),
        sets,
        similarity,
    )

    components = connected_components(pivot_edges.union(extra_edges))
    min_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels = nodes.join(components.join(min_ids, "component"), "node", "left")
    labels = stage(
        labels.select("fingerprint", F.coalesce("smallest", "node").alias("smallest"))
    )
    component_id = F.when(is_matchable, F.col("smallest")).otherwise(F.col("doc_id"))
    groups = sketches.join(labels, "fingerprint", "left").withColumn(
        "component_id", component_id
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("component_id", "doc_id").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with that id and identical text are deduplicated to one. Rows with a null id are always kept.
    """
    by_id = (
        near_duplicate_groups(documents, similarity)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
    )
    flagged_ids = stage(
        by_id.count().filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    packed = documents.select(F.col("doc_id").cast("bigint"), pack_row_struct())
    deduplicated = lookup_join(packed, flagged_ids, ["doc_id"], "left_anti")
    if not (duplicate_ids := flagged_ids.filter("kept")).isEmpty():
        duplicates = _filter_by_doc_ids(packed, duplicate_ids).withColumn(
            "digest", F.sha2("row.text", 256)
        )
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicates.groupBy("doc_id", "digest").agg(canonical_row).drop("digest")
        )
    return deduplicated.select("row.*")


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`, `pivot`) for every non-pivot node in each bucket with multiple nodes.

    The pivot is the node with the most collisions across all its bands. In a group of edited copies, this is the least
    edited one, so most of the group's buckets have the same pivot.
    """
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    by_node = (
        _prefilter_by_key(memberships, shared_buckets, "bucket")
        .join(shared_buckets, "bucket")
        .groupBy("node")
    )
    collision_counts = by_node.agg(
        F.sum("count").alias("met"), F.collect_list("bucket").alias("buckets")
    )
    members = stage(
        collision_counts.select("node", "met", F.explode("buckets").alias("bucket"))
    )
    pivots = stage(
        members.groupBy("bucket").agg(
            F.max_by("node", F.struct("met", "node")).alias("pivot")
        )
    )
    return stage(
        members.drop("met")
        .join(pivots, "bucket")
        .filter(F.col("node") != F.col("pivot"))
    )


def _prefilter_by_key(df: DataFrame, join_keys: DataFrame, key: str) -> DataFrame:
    """Use a broadcast bitmap to drop most rows whose key is not in `join_keys` before a join shuffles them.

    False positives are possible, but matching rows are never dropped.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS)).alias(
        "word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = join_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "word")
    return joined.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def _filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    distinct_ids = stage(doc_ids.select("doc_id").distinct())
    return _prefilter_by_key(df, distinct_ids, "doc_id").join(
        distinct_ids, "doc_id", "left_semi"
    )


def _meets_jaccard_threshold(
    similarity: SimilarityConfig, intersection_size: Column, union_size: Column
) -> Column:
    threshold = Fraction(str(similarity.threshold))
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold. `b` may be skewed."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(
            sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
            ),
            side,
        )
    total_size = F.size("set_a").cast("bigint") + F.size("set_b")
    overlap_array = F.array(F.size(F.array_intersect("set_a", "set_b")).cast("bigint"))
    return stage(
        pairs.filter(
            F.exists(
                overlap_array,
                lambda overlap: _meets_jaccard_threshold(
                    similarity, overlap, total_size - overlap
                ),
            )
        )["a", "b"]
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for buckets whose non-pivot nodes, not yet compared, span multiple components."""
    labelled = members.join(components, "node", "left")
    labelled = stage(
        labelled.select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    bucket_status = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("unsettled")
    )
    return stage(
        labelled.join(stage(bucket_status.filter("unsettled")), "bucket")
        .select("node", "component")
        .distinct()
    )


def _get_prefix_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a matching set.

    `rarer` counts the set's shingles that come earlier in frequency order. Those lie outside the intersection, so the
    Jaccard threshold limits how many there can be.
    """
    id_cols = ["node", "fingerprint", "component"]
    occurrences = sets.select(
        *id_cols,
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = stage(
        occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    by_rarity = F.sort_array(F.collect_set(F.struct("count", "shingle")))[
        "shingle"
    ].alias("by_rarity")
    sorted_sets = (
        occurrences.join(shared_shingles, "shingle")
        .groupBy(*id_cols, "size")
        .agg(by_rarity)
    )
    size = F.col("size").cast("bigint")
    num_unshared = (F.col("size") - F.size("by_rarity")).alias("own")
    ranked = sorted_sets.select(
        "node",
        "component",
        size,
        num_unshared,
        F.posexplode("by_rarity").alias("place", "shingle"),
    )
    ranked = ranked.select(
        "shingle",
        "node",
        "component",
        "size",
        (F.col("own") + F.col("place")).alias("rarer"),
    )
    return stage(
        ranked.filter(_meets_jaccard_threshold(similarity, size - F.col("rarer"), size))
    )


def _generate_candidate_pairs(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component pairs (`a`, `b`) that pass the PPJoin prefix and positional filters.

    For each shingle, the component with the most sets is left out of the probe side, so its nodes are never paired with
    each other. The filters depend only on a set's `size` and `rarer`, so they run once per distinct combination. Cost
    therefore scales with the number of passing pairs, not quadratically with the number of sets sharing a shingle.
    """
    prefixes = _get_prefix_shingles(sets, similarity)
    counts_by_shingle = (
        prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    )
    largest_component = F.max_by("component", F.struct("count", "component")).alias(
        "main"
    )
    shared_shingles = stage(
        counts_by_shingle.agg(
            largest_component, F.count("*").alias("components")
        ).filter(F.col("components") > 1)
    )
    prefixes = stage(
        prefixes.join(shared_shingles, "shingle").withColumn(
            "probes", F.col("component") != F.col("main")
        )
    )

    profile_cols = ["shingle", "size", "rarer"]
    probe_cols = ["shingle", "probe_size", "probe_rarer"]
    profiles = prefixes.groupBy(*profile_cols).agg(F.max("probes").alias("probes"))
    max_overlap = F.least(
        F.col("size") - F.col("rarer"), F.col("probe_size") - F.col("probe_rarer")
    )
    is_candidate = _meets_jaccard_threshold(
        similarity, max_overlap, F.col("size") + F.col("probe_size") - max_overlap
    )
    probe_profiles = profiles.filter("probes").select(*profile_cols).toDF(*probe_cols)
    candidate_profiles = (
        profiles.select(*profile_cols)
        .join(probe_profiles, "shingle")
        .filter(is_candidate)
    )

    probes = (
        prefixes.filter("probes")
        .select(*profile_cols, "node", "component")
        .toDF(*probe_cols, "b", "own_component")
    )
    pairs = lookup_join(
        prefixes, stage(probes.join(candidate_profiles, probe_cols)), profile_cols
    )
    is_canonical_pair = ~F.col("probes") | (F.col("component") > F.col("own_component"))
    return pairs.filter(is_canonical_pair).select(F.col("node").alias("a"), "b")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by a Jaccard similarity of at least 85% on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=Fraction(85, 100))
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )
