"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one shingle set. Prune sets that share too few shingles with the rest of the
   corpus to reach the threshold.
2. Partition the remaining sets into blocks by a min-hash of their shared shingles, which co-locates most matches.
   Split blocks that are skewed by a large group.
3. Count the corpus-wide postings of each pigeonhole signature. Select the cheapest probes for each set and verify it
   against the candidates in its own block.
4. Route each set to the other blocks that index one of its probes and verify it there.

Candidate pairs are never materialized as rows. Shingles are compared as 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from fillbook.llm.corpus import (
    join_lookup,
    digest,
    select_doc_columns,
    compute_partition_counts,
    row_key,
    store,
    exclude_rows,
)
from fillbook.llm.exchange import (
    COUNT_REQUEST_SCHEMA,
    aggregate_count_requests,
    bucket_count,
)
from fillbook.llm.jaccard_tasks import (
    SET_OVERHEAD,
    JoinTasks,
    add_tallies,
    count_shared_shingles,
)
from fillbook.llm.pigeonhole import JaccardThreshold
from fillbook.operators.frames import union_all
from fillbook.operators.graph import connected_components
from fillbook.operators.joins import lookup

_SIGNATURES_PER_SHINGLE = 4
_BLOCK_SHINGLES = 150_000
_EARLY_VISITS = 8
_SET_SCHEMA = "block long, node long, size long, shared long, shingles binary, local_group long, probes binary"
_SET_COLUMNS = [field.split()[0] for field in _SET_SCHEMA.split(", ")]
_LINKS_SCHEMA = "partners array<long>, overlaps array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum ID in its connected component).

    Shingles are a document's distinct ``width``-word n-grams with A-Z lowercased, or its whole text if it is shorter.
    Two documents are linked if their Jaccard similarity is at least ``percent``. Long texts are not truncated, and
    null or blank texts never match. Matching uses only the text: duplicate rows are preserved, and a null ID is
    matched but never chosen as the minimum. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    labelled = _JaccardJoin(
        JoinTasks(width, JaccardThreshold(percent)), block_shingles
    ).labelled_rows(docs)
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return lookup(labelled, component_ids, "label").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum ID in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null IDs sort last, and a hash breaks ties between texts with the same ID. Duplicate rows are reduced to one.
    """
    labelled = _JaccardJoin(JoinTasks(width, JaccardThreshold(percent))).labelled_rows(
        docs
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    canonical_keys = labelled.groupBy("label").agg(
        F.min(sort_key)["row_key"].alias("winner")
    )
    duplicates = lookup(
        labelled.groupBy("label", "row_key").count(), canonical_keys, "label"
    ).select("row_key", (col("row_key") == col("winner")).alias("stays"), "count")
    duplicates, n_repeated = store(
        duplicates.filter("not stays or count > 1"), col("stays").cast("int")
    )
    unique_docs = exclude_rows(docs, duplicates)
    if not n_repeated:
        return unique_docs
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    repeated_docs = join_lookup(
        keyed_docs, duplicates.filter("stays"), n_repeated, "row_key", "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["row_key"]).select("row.*"))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct texts.

    Each text is identified by its minimum ID. A group of n near duplicates yields up to n * n / 2 pairs, so prefer
    :func:`find_near_duplicate_groups` when group membership is enough.
    """
    return _JaccardJoin(
        JoinTasks(width, JaccardThreshold(percent), wants_all_links=True),
        block_shingles,
    ).pairs(docs)


@dataclass(frozen=True)
class _JaccardJoin:
    """Driver-side orchestration of the join's Spark jobs."""

    tasks: JoinTasks
    block_shingles: int = _BLOCK_SHINGLES

    def labelled_rows(self, docs: DataFrame) -> DataFrame:
        """Return each row with a ``label`` that uniquely identifies its connected component."""
        doc_stats, sets, local_matches = self._prepare(docs)
        # Probe a few blocks per group first. This connects clusters spanning many blocks and prunes most later routes.
        is_early = (
            dense_rank().over(Window.partitionBy("local_group").orderBy("block"))
            <= _EARLY_VISITS
        )
        routes, n_deferred = store(
            self._routes(local_matches).withColumn("is_early", is_early),
            expr("int(not is_early)"),
        )
        links = self._visit(local_matches, routes.filter("is_early")).select("a", "b")
        roots = _find_component_roots(links)
        if n_deferred:
            deferred_routes = routes.filter("not is_early").withColumn(
                "visitor", col("local_group")
            )
            deferred_routes = _map_to_component_roots(
                _map_to_component_roots(deferred_routes, "visitor", roots),
                "holder",
                roots,
            )
            pending_routes, n_deferred = store(
                deferred_routes.filter("not visitor <=> holder")
            )
            roots = (
                _find_component_roots(
                    links.union(
                        self._visit(local_matches, pending_routes).select("a", "b")
                    )
                )
                if n_deferred
                else roots
            )
        nodes = _map_to_component_roots(
            local_matches.select("node", "local_group"), "local_group", roots
        )
        labels = sets.select("text_key", "node").join(nodes, "node")
        fallback_label = when(col("n_shingles") > 0, col("text_key")).otherwise(
            concat(lit(b"-"), "row_key")
        )
        label = coalesce(
            col("local_group").cast("string").cast("binary"), fallback_label
        )
        labelled = lookup(doc_stats, labels, "text_key").withColumn("label", label)
        return store(labelled.select("doc_id", "n_shingles", "row_key", "label"))[0]

    def pairs(self, docs: DataFrame) -> DataFrame:
        _, sets, local_matches = self._prepare(docs)
        cross_block_links = self._visit(
            local_matches, store(self._routes(local_matches))[0]
        )
        links = union_all([_explode_links(local_matches), cross_block_links])
        for side in "ab":
            endpoints = sets.select(
                col("node").alias(side),
                struct("first_id", "size").alias(f"text_{side}"),
            )
            links = lookup(links, endpoints, side, "inner")
        jaccard = col("overlap") / (
            col("text_a.size") + col("text_b.size") - col("overlap")
        )
        ids = array_sort(array("text_a.first_id", "text_b.first_id"))
        return links.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), jaccard.alias("jaccard")
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-row keys and shingle counts, the candidate sets, and those sets with their in-block matches."""
        tasks = self.tasks
        texts = select_doc_columns(docs).withColumn(
            "text_key", digest(coalesce("text", lit("")))
        )
        schema = "doc_id long, text_key binary, row_key binary, n_shingles long"
        shingle_counts = texts.withColumn("row_key", row_key()).mapInArrow(
            tasks.measure, schema
        )
        doc_stats, total_size = store(shingle_counts, col("n_shingles"))
        sets, total_size = self._hopeful_sets(
            texts, doc_stats, bucket_count(total_size)
        )
        n_buckets = bucket_count(total_size * _SIGNATURES_PER_SHINGLE)
        blocks = self._in_blocks(sets, total_size)
        requests = blocks.groupBy("block").applyInArrow(
            lambda block: tasks.ask_postings(block, n_buckets), COUNT_REQUEST_SCHEMA
        )
        responses, _ = store(aggregate_count_requests(requests))
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        schema = f"{_SET_SCHEMA}, wanted array<long>, held array<long>, {_LINKS_SCHEMA}"
        local_matches, _ = store(
            cogrouped.applyInArrow(
                lambda block, responses: tasks.match_at_home(block, responses), schema
            )
        )
        return doc_stats, sets, local_matches

    def _hopeful_sets(
        self, texts: DataFrame, doc_stats: DataFrame, n_buckets: int
    ) -> tuple[DataFrame, int]:
        """Return the sets of distinct texts with enough shared shingles to possibly match, and their total weight."""
        tasks = self.tasks
        text_stats = doc_stats.groupBy("text_key", col("n_shingles").alias("size"))
        text_stats = text_stats.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("rows")
        )
        duplicate_keys, n_rows = store(
            text_stats.filter("rows > 1").select("text_key", "first_id")
        )
        canonical_texts = join_lookup(
            texts, duplicate_keys, n_rows, "text_key", "left"
        ).filter("first_id is null or doc_id = first_id")
        schema = "bucket long, tallies binary"
        bucketed = canonical_texts.select("text_key", "text").mapInArrow(
            lambda batches: tasks.deal_shingles(batches, n_buckets),
            f"{schema}, prints binary, places binary, base long",
        )
        partial_counts = bucketed.groupBy("bucket").applyInArrow(
            lambda bucket: count_shared_shingles(bucket, n_buckets), schema
        )
        totals = partial_counts.groupBy("bucket").applyInArrow(
            add_tallies, "owner binary, shared long, top long"
        )
        shared_counts = totals.groupBy("owner").agg(
            F.max("shared").alias("shared"), F.max("top").alias("top")
        )
        candidates, n_rows = store(
            text_stats.join(shared_counts, substring("text_key", 1, 8) == col("owner"))
            .filter(
                (col("size") > 0)
                & (100 * col("shared") >= tasks.threshold.percent * col("size"))
            )
            .select(
                "text_key",
                "first_id",
                "size",
                "top",
                least("shared", "size").alias("shared"),
            )
        )
        candidate_texts = (
            join_lookup(texts, candidates, n_rows, "text_key", "inner")
            .filter("doc_id <=> first_id")
            .drop("doc_id")
            .distinct()
        )
        schema = "text_key binary, first_id long, size long, top long, shared long, shingles binary"
        sets = candidate_texts.mapInArrow(tasks.shingle, schema).withColumn(
            "node", monotonically_increasing_id()
        )
        return store(sets, col("size") + SET_OVERHEAD)

    def _in_blocks(self, sets: DataFrame, total_size: int) -> DataFrame:
        n_cells = total_size // self.block_shingles + 1
        sets_with_cell = sets.withColumn("cell", pmod(xxhash64("top"), lit(n_cells)))
        partition_counts = compute_partition_counts(
            sets_with_cell, "cell", col("size") + SET_OVERHEAD, 2 * self.block_shingles
        )
        block_id = col("cell") + n_cells * pmod(xxhash64("text_key"), "parts")
        return join_lookup(
            sets_with_cell, partition_counts, n_cells, "cell", "inner"
        ).select(block_id.alias("block"), *_SET_COLUMNS[1:5])

    def _routes(self, local_matches: DataFrame) -> DataFrame:
        """Map each ``local_group`` to the other blocks that index its probe ``signatures``.

        ``holder`` is the group that indexes those signatures in the target block, or null if there are several.
        """
        probes = local_matches.select(
            "local_group",
            col("block").alias("home"),
            explode("wanted").alias("signature"),
        )
        postings = local_matches.select(
            "local_group", "block", explode("held").alias("signature")
        )
        unique_group = when(
            F.min("local_group") == F.max("local_group"), F.min("local_group")
        )
        signature_blocks = postings.groupBy("signature", "block").agg(
            unique_group.alias("holder")
        )
        routes = lookup(
            probes.distinct(),
            signature_blocks,
            "signature",
            "inner",
            also=col("block") != col("home"),
        )
        return routes.groupBy("local_group", "block", "holder").agg(
            collect_list("signature").alias("signatures")
        )

    def _visit(self, local_matches: DataFrame, routes: DataFrame) -> DataFrame:
        """Send each set to the blocks its own probes route to, and return the links found between local groups."""
        targets = routes.groupBy("local_group", "block").agg(
            flatten(collect_list("signatures")).alias("there")
        )
        has_matching_probe = arrays_overlap("wanted", "there")
        probe_side = lookup(
            local_matches.drop("block"),
            targets,
            "local_group",
            "inner",
            also=has_matching_probe,
        )
        build_side = local_matches.join(
            routes.select("block").distinct(), "block", "left_semi"
        )
        combined = union_all(
            [
                build_side.withColumn("resides", lit(True)),
                probe_side.withColumn("resides", lit(False)),
            ]
        )
        partitioned = combined.select(*_SET_COLUMNS, "resides").repartition("block")
        sorted_sets = partitioned.sortWithinPartitions("block", desc("resides"))
        matches = sorted_sets.mapInArrow(
            self.tasks.match_visitors, f"local_group long, {_LINKS_SCHEMA}"
        )
        return store(_explode_links(matches))[0]


def _explode_links(matches: DataFrame) -> DataFrame:
    links = inline(arrays_zip("partners", "overlaps")).alias("b", "overlap")
    return matches.select(col("local_group").alias("a"), links)


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("member", "leader")


def _map_to_component_roots(
    df: DataFrame, group_col: str, roots: DataFrame
) -> DataFrame:
    """Replace each local group ID in ``group_col`` with the root of its connected component."""
    joined = lookup(df, roots.withColumnRenamed("member", group_col), group_col)
    return joined.withColumn(group_col, coalesce("leader", group_col)).drop("leader")
