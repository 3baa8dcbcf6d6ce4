"""Find members that co-occur in multiple groups without generating all pairs in large groups.

Two lossless filters prune large groups before candidate pairs are generated:

* Prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning",
  2006). Members that share k groups must share one that is outside the k - 1 largest groups (the
  suffix) of each. Suffix groups therefore generate no candidates and are only checked for pairs
  found elsewhere. This handles a few very large groups.
* Signatures (Deng et al., "Overlap Set Similarity Joins with Theoretical Guarantees", 2018). For a
  member with few groups, enumerating its pairs of groups (signatures) is cheaper than joining it to
  their members. Two such members are only joined in groups where both have a non-unique signature.
  This handles many groups with incidental overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    stack,
    when,
    xxhash64,
)

from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup
from fillbook.operators.ranking import top_n_per_group
from fillbook.sources.scratch import materialize, materialize_with_metrics

_PRESENCE_COLUMNS = ["member", "occasion"]

# Members in more groups than this are always joined directly, which bounds the signature count per member.
_MAX_SIGNATURE_OCCASIONS = 1_000


def find_cooccurrences(
    df: DataFrame, min_overlap: int, crowd_size: int = 64
) -> DataFrame:
    """Return ``(a, b, occasion)`` rows with ``a < b``, given rows mapping a ``member`` to a group (``occasion``).

    Each pair sharing at least ``min_overlap`` groups appears exactly once per shared group. Pairs
    sharing fewer may also appear, so the caller must filter by count. Pruning is skipped if no
    group has more than ``crowd_size`` members.
    """
    if min_overlap < 2:
        raise ValueError("meeting repeatedly takes at least two occasions")
    deduplicated = df.select(_PRESENCE_COLUMNS).distinct()
    group_sizes = (
        deduplicated.groupBy("occasion")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    memberships, metrics = materialize_with_metrics(
        lookup(deduplicated, group_sizes, "occasion", "inner"), largest=F.max("crowd")
    )
    if (metrics["largest"] or 0) <= crowd_size:
        return _self_join_on_occasion(memberships, crowd_size)

    large_groups = memberships.filter(col("crowd") > crowd_size)
    largest_first = [desc("crowd"), desc("occasion")]
    largest_per_member = top_n_per_group(
        large_groups, ["member"], largest_first, min_overlap - 1, "place"
    )
    suffixes = materialize(largest_per_member.drop("crowd"))
    prefix_matches = materialize(
        _find_candidate_pairs(
            lookup(memberships, suffixes, _PRESENCE_COLUMNS), crowd_size
        )
    )

    pairs = prefix_matches.select("a", "b").distinct()
    directed_pairs = pairs.select(
        "a", "b", stack(lit(2), "a", "b", "b", "a").alias("member", "partner")
    )
    suffix_candidates = directed_pairs.join(suffixes, "member").select(
        "a", "b", col("partner").alias("member"), "occasion"
    )
    suffix_matches = (
        lookup(suffix_candidates, large_groups, _PRESENCE_COLUMNS, "left_semi")
        .select("a", "b", "occasion")
        .distinct()
    )
    return union_all([prefix_matches, suffix_matches])


def _find_candidate_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return co-occurrences among prefix rows (null ``place``), excluding those pruned by signature filtering."""
    in_prefix = isnull("place")
    num_groups = count("*")
    is_cheaper = num_groups * (num_groups - 1) < F.sum(
        when(in_prefix, col("crowd") - 1)
    )
    strategies = memberships.groupBy("member").agg(
        when(num_groups <= _MAX_SIGNATURE_OCCASIONS, is_cheaper).alias("signs")
    )
    memberships = materialize(
        lookup(memberships, strategies, "member").fillna({"signs": False})
    )

    signature_rows = memberships.filter("signs")
    direct_rows = memberships.filter(~col("signs") & in_prefix)
    shared_rows = materialize(
        signature_rows.filter(in_prefix).join(
            _filter_by_shared_signatures(signature_rows), _PRESENCE_COLUMNS, "left_semi"
        )
    )
    mixed_pairs = _join_on_occasion(
        signature_rows.filter(in_prefix), direct_rows, block_size
    ).select(least("a", "b").alias("a"), greatest("a", "b").alias("b"), "occasion")
    return union_all(
        [
            _self_join_on_occasion(shared_rows, block_size),
            _self_join_on_occasion(direct_rows, block_size),
            mixed_pairs,
        ]
    )


def _filter_by_shared_signatures(memberships: DataFrame) -> DataFrame:
    """Return the memberships that belong to a signature (pair of groups) shared by multiple members."""
    first, second = (
        memberships.select("member", col("occasion").alias(name))
        for name in ("first", "second")
    )
    signatures = first.join(second, "member").filter(col("first") < col("second"))
    shared_signatures = (
        signatures.groupBy("first", "second").count().filter(col("count") > 1)
    )
    matched = lookup(signatures, shared_signatures, ["first", "second"], "left_semi")
    return matched.select("member", explode(array("first", "second")).alias("occasion"))


def _self_join_on_occasion(memberships: DataFrame, block_size: int) -> DataFrame:
    return _join_on_occasion(memberships, memberships, block_size).filter(
        col("a") < col("b")
    )


def _join_on_occasion(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    """Join members on ``occasion``, salting the join key to distribute large groups across tasks."""
    num_blocks = ceil(col("crowd") / block_size)
    salt = pmod(xxhash64("member"), num_blocks)
    all_salts = explode(sequence(lit(0), num_blocks - 1))
    salted = left.select(col("member").alias("a"), "occasion", salt.alias("block"))
    replicated = right.select(
        col("member").alias("b"), "occasion", all_salts.alias("block")
    )
    return salted.join(replicated, ["occasion", "block"]).select("a", "b", "occasion")
