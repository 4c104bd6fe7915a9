"""Vulnerability co-occurrence and host similarity analysis."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_min,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from scanlake.functions.text import null_to_empty_array
from scanlake.operators.findings import build_host_profiles, get_host_vuln_pairs
from scanlake.operators.frames import skew_safe_join, salted_join, union_all
from scanlake.scratch import checkpoint, materialize

MIN_SHARED_HOSTS = 5
MIN_SIMILARITY = 0.8

_STRIPE_SIZE = 128

# Minimum set sizes at which distinct sets can reach MIN_SIMILARITY when they differ by one qid
# and by more than one qid, respectively.
_MIN_SIZE_FOR_ONE_DIFF = 4
_MIN_SIZE_FOR_MULTI_DIFF = 8
# The settings below only affect performance, never whether a peer is found.
_BANDS, _QIDS_PER_BAND = 24, 5
# Buckets with more sets than this are split further.
_BUCKET_SPLIT_FACTOR = 8
# A bucket's pairs are spread over a square grid of blocks. Once the grid reaches its maximum side
# length, the blocks grow instead.
_PAIRS_PER_BLOCK, _LONGEST_SIDE = 10_000, 64


def compute_vuln_cooccurrence(
    archive: DataFrame, min_hosts: int = MIN_SHARED_HOSTS
) -> DataFrame:
    """Return exact counts for the qid pairs that co-occur on at least ``min_hosts`` hosts.

    Four optimizations avoid producing one row per host and pair. Infrequent qids are filtered out
    first. Hosts with identical qids are grouped. Counts are partially aggregated before the
    shuffle. Finally, the ``min_hosts - 1`` hosts with the most qids, typically gateways, are
    excluded from pair generation: every qualifying pair also occurs on another host, so they only
    add to the counts of existing pairs.
    """
    host_vulns = checkpoint(get_host_vuln_pairs(archive))
    frequent_qids = host_vulns.groupBy("qid").agg(F.count("*").alias("hosts"))
    frequent_qids = frequent_qids.filter(col("hosts") >= min_hosts)
    profiles = checkpoint(
        build_host_profiles(host_vulns.join(frequent_qids, "qid", "left_semi"))
    )
    top_hosts = checkpoint(
        profiles.orderBy(F.size("qids").desc(), "ip").limit(min_hosts - 1)
    )

    top_host_qids = top_hosts.select("ip", explode("qids").alias("qid"))
    top_host_qids = top_host_qids.groupBy("qid").agg(collect_list("ip").alias("widest"))
    vulns = frequent_qids.join(top_host_qids, "qid", "left").select(
        "qid", "hosts", null_to_empty_array("widest")
    )
    shared_hosts = col("elsewhere") + F.size(array_intersect("widest_a", "widest_b"))
    jaccard = shared_hosts / (col("hosts_a") + col("hosts_b") - shared_hosts)
    return (
        _count_qid_pairs(
            profiles.join(broadcast(top_hosts.select("ip")), "ip", "left_anti")
        )
        .join(vulns.toDF("qid_a", "hosts_a", "widest_a"), "qid_a")
        .join(vulns.toDF("qid_b", "hosts_b", "widest_b"), "qid_b")
        .withColumns({"shared_hosts": shared_hosts, "jaccard": jaccard})
        .filter(col("shared_hosts") >= min_hosts)
        .select("qid_a", "qid_b", "shared_hosts", "hosts_a", "hosts_b", "jaccard")
    )


def _count_qid_pairs(profiles: DataFrame) -> DataFrame:
    """Count hosts per qid pair, splitting long profiles into stripes to spread them over tasks."""
    size = F.size("qids")
    stripes = profiles.withColumn(
        "start", explode(sequence(lit(1), size, lit(_STRIPE_SIZE)))
    )
    later_qids = F.slice("qids", col("start") + col("offset") + 1, size)
    return (
        stripes.groupBy("qids", "start")
        .count()
        .select(
            "*",
            posexplode(F.slice("qids", "start", _STRIPE_SIZE)).alias("offset", "qid_a"),
        )
        .select("qid_a", explode(later_qids).alias("qid_b"), "count")
        .groupBy("qid_a", "qid_b")
        .agg(F.sum("count").alias("elsewhere"))
    )


def find_similar_hosts(archive: DataFrame) -> DataFrame:
    """Find a ``peer`` for each host whose qids have an exact Jaccard ``similarity`` of 0.8 or more.

    Every host with such a peer gets a row, though not necessarily with its most similar peer.
    Identical sets and sets that differ by one qid are matched first; these are the only possible
    matches for sets of up to seven qids. Larger sets with more differences are matched by
    bucketing on their rarest qids.
    """
    profiles = checkpoint(build_host_profiles(get_host_vuln_pairs(archive)))
    sets = checkpoint(
        profiles.groupBy("qids").agg(
            F.min("ip").alias("first_ip"), F.max("ip").alias("last_ip")
        )
    )
    peer_ip = coalesce(nullif("first_ip", "ip"), "last_ip")
    duplicate_profiles = salted_join(
        profiles, sets.filter(~_is_single_host()), ["qids"], ["ip"]
    )
    exact_matches = duplicate_profiles.select("ip", peer_ip.alias("peer"))
    distinct_sets = sets.select(
        col("first_ip").alias("ip"), _is_single_host().alias("seeking"), "qids"
    )
    one_diff_matches = checkpoint(
        _select_best_peers(_find_peers_one_qid_apart(distinct_sets), distinct_sets)
    )
    large_sets = _sort_qids_by_frequency(
        distinct_sets.filter(F.size("qids") >= _MIN_SIZE_FOR_MULTI_DIFF)
    )
    multi_diff_matches = _find_remaining_peers(
        materialize(_update_unmatched_flags(large_sets, one_diff_matches), "sets")
    )
    return union_all(
        [
            exact_matches.withColumn("similarity", lit(1.0)),
            one_diff_matches,
            multi_diff_matches,
        ]
    )


def _is_single_host() -> Column:
    return col("first_ip") == col("last_ip")


def _select_best_peers(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the most similar candidate ``peer`` per ``ip``, if it reaches ``MIN_SIMILARITY``."""
    qids_by_ip = sets.select("ip", "qids")
    overlap = F.size(array_intersect("own", "other"))
    return (
        candidates.filter(col("ip") != col("peer"))
        .distinct()
        .join(qids_by_ip.toDF("ip", "own"), "ip")
        .join(qids_by_ip.toDF("peer", "other"), "peer")
        .withColumn("similarity", overlap / (F.size("own") + F.size("other") - overlap))
        .filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("ip")
        .agg(F.max(struct("similarity", "peer")).alias("best"))
        .select("ip", "best.peer", "best.similarity")
    )


def _toggle_qid_in_digest(digest: Column, qid: Column) -> Column:
    """Return the XOR digest of a set after adding or removing one qid."""
    return digest.bitwiseXOR(xxhash64(qid))


def _find_peers_one_qid_apart(sets: DataFrame) -> DataFrame:
    """Pair each unmatched set with a superset and a subset that differ by one qid, if they exist.

    Each set is bucketed by its own digest and by the digest of every subset with one qid removed.
    A bucket therefore holds one set and its supersets, so its smallest and largest members are
    enough to represent it.
    """
    digest = col("digest")
    bucket_keys = array_append(
        transform("qids", lambda qid: _toggle_qid_in_digest(digest, qid)), digest
    )
    members = (
        sets.filter(F.size("qids") >= _MIN_SIZE_FOR_ONE_DIFF)
        .withColumn(
            "digest", aggregate("qids", lit(0).cast("bigint"), _toggle_qid_in_digest)
        )
        .select(
            "ip",
            "seeking",
            F.size("qids").alias("size"),
            explode(bucket_keys).alias("bucket"),
        )
    )
    sort_key = struct("size", "ip")
    bucket_bounds = members.groupBy("bucket").agg(
        array(F.min(sort_key)["ip"], F.max(sort_key)["ip"]).alias("ends")
    )
    shared_buckets = materialize(
        bucket_bounds.filter(col("ends")[0] != col("ends")[1]), "bucket_ends"
    )
    candidates = skew_safe_join(
        members.filter("seeking"), shared_buckets, ["bucket"], ["ip"]
    )
    return candidates.select("ip", explode("ends").alias("peer"))


def _find_remaining_peers(sets: DataFrame) -> DataFrame:
    """Find a peer for every unmatched set that has one, using an exact similarity join.

    If any join bucket is oversized, a MinHash pass resolves the easy matches first.
    """
    members = _build_initial_buckets(sets)
    matches = []
    if not members.filter(_is_oversized_bucket()).isEmpty():
        matches.append(_find_peers_by_minhash(sets))
        sets = materialize(_update_unmatched_flags(sets, matches[0]), "sets")
        members = _split_oversized_buckets(_build_initial_buckets(sets), sets)
    return union_all(
        [*matches, _select_best_peers(_generate_candidate_pairs(members), sets)]
    )


def _find_peers_by_minhash(sets: DataFrame) -> DataFrame:
    """Compare each unmatched set with all members of its small buckets and one per oversized one.

    The bucket key combines a ``root`` with the lowest hashes of the set's qids, seeded by that
    root. While an oversized bucket still contains an unmatched set, its members are rebucketed
    with more hashes (Bawa, Condie and Ganesan, "LSH forest", 2005). The loop terminates because
    the sets are distinct. This pass can miss true peers, but it saves the exact join from
    comparing all pairs within large groups of near-duplicates.
    """
    hashes = sort_array(transform("qids", lambda qid: xxhash64("root", qid)))
    entries = _roots(sets)
    current_sets = sets
    matches = []
    for level in count():
        min_hashes = F.slice(hashes, 1, col("depth") + (2**level - 1))
        bucketed = checkpoint(
            entries.join(current_sets, "ip").select(
                *entries.columns,
                "seeking",
                xxhash64("root", min_hashes).alias("bucket"),
            )
        )
        buckets = bucketed.groupBy("bucket").agg(
            F.count("*").alias("sets"),
            bool_or("seeking").alias("sought"),
            min_by("ip", xxhash64("ip")).alias("peer"),
        )
        active_buckets = materialize(buckets.filter("sought AND sets > 1"), "buckets")
        members = checkpoint(
            skew_safe_join(bucketed, active_buckets, ["bucket"], ["ip"])
        )
        small, oversized = (
            members.filter(f"sets {op} {_BUCKET_SPLIT_FACTOR}") for op in ("<=", ">")
        )
        bucket_peers = small.select("bucket", col("ip").alias("peer"))
        candidates = union_all(
            [small.drop("peer").join(bucket_peers, "bucket"), oversized]
        ).filter("seeking")
        matches.append(
            materialize(
                _select_best_peers(candidates.select("ip", "peer"), sets), "peers"
            )
        )
        entries = oversized.select(*entries.columns)
        current_sets = _update_unmatched_flags(current_sets, matches[-1])
        if entries.isEmpty():
            return union_all(matches)


def _update_unmatched_flags(sets: DataFrame, matches: DataFrame) -> DataFrame:
    joined = sets.join(matches.select("ip", "peer"), "ip", "left")
    return joined.select(
        "ip", (col("seeking") & isnull("peer")).alias("seeking"), "qids"
    )


def _sort_qids_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's ``qids`` by global frequency, rarest first."""
    exploded = sets.select("ip", "seeking", explode("qids").alias("qid"))
    frequencies = materialize(exploded.groupBy("qid").count(), "qid_counts")
    sorted_qids = sort_array(collect_list(struct("count", "qid")))["qid"]
    with_counts = skew_safe_join(exploded, frequencies, ["qid"], ["ip"])
    return with_counts.groupBy("ip", "seeking").agg(sorted_qids.alias("qids"))


def _prefix_length(size: Column) -> Column:
    """Return the prefix filter length: the number of a set's qids that a peer may lack, plus 1."""
    return (floor(size * (1 - MIN_SIMILARITY) + 1e-9) + 1).cast("int")


def _roots(sets: DataFrame) -> DataFrame:
    """Return each set's initial LSH buckets as a ``root`` and a starting hash count, ``depth``.

    A peer lacks at most a fifth of a set's qids. With both sets sorted rarest first, their first
    shared qid is therefore at most a fifth of the way into either, and each qid in that prefix is
    a root. This finds peers among hosts built from the same image. LSH bands find peers that share
    no rare qid.
    """
    prefix_qid = explode(F.slice("qids", 1, _prefix_length(F.size("qids"))))
    prefix_roots = sets.select("ip", prefix_qid.alias("root"), lit(0).alias("depth"))
    bands = explode(sequence(lit(-_BANDS), lit(-1)))
    return prefix_roots.union(sets.select("ip", bands, lit(_QIDS_PER_BAND)))


def _build_initial_buckets(sets: DataFrame) -> DataFrame:
    """Assign sets to buckets so that every unmatched set shares a bucket with each of its peers."""
    initial_columns = dict.fromkeys(["bucket", "pairs", "skipped"], lit(0))
    return _bucket_by_next_qid(sets.withColumns(initial_columns), 0)


def _is_oversized_bucket() -> Column:
    return col("pairs") > _BUCKET_SPLIT_FACTOR * col("members_if_split")


def _split_oversized_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split oversized buckets without losing any matching pair, and return the bucket members.

    A bucket represents the first qids, rarest first, that two sets share. An oversized bucket is
    split on the next shared qid, unless that would not reduce its pair count. Splitting stops at
    the number of qids that any two peers are guaranteed to share; buckets that are still oversized
    at that point are left as they are.
    """
    finalized = []
    for depth in range(1, _MIN_SIZE_FOR_MULTI_DIFF):
        oversized = members.filter(_is_oversized_bucket())
        if oversized.isEmpty():
            break
        with_qids = oversized.select("ip", "bucket", "pairs", "skipped").join(
            sets, "ip"
        )
        child_members = _bucket_by_next_qid(with_qids, depth)
        child_buckets = child_members.select(
            "parent", "parent_pairs", "bucket", "pairs"
        ).distinct()
        splits = child_buckets.groupBy("parent", "parent_pairs").agg(
            F.sum("pairs").alias("pairs")
        )
        rejected_splits = materialize(
            splits.filter("pairs >= parent_pairs").select("parent"), "futile_splits"
        )
        unsplit = skew_safe_join(
            oversized, rejected_splits.toDF("bucket"), ["bucket"], ["ip"], "left_semi"
        )
        finalized += [members.filter(~_is_oversized_bucket()), unsplit]
        members = materialize(
            skew_safe_join(
                child_members, rejected_splits, ["parent"], ["ip"], "left_anti"
            ),
            "members",
        )
    return union_all([*finalized, members])


def _bucket_by_next_qid(members: DataFrame, depth: int) -> DataFrame:
    """Rebucket members that share ``depth`` qids by each qid that a peer could share next.

    ``skipped`` counts the qids passed over, which such a peer must lack. This caps the peer's size
    at ``largest_peer`` (the position filter of Xiao, Wang, Lin and Yu, "Efficient similarity joins
    for near duplicate detection", 2008). ``pairs`` is an upper bound on a bucket's comparisons.
    """
    size = col("size")
    skipped = col("skipped")
    is_unmatched = col("seeking")
    remaining_prefix = _prefix_length(size) - skipped
    max_overlap = size - skipped
    next_qids = posexplode(F.slice("qids", depth + skipped + 1, remaining_prefix))
    bucketed = (
        members.withColumnsRenamed({"bucket": "parent", "pairs": "parent_pairs"})
        .withColumn("size", F.size("qids"))
        .select("*", next_qids.alias("offset", "qid"))
        .withColumns(
            {"bucket": xxhash64("parent", "qid"), "skipped": skipped + col("offset")}
        )
        .withColumn(
            "largest_peer", floor(max_overlap / MIN_SIMILARITY + 1e-9) - skipped
        )
        .drop("qids", "qid", "offset")
    )
    # In any matching pair, the smaller set's size bound allows a peer of its own size.
    allows_same_size = col("largest_peer") >= size
    pair_count = count_if(is_unmatched & allows_same_size) * (F.count("*") - 1)
    pair_count += count_if(is_unmatched & ~allows_same_size) * count_if(
        allows_same_size
    )
    buckets = bucketed.groupBy("parent", "bucket").agg(
        pair_count.alias("pairs"),
        F.sum(remaining_prefix).alias("members_if_split"),
        collect_set("size").alias("sizes"),
    )
    active_buckets = materialize(buckets.filter("pairs > 0"), "buckets")
    joined = skew_safe_join(bucketed, active_buckets, ["parent", "bucket"], ["ip"])
    return materialize(
        joined.filter(col("largest_peer") >= array_min("sizes")), "members"
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each unmatched ``ip`` with every same-bucket ``peer`` passing size and position filters.

    An unmatched set is replicated across one row of its bucket's block grid and a peer across one
    column. Each pair thus joins in exactly one block, and a skewed bucket is spread over many tasks.
    """
    grid_size = least(ceil(sqrt(col("pairs") / _PAIRS_PER_BLOCK)), lit(_LONGEST_SIDE))
    salt = pmod(xxhash64("ip"), grid_size)
    all_salts = explode(sequence(lit(0), grid_size - 1))
    min_peer_size = col("size") - _prefix_length(col("size")) + 1
    allowed_sizes = F.filter(
        "sizes", lambda size: size.between(min_peer_size, col("largest_peer"))
    )
    unmatched = (
        members.filter("seeking")
        .withColumn("peer_size", explode(allowed_sizes))
        .select(
            "bucket",
            "peer_size",
            salt.alias("row"),
            all_salts.alias("column"),
            "ip",
            "size",
        )
    )
    peers = members.select(
        "bucket",
        "size",
        all_salts.alias("row"),
        salt.alias("column"),
        "ip",
        "largest_peer",
    ).withColumnsRenamed({"size": "peer_size", "ip": "peer"})
    candidates = unmatched.join(peers, ["bucket", "peer_size", "row", "column"])
    return candidates.filter("size <= largest_peer").select("ip", "peer")
