"""Groups of near-duplicate documents, by an inverted join on MinHash signature coordinates.

1. Documents with equal shingle sets are folded into one before anything else.
2. Each set is posted under every (coordinate, value) pair of its signature, and the lists are counted.
3. *Prefix.* Signatures with ``threshold`` collisions must meet in one of their
   ``COORDINATES - threshold + 1`` shortest lists, so only these are merged.
4. *Skip.* The long lists are never read: collisions in them are counted from the signature that a
   posting carries. A posting stays only if it reaches the threshold with some partner in its list.
5. The lists that remain are gathered into neighbourhoods under their most typical member, and cut
   into tiles of bounded size. A tile counts collisions, skips partners that are already connected,
   and confirms the others on their full sets. It puts out a spanning forest, never all pairs.
6. Documents of one template collide often without being similar. The exact ``prefix_filter`` keeps them
   apart: within a tile, and by cutting a neighbourhood of many blocks along its members' rare shingles.
   Stragglers that fit one block meet their neighbourhood directly, which is linear and as exact.
7. Connected components of the links are the groups.

Prefix and skip merging follow Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (2008).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from edgeloom.llm.arrays import list_array, run_offsets
from edgeloom.llm.batches import OutputColumns, map_groups, map_slices
from edgeloom.llm.minhash import (
    COORDINATES,
    ShingleSets,
    bit_planes,
    match_threshold,
    build_shingle_sets,
)
from edgeloom.llm.prefix_filter import PrefixIndex, build_prefix_postings
from edgeloom.llm.steps import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    CorpusWorkspace,
    disable_broadcast,
    select_keyed_texts,
)
from edgeloom.operators.components import label_connected_components
from edgeloom.plans.skew import (
    HotKeys,
    broadcast_if_small,
    skew_aware_lookup,
    find_uneven_keys,
)
from edgeloom.plans.workspace import save_with_metrics

# A posting carries this many bits of each coordinate. Chance agreement only adds candidates.
PLANES = tuple(f"plane{number}" for number in range(6))
PLANE_SCHEMA = ", ".join(f"{name} bigint" for name in PLANES)
SKETCH_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, n_shingles bigint, digest binary, signature array<bigint>, {PLANE_SCHEMA}"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """When two documents are near duplicates, and how the search is cut into tasks.

    Texts are lower-cased (A to Z) and split at ASCII white space. Two documents are linked if the
    Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``min_percent``
    per cent. A link exactly at that similarity is overlooked with probability ``miss_rate``, a
    closer one far more rarely; no false link is made.

    ``list_rows`` (the longest list merged in one task) and ``block_shingles`` (the shingles on one
    side of a tile) only shape the plan.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    list_rows: int = 10_000
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    @property
    def threshold(self) -> int:
        """The fewest colliding coordinates for which a pair is confirmed on its full sets."""
        return match_threshold(self.min_percent / 100, self.miss_rate)


def find_near_duplicate_groups(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row; a group is named by its smallest id and keeps it.

    A text with fewer words than a shingle is one shingle. A null text or one without words has none
    and is linked with nothing. Rows that share an id are one member of a group, with the links of
    all their texts. A row without an id is linked with nothing, has no ``component_id`` and is kept.
    A text of any length counts whole, and an empty table gives no rows.
    """
    with CorpusWorkspace(docs.sparkSession, "near-duplicates") as work:
        sketch = partial(_compute_sketches, shingle_words=matching.shingle_words)
        sketches, count = work.store_counted(
            map_slices(select_keyed_texts(docs), sketch, SKETCH_SCHEMA)
        )
        sets, copies = _deduplicate_shingle_sets(sketches, count, work)
        sizes = work.store(sketches.select("doc_id", "n_shingles"))
        work.release(sketches)
        prefixes = _compute_prefixes(sets, count, matching.threshold, work)
        described = prefixes.groupBy("doc_id").agg(
            F.sum("n_shingles"), F.max("typicality")
        )
        described = described.toDF("doc_id", "n_shingles", "typicality")
        members, largest = _build_neighbourhoods(
            _filter_candidate_postings(prefixes, matching, work),
            described,
            matching,
            work,
        )
        work.release(sets)

        components, unsettled, outer_blocks = _link_neighbourhoods(
            docs, members, largest, copies, matching, work
        )
        if outer_blocks > 1:
            postings = _rare_postings(docs, unsettled, matching, work)
            known = components.toDF("low", "high")
            members, largest = _build_neighbourhoods(
                postings, described, matching, work
            )
            components, unsettled, outer_blocks = _link_neighbourhoods(
                docs, members, largest, known, matching, work
            )
        if outer_blocks:
            rest = _link(docs, _across_blocks(unsettled), matching, work)
            components = _compute_components(
                [rest, components.toDF("low", "high")], work
            )

        groups = sizes.join(components, "doc_id", "left")
        groups = groups.selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        return work.keep(
            work.store(groups.withColumn("kept", expr("doc_id <=> component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """The rows that ``near_duplicate_groups`` keeps, unchanged. Of rows equal in id and text, one stays."""
    groups = find_near_duplicate_groups(docs, matching)
    dropped = groups.filter("NOT kept").select("doc_id")
    dropped = broadcast_if_small(dropped, dropped.count())
    kept = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    # Texts are shuffled to find repeated rows only if there can be any.
    ids_are_unique = (
        groups.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    return kept if ids_are_unique else kept.dropDuplicates(["doc_id", "text"])


def _deduplicate_shingle_sets(
    sketches: DataFrame, count: int, work: CorpusWorkspace
) -> tuple[DataFrame, DataFrame]:
    """One sketch for each distinct set, and ``(low, high)`` links from it to the other documents with that set."""
    usable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    named = usable.select(*DOCUMENT_KEY, "digest", xxhash64("digest").alias("set_key"))
    firsts = named.groupBy("set_key", col("digest").alias("set")).agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first")
    )
    firsts = work.store(firsts)
    copies = skew_aware_lookup(named, firsts, "set_key", count=count).filter(
        "digest = set AND doc_id <> first.doc_id"
    )
    sets = (
        usable.drop("digest")
        .join(firsts.select("first.*"), list(DOCUMENT_KEY), "left_semi")
        .distinct()
    )
    return work.store(sets), work.store(
        copies.selectExpr("first.doc_id AS low", "doc_id AS high")
    )


def _compute_prefixes(
    sets: DataFrame, count: int, threshold: int, work: CorpusWorkspace
) -> DataFrame:
    """The sets that can reach the threshold at all, each with the shortest lists that it shares as ``prefix``.

    ``typicality`` is high for a set whose values many others have, like the original among its variants.
    """
    postings = sets.select(
        *DOCUMENT_KEY, posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select(
        *DOCUMENT_KEY, "coordinate", xxhash64("coordinate", "value").alias("list")
    )
    # One small number orders a set's lists by length and names the coordinate of each.
    ranks = postings.groupBy("list", "coordinate").count().filter("count > 1")
    ranks = work.store(
        ranks.selectExpr("list", f"count * {COORDINATES} + coordinate AS rank")
    )
    shared = skew_aware_lookup(
        postings.drop("coordinate"),
        disable_broadcast(ranks),
        "list",
        count=COORDINATES * count,
    )
    shared = (
        shared.groupBy(*DOCUMENT_KEY)
        .agg(collect_list("rank").alias("ranks"))
        .filter(f"size(ranks) >= {threshold}")
    )
    shortest = f"slice(sort_array(ranks), 1, size(ranks) - {threshold} + 1)"
    coordinate = f"int(rank % {COORDINATES})"
    prefixes = shared.join(disable_broadcast(sets), list(DOCUMENT_KEY)).selectExpr(
        "doc_id",
        "n_shingles",
        *PLANES,
        f"transform({shortest}, rank -> xxhash64({coordinate}, signature[{coordinate}])) AS prefix",
        f"aggregate(ranks, 0L, (total, rank) -> total + bigint(16 * log2(rank div {COORDINATES}))) AS typicality",
    )
    prefixes = work.store(prefixes)
    work.release(ranks)
    return prefixes


def _filter_candidate_postings(
    prefixes: DataFrame, matching: NearDuplicateConfig, work: CorpusWorkspace
) -> DataFrame:
    """The prefix postings that have a partner above the threshold. Lists too long for one task pass whole."""
    postings = prefixes.select(
        explode("prefix").alias("list"), "doc_id", "n_shingles", *PLANES
    )
    long_lists = (
        postings.groupBy("list")
        .count()
        .filter(f"count > {matching.list_rows}")
        .select("list")
    )
    long_lists = broadcast_if_small(*work.store_counted(long_lists))
    # Both sides of the merge have the same columns, so they are shuffled once.
    mergeable = postings.join(long_lists, "list", "left_anti")
    differing = " | ".join(f"(one.{plane} ^ other.{plane})" for plane in PLANES)
    partners = expr(f"""one.list = other.list AND one.doc_id <> other.doc_id
        AND {COORDINATES} - bit_count({differing}) >= {matching.threshold}
        AND 100 * least(one.n_shingles, other.n_shingles)
            >= {matching.min_percent} * greatest(one.n_shingles, other.n_shingles)""")
    colliding = mergeable.alias("one").join(
        mergeable.alias("other"), partners, "left_semi"
    )
    return colliding.unionByName(postings.join(long_lists, "list", "left_semi")).select(
        "list", "doc_id"
    )


def _rare_postings(
    docs: DataFrame,
    members: DataFrame,
    matching: NearDuplicateConfig,
    work: CorpusWorkspace,
) -> DataFrame:
    """``(list, doc_id)`` by the rare shingles that ``members`` of different components share."""
    texts = _join_texts(docs, members.select("doc_id", "component_id").distinct(), work)
    listing = partial(_list_shingles, shingle_words=matching.shingle_words)
    sets = work.store(
        map_slices(
            texts,
            listing,
            f"{DOCUMENT_KEY_SCHEMA}, component_id bigint, shingles array<bigint>",
        )
    )
    postings = build_prefix_postings(sets, matching.min_percent, work)
    work.release(sets)
    return postings


def _build_neighbourhoods(
    postings: DataFrame,
    described: DataFrame,
    matching: NearDuplicateConfig,
    work: CorpusWorkspace,
) -> tuple[DataFrame, int]:
    """``(leader, doc_id, weight, typicality, blocks)``, and the most blocks of any neighbourhood.

    A list's head is its most typical member, and its leader is the best head among that member's
    lists. Lists with the same leader become one neighbourhood, so near copies, which share many
    lists, are compared once. Every candidate pair lies within some neighbourhood.
    """
    postings, count = work.store_counted(postings.join(described, "doc_id"))
    hot = find_uneven_keys(postings, "list", count=count)
    heads = postings.groupBy("list").agg(
        F.max(struct("typicality", "doc_id")).alias("head")
    )
    best = (
        hot.lookup(postings, heads, "list")
        .groupBy("doc_id")
        .agg(F.max("head")["doc_id"].alias("leader"))
    )
    leaders = heads.select("list", "head.doc_id").join(best, "doc_id").drop("doc_id")
    weight = (col("n_shingles") + COORDINATES).alias("weight")
    members = hot.lookup(postings, leaders, "list").select(
        "leader", "doc_id", weight, "typicality"
    )
    members, count = work.store_counted(members.distinct())
    sizes = members.groupBy("leader").agg(
        ceil(F.sum("weight") / matching.block_shingles).alias("blocks")
    )
    sized = skew_aware_lookup(members, sizes, "leader", count=count)
    sized, measured = save_with_metrics(sized, work.store, largest=F.max("blocks"))
    work.release(postings, members)
    return sized, measured["largest"] or 0


def _link_neighbourhoods(
    docs: DataFrame,
    members: DataFrame,
    largest: int,
    known: DataFrame,
    matching: NearDuplicateConfig,
    work: CorpusWorkspace,
) -> tuple[DataFrame, DataFrame | None, int]:
    """The components after the steps whose cost is linear, and the members of the neighbourhoods that they leave open.

    Those have several blocks and several components, of which the heaviest is ``main``. The last value is
    the most blocks that the members outside ``main`` fill in any neighbourhood, and 0 if none is open.
    """
    links = work.store(_link(docs, _build_intra_block_tiles(members), matching, work))
    if largest <= 1:
        return _compute_components([known, links], work), None, 0
    members = members.filter("blocks > 1")
    hot = find_uneven_keys(members, "leader")
    components = _compute_components(
        [
            known,
            links,
            _link(docs, _build_hub_tiles(members, links, hot), matching, work),
        ],
        work,
    )
    members = members.join(components, "doc_id", "left")
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    weights = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    mixed = weights.groupBy("leader").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / matching.block_shingles).alias(
            "outer_blocks"
        ),
    )
    unsettled = hot.lookup(members, mixed.filter("outer_blocks > 0"), "leader")
    unsettled, measured = save_with_metrics(
        unsettled, work.store, outer_blocks=F.max("outer_blocks")
    )
    return components, unsettled, measured["outer_blocks"] or 0


def _assign_block(blocks: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), col(blocks))


def _all_block_ids(blocks: Column) -> Column:
    return sequence(lit(0).cast("bigint"), blocks - 1)


def _build_tile_rows(
    members: DataFrame, row: Column, column: Column, probes: bool, probed: bool
) -> DataFrame:
    tile = xxhash64("leader", row, column).alias("tile")
    flags = lit(probes).alias("probes"), lit(probed).alias("probed")
    return members.select(tile, "doc_id", "component_id", "typicality", *flags)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Tiles that settle every neighbourhood of one block, and connect the bulk of a larger one.

    A large neighbourhood is dealt into blocks twice, independently, and its leader joins each. A
    group of copies of any size thus becomes one component at a cost in proportion to its size.
    """
    blocks = (
        when(col("blocks") == 1, _all_block_ids(col("blocks")))
        .when(col("doc_id") == col("leader"), _all_block_ids(2 * col("blocks")))
        .otherwise(
            array(
                _assign_block("blocks", seed=0),
                col("blocks") + _assign_block("blocks", seed=1),
            )
        )
    )
    dealt = members.select(
        "*", col("doc_id").alias("component_id"), explode(blocks).alias("block")
    )
    return _build_tile_rows(dealt, col("block"), col("block"), probes=True, probed=True)


def _build_hub_tiles(members: DataFrame, links: DataFrame, hot: HotKeys) -> DataFrame:
    """Tiles in which the member that linked the most within its block meets all blocks of its neighbourhood.

    This connects variants that are close to their original but not to each other.
    """
    degrees = links.groupBy(col("low").alias("doc_id")).agg(
        F.max("degree").alias("degree")
    )
    hubs = members.filter("doc_id <> leader").join(degrees, "doc_id").groupBy("leader")
    hubs = hubs.agg(F.max(struct("degree", "doc_id"))["doc_id"].alias("hub"))
    members = hot.lookup(members, hubs, "leader").withColumn(
        "component_id", col("doc_id")
    )
    probes = members.filter("doc_id = hub").withColumn(
        "block", explode(_all_block_ids(col("blocks")))
    )
    return _build_tile_rows(
        probes, lit(0), col("block"), probes=True, probed=False
    ).unionByName(
        _build_tile_rows(
            members, lit(0), _assign_block("blocks", seed=0), probes=False, probed=True
        )
    )


def _across_blocks(members: DataFrame) -> DataFrame:
    """Tiles in which the members outside a neighbourhood's main component meet all its members.

    These are one block of stragglers, or else they collide and share rare shingles with more than a block of others.
    """
    outer = members.filter("component_id <> main").withColumn(
        "block", explode(_all_block_ids(col("blocks")))
    )
    everyone = members.withColumn(
        "outer_block", explode(_all_block_ids(col("outer_blocks")))
    )
    return _build_tile_rows(
        outer,
        _assign_block("outer_blocks", seed=0),
        col("block"),
        probes=True,
        probed=False,
    ).unionByName(
        _build_tile_rows(
            everyone,
            col("outer_block"),
            _assign_block("blocks", seed=0),
            probes=False,
            probed=True,
        )
    )


def _link(
    docs: DataFrame,
    tiles: DataFrame,
    matching: NearDuplicateConfig,
    work: CorpusWorkspace,
) -> DataFrame:
    """``(low, high, degree)``: links that connect, in each tile, whatever its similar pairs connect.

    ``low`` is the end with more links in that tile, whichever end found them, and ``degree`` is their number.
    """
    link = partial(_link_tiles, matching=matching)
    return map_groups(
        _join_texts(docs, tiles, work),
        "tile",
        link,
        "low bigint, high bigint, degree int",
        "text",
    )


def _join_texts(docs: DataFrame, rows: DataFrame, work: CorpusWorkspace) -> DataFrame:
    rows, count = work.store_counted(rows)
    wanted = broadcast_if_small(rows.select("doc_id"), count)
    return rows.join(
        select_keyed_texts(docs).join(wanted, "doc_id", "left_semi").distinct(),
        "doc_id",
    )


def _compute_components(links: list[DataFrame], work: CorpusWorkspace) -> DataFrame:
    """``(doc_id, component_id)`` for the documents in any of the tables of links."""
    pairs = reduce(DataFrame.union, (table.select("low", "high") for table in links))
    labels, count = work.store_counted(
        label_connected_components(pairs, work, find_uneven_keys)
    )
    names = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    named = skew_aware_lookup(labels, names, "label", count=count)
    return work.store(named.select(col("id").alias("doc_id"), "component_id"))


def _compute_sketches(batch: pa.RecordBatch, shingle_words: int) -> OutputColumns:
    sets = build_shingle_sets(batch["text"], shingle_words)
    signatures = sets.signatures()
    listed = list_array(
        signatures.view(np.int64).ravel(), COORDINATES * np.arange(len(batch) + 1)
    )
    planes = bit_planes(signatures, len(PLANES))
    return (
        *(batch[name] for name in DOCUMENT_KEY),
        sets.sizes,
        sets.digests(),
        listed,
        *planes,
    )


def _list_shingles(batch: pa.RecordBatch, shingle_words: int) -> OutputColumns:
    sets = build_shingle_sets(batch["text"], shingle_words)
    return *(batch[name] for name in (*DOCUMENT_KEY, "component_id")), list_array(
        sets.hashes.view(np.int64), sets.bounds
    )


def _link_tiles(
    batch: pa.RecordBatch, matching: NearDuplicateConfig
) -> Iterator[OutputColumns]:
    """Typical rows probe first, since they connect the most."""
    batch = batch.sort_by(
        [("tile", "ascending"), ("probes", "descending"), ("typicality", "descending")]
    )
    sets = build_shingle_sets(batch["text"], matching.shingle_words)
    signatures = sets.signatures()
    labels = np.array(batch["component_id"])
    probes, probed = (
        np.array(batch[name]) & (sets.sizes > 0) for name in ("probes", "probed")
    )
    links = []
    for first, last in itertools.pairwise(run_offsets(batch["tile"].to_numpy())):
        tile = (column[first:last] for column in (signatures, labels, probes, probed))
        for row, partners in _probe_tile(sets.between(first, last), *tile, matching):
            links += [(first + row, partner) for partner in (first + partners).tolist()]
    ones, others = np.array(links, np.int64).reshape(-1, 2).T
    degrees = np.bincount(np.append(ones, others))
    lows, highs = np.where(
        degrees[ones] >= degrees[others], (ones, others), (others, ones)
    )
    yield *(batch["doc_id"].take(rows).to_pylist() for rows in (lows, highs)), degrees[
        lows
    ]


def _probe_tile(
    sets: ShingleSets,
    signatures: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    waiting: np.ndarray,
    matching: NearDuplicateConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each probing row of a tile, one similar row of each label that it newly reaches among those ``waiting``.

    The first row meets all. Those that it connects need not probe, because all others probe them.
    """
    sizes = sets.sizes
    threshold = matching.threshold
    index = None
    for row in np.flatnonzero(probes).tolist():
        if row and waiting[row] and labels[row] == labels[0]:
            continue
        waiting[row] = False
        if row:
            index = index or PrefixIndex(sets, matching.min_percent)
        others = (
            index.partners(row, labels) if row else np.flatnonzero(labels != labels[0])
        )
        others = others[waiting[others]]
        others = others[
            np.count_nonzero(signatures[others] == signatures[row], axis=1) >= threshold
        ]
        if len(others):
            common = sets.overlaps(row, others)
            similar = 100 * common >= matching.min_percent * (
                sizes[row] + sizes[others] - common
            )
            reached, firsts = np.unique(labels[others[similar]], return_index=True)
            labels[np.isin(labels, reached)] = labels[row]
            yield row, others[similar][firsts]
