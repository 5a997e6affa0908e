"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

Documents are compared within tiles. A tile covers one band of set sizes, since sets of very
different sizes cannot be similar. Within a tile, each set has a hashed bitmap. The Hamming distance
of two bitmaps gives an upper bound on the overlap, and only pairs that pass this bound are verified
by intersecting their sorted arrays.

Comparing a whole band would still be quadratic, so bands are split by prefix filtering (Bayardo et
al. 2007): two similar sets must share one of their few rarest shingles. Most documents share none
of those and are never assigned to a tile. Every filter is an exact bound, so there are no false
negatives.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.graphs import connected_components
from tillbook.distributed.joins import lookup_join
from tillbook.llm.arrays import Columns, Rows, lengths_to_offsets, unique_with_counts
from tillbook.llm.blocks import (
    Block,
    BlockStore,
    address_to_block,
    lookup_log_counts,
    count_hashes_across_blocks,
)
from tillbook.llm.frames import (
    doc_id,
    checkpoint_and_free_shuffles,
    map_batches,
    select_one_row_per_key,
)
from tillbook.llm.jaccard_cell import Cell
from tillbook.llm.words import hash_sequences, split_words, count_remaining_words

BLOCK_BYTES = 4 * 2**20

# Large tiles are split into parts of this many sets, and a task holds at most two parts. Small
# parts keep the first pass cheap; large parts replicate fewer sets when parts must be paired.
PART_SETS = 256
_PAIRED_PART_FACTOR = 32
_MAX_SHINGLES_PER_PART = 2**22

_NUM_ANCHORS = 8

_MEMBER_SCHEMA = "address long, doc_id long, unshared long"
_LABELLED_SCHEMA = (
    f"tile struct<pivot long, band int>, {_MEMBER_SCHEMA}, label long, distant boolean"
)


def similarity_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``shingle_words`` words, compared by 64-bit hash; a shorter document is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``.

    ``count_links`` adds ``n_links``, the number of other rows each row is directly linked to. Pairs
    are not materialized, but every link between different sets must then be verified, rather than
    just enough to connect each component. This is quadratic in the size of a near-duplicate cluster.

    Null texts and texts without words have no links. Rows that share an id form one node with all
    their links. A row with a null id has no links and no component. Other columns are ignored.
    """
    least = Fraction(str(threshold))
    if not 0 < least <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and a shingle needs a word")
    blocks = BlockStore(docs, BLOCK_BYTES, _lowercase_texts)
    shingle_sets = _build_shingle_sets(blocks, shingle_words, least)
    candidates = shingle_sets.filter("digest IS NOT NULL")

    # Link identical sets directly, and assign only one representative of each to tiles.
    distinct_sets = candidates.groupBy("digest").agg(
        F.min("address").alias("address"),
        F.min("doc_id").alias("label"),
        F.count("*").alias("copies"),
    )
    distinct_sets = checkpoint_and_free_shuffles(distinct_sets, "equal-sets")
    exact_matches = candidates.select("digest", "doc_id", "address")
    exact_matches = lookup_join(
        exact_matches, distinct_sets.drop("address"), "digest", spread_by="address"
    )
    members = _assign_tiles(
        candidates.join(distinct_sets, "address", "left_semi"), least
    )

    map_cells = partial(_map_cells, blocks, shingle_words, least)
    label_cells = partial(map_cells, _label_members, _LABELLED_SCHEMA)
    edges = exact_matches.select("doc_id", "label").union(
        _link_tiles(members, label_cells)
    )
    components = connected_components(edges.toDF("a", "b")).toDF("doc_id", "least_id")
    output_columns = [
        "doc_id",
        "n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
    ]
    if count_links:
        cell_counts = map_cells(
            _count_similar_rows,
            "address long, n long",
            _assign_comparison_cells(members, distinct_sets),
        )
        neighbor_counts = cell_counts.groupBy("address").agg(F.sum("n").alias("n"))
        link_counts = distinct_sets.join(neighbor_counts, "address", "left")
        link_counts = link_counts.selectExpr(
            "digest", "copies - 1 + coalesce(n, 0) AS n_links"
        )
        shingle_sets = lookup_join(
            shingle_sets,
            checkpoint_and_free_shuffles(link_counts, "links"),
            "digest",
            spread_by="address",
            how="left",
        )
        output_columns.append("coalesce(n_links, 0) AS n_links")
    blocks.discard()
    return shingle_sets.join(components, "doc_id", "left").selectExpr(*output_columns)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one minimum-id row per ``similarity_components`` component, and all null-id rows."""
    components = similarity_components(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    representative_ids = components.filter("doc_id = component_id").select("doc_id")
    has_id = F.col("doc_id").isNotNull()
    return select_one_row_per_key(
        docs.filter(has_id), doc_id(), representative_ids
    ).union(docs.filter(~has_id))


def _lowercase_texts(texts: pa.Array) -> tuple[Columns, int]:
    return {"text": pc.ascii_lower(texts)}, len(split_words(texts).starts)


def _build_shingle_sets(blocks: BlockStore, width: int, least: Fraction) -> DataFrame:
    """Return one row per document, with ``digest`` and ``prefix`` set only for match candidates."""
    shingle_counts = count_hashes_across_blocks(
        blocks, lambda block: np.concatenate(_compute_shingles(block["text"], width))
    )
    schema = (
        "address long, doc_id long, n_shingles long, unshared long, "
        "digest binary, prefix array<long>"
    )
    return checkpoint_and_free_shuffles(
        blocks.join(partial(_compute_prefixes, width, least), schema, shingle_counts),
        "shingles",
    )


def _compute_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each document's distinct shingle hashes as a sorted array."""
    words = split_words(texts)
    remaining_words = count_remaining_words(words.offsets)
    is_shingle_start = remaining_words >= width
    is_shingle_start[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    hashes = hash_sequences(
        words.hashes(), starts, starts + remaining_words[starts].clip(max=width)
    )
    return [
        unique_with_counts(hashes[start:stop])[0]
        for start, stop in pairwise(np.searchsorted(starts, words.offsets))
    ]


def _compute_prefixes(
    width: int, least: Fraction, block: Block, counted: pa.Table
) -> Columns:
    """Compute each set's prefix: its rarest shingles, one of which any similar set must contain.

    Shingles that occur in no other document are dropped from the prefix.
    """
    shingle_sets = _compute_shingles(block["text"], width)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    log_counts = lookup_log_counts(np.concatenate(shingle_sets), counted)
    unshared = np.diff(lengths_to_offsets(log_counts == 0)[offsets])
    candidate_columns = {
        name: [None] * len(shingle_sets) for name in ("digest", "prefix")
    }
    for i, shingles in enumerate(shingle_sets):
        prefix_size = len(shingles) - math.ceil(least * len(shingles)) + 1
        if len(shingles) and unshared[i] < prefix_size and block["doc_id"][i].is_valid:
            frequency_order = np.argsort(
                log_counts[offsets[i] : offsets[i + 1]], kind="stable"
            )
            candidate_columns["digest"][i] = xxhash.xxh3_128_digest(shingles)
            candidate_columns["prefix"][i] = shingles[
                frequency_order[unshared[i] : prefix_size]
            ].view(np.int64)
    return candidate_columns | {
        "address": block.first_address + np.arange(len(shingle_sets)),
        "doc_id": block["doc_id"],
        "n_shingles": np.diff(offsets),
        "unshared": unshared,
    }


def _assign_tiles(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``tile``, ``address`` and ``unshared`` such that any two similar sets share a tile.

    A band covers the set sizes with the same bit length; a set is also added to the bands of larger
    sets it could match. The sets containing a shingle in a band are keyed by a pivot, the one with
    the fewest unshared shingles, so a near-duplicate cluster yields one tile, not one per shingle.
    """
    p, q = least.as_integer_ratio()
    bands_expr = (
        f"sequence(length(bin(n_shingles)), length(bin(n_shingles * {q}BD div {p}BD)))"
    )
    prefix_expr = "posexplode(prefix) AS (nth, shingle)"
    postings = shingle_sets.selectExpr(
        "*", f"explode({bands_expr}) AS band"
    ).selectExpr("*", prefix_expr)
    # Positional filter: if this is the first shingle two sets share, only it and later ones can overlap.
    max_partner_size_expr = f"(n_shingles - unshared - nth) * {p + q}BD div {p}BD - n_shingles AS largest_partner"
    postings = postings.selectExpr(
        "address", "unshared", "n_shingles", "band", "shingle", max_partner_size_expr
    )
    postings = checkpoint_and_free_shuffles(postings, "prefixes")
    pivot_rank = F.expr(
        "shiftleft(unshared, 32) + shiftrightunsigned(xxhash64(address), 32)"
    )
    pivots = postings.groupBy("shingle", "band").agg(
        F.min_by("address", pivot_rank).alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("n"),
    )
    pivots = checkpoint_and_free_shuffles(pivots.filter("n > 1").drop("n"), "prefixes")
    with_pivots = lookup_join(
        postings, pivots, ["shingle", "band"], spread_by="address"
    )
    with_pivots = with_pivots.filter("largest_partner >= smallest")
    members = with_pivots.selectExpr(
        "struct(pivot, band) AS tile", "address", "unshared"
    )
    return checkpoint_and_free_shuffles(members.distinct(), "tiles")


def _link_tiles(
    members: DataFrame, label_cells: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(doc_id, label)`` edges that span the connected components of each tile."""
    tile_sizes = (
        members.groupBy("tile")
        .count()
        .withColumn("parts", _num_parts("count", PART_SETS))
    )
    large_tiles = checkpoint_and_free_shuffles(
        tile_sizes.filter("parts > 1"), "large-tiles"
    )
    if large_tiles.isEmpty():
        unsplit_members = members.selectExpr(
            "*", "0L AS cell", "false AS anchor", "address AS known"
        )
        return label_cells(unsplit_members).select("doc_id", "label")

    # Replicate a few anchors to every part, so a huge near-duplicate cluster connects through them.
    members = lookup_join(
        members, large_tiles, "tile", spread_by="address", how="left"
    ).fillna({"parts": 1})
    anchor_expr = f"parts > 1 AND (address = tile.pivot OR pmod(xxhash64(address), count) < {_NUM_ANCHORS})"
    cells_expr = "if(anchor, sequence(0L, parts - 1), array(pmod(xxhash64(tile, address), parts)))"
    split_members = members.withColumn("anchor", F.expr(anchor_expr))
    split_members = split_members.selectExpr(
        "*", f"explode({cells_expr}) AS cell", "address AS known"
    )
    part_labels = checkpoint_and_free_shuffles(
        label_cells(split_members), "tile-labels"
    )
    cross_part_cells = _build_cross_part_cells(
        lookup_join(part_labels, large_tiles, "tile", spread_by="address")
    )
    return part_labels.unionByName(label_cells(cross_part_cells)).select(
        "doc_id", "label"
    )


def _build_cross_part_cells(part_labels: DataFrame) -> DataFrame:
    """Pair up the parts of large tiles, skipping pairs that cannot connect new components.

    Two sets need no comparison if both are in the tile's largest component or both are ``distant``.
    ``kind`` is a bitmask of these two flags, and two kinds are paired only if they share no bit.
    """
    members = part_labels.groupBy("tile", "address", "unshared", "distant")
    members = checkpoint_and_free_shuffles(
        members.agg(F.min("label").alias("known")), "tile-labels"
    )
    component_sizes = members.groupBy("tile", "known").count()
    largest_components = component_sizes.groupBy("tile").agg(
        F.max_by("known", "count").alias("core")
    )
    members = lookup_join(
        members,
        checkpoint_and_free_shuffles(largest_components, "tile-cores"),
        "tile",
        spread_by="address",
    )
    members = checkpoint_and_free_shuffles(
        members.selectExpr("*", "int(known = core) + 2 * int(distant) AS kind"), "kinds"
    )

    part_size = PART_SETS * _PAIRED_PART_FACTOR
    part_counts = (
        _num_parts(f"count_if(kind = {kind})", part_size) for kind in range(4)
    )
    part_counts = checkpoint_and_free_shuffles(
        members.groupBy("tile").agg(F.array(*part_counts).alias("parts")), "kinds"
    )
    pairings = lookup_join(
        members, part_counts, "tile", spread_by="address"
    ).selectExpr(
        "*",
        "4 * pmod(xxhash64(address), parts[kind]) + kind AS own",
        "posexplode(parts) AS (other_kind, other_parts)",
    )
    pairings = pairings.filter("kind & other_kind = 0 AND other_parts > 0")
    other_part_ids = F.expr("explode(sequence(other_kind, 4 * other_parts - 1, 4))")
    pairings = pairings.withColumn("other", other_part_ids)
    cell_expr = "shiftleft(least(own, other), 32) + greatest(own, other) AS cell"
    return pairings.selectExpr(
        "tile", "address", "unshared", "known", cell_expr, "false AS anchor"
    )


def _num_parts(count_expr: str, max_sets: int) -> Column:
    sets_per_part = f"greatest(2, least({max_sets}, shiftright({_MAX_SHINGLES_PER_PART}L, tile.band)))"
    return F.expr(f"ceil({count_expr} / {sets_per_part})")


def _assign_comparison_cells(members: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Assign cells so that each pair in a tile has opposite ``side`` values in exactly one cell.

    Two sets may share several tiles. ``earlier`` lists a set's preceding tiles, so that a pair is
    counted only in the first tile it shares.
    """
    part_counts = _num_parts("count", PART_SETS * _PAIRED_PART_FACTOR).alias("parts")
    part_counts = checkpoint_and_free_shuffles(
        members.groupBy("tile").count().select("tile", part_counts), "tile-parts"
    )
    tiles_by_set = members.groupBy("address", "unshared").agg(
        F.sort_array(F.collect_list("tile")).alias("tiles")
    )
    tiles_by_set = tiles_by_set.join(
        distinct_sets.select("address", "copies"), "address"
    )
    assignments = tiles_by_set.selectExpr("*", "posexplode(tiles) AS (nth, tile)")
    assignments = lookup_join(
        assignments, part_counts, "tile", spread_by="address", keys_from=members
    ).selectExpr(
        "*",
        "pmod(xxhash64(address), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    return assignments.selectExpr(
        *("tile", "address", "unshared", "copies", "false AS anchor"),
        "least(own, other) * parts + greatest(own, other) AS cell",
        "own - other AS side",
        "slice(tiles, 1, nth) AS earlier",
    )


def _map_cells(
    blocks: BlockStore,
    width: int,
    least: Fraction,
    work: Callable[[Rows, Cell], Rows],
    ddl: str,
    members: DataFrame,
) -> DataFrame:
    """Apply ``work`` to each cell's member rows (anchors first) and their shingle sets."""

    def attach_shingle_sets(block: Block, block_members: pa.Table) -> Columns:
        row_indices = block_members["address"].to_numpy() - block.first_address
        serialized_sets = [
            shingles.tobytes()
            for shingles in _compute_shingles(block["text"].take(row_indices), width)
        ]
        member_columns = {
            name: block_members[name].combine_chunks()
            for name in block_members.schema.names
        }
        return member_columns | {
            "doc_id": block["doc_id"].take(row_indices),
            "shingles": serialized_sets,
        }

    def process_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = []
        for _, rows in groupby(sorted_rows, itemgetter("tile", "cell")):
            rows = list(rows)
            shingle_sets = [
                np.frombuffer(row.pop("shingles"), np.uint64) for row in rows
            ]
            output_rows += work(
                rows, Cell(shingle_sets, _column_to_numpy(rows, "unshared"), least)
            )
            if len(output_rows) >= PART_SETS:
                yield output_rows
                output_rows = []
        yield output_rows

    # Recompute sets where their texts are stored, so only tile members are shuffled, and only once.
    assignment = F.struct(*members.drop("address", "unshared").columns)
    assignments = members.groupBy(
        address_to_block("address"), "address", "unshared"
    ).agg(F.collect_list(assignment).alias("places"))
    assignments_type = assignments.schema["places"].dataType.simpleString()
    cells = blocks.join(
        attach_shingle_sets,
        f"{_MEMBER_SCHEMA}, shingles binary, places {assignments_type}",
        assignments,
    )
    cells = (
        cells.select("*", F.inline("places")).drop("places").repartition("tile", "cell")
    )
    cells = cells.sortWithinPartitions("tile", "cell", F.desc("anchor"), "doc_id")
    return map_batches(cells, process_cells, ddl)


def _label_members(rows: Rows, cell: Cell) -> Rows:
    """Label each member with a ``doc_id`` from its component in the cell, preferring an anchor's.

    Members with the same ``known`` value are already connected.
    """
    roots = cell.connect(_column_to_numpy(rows, "known"))
    return [
        row | {"label": rows[root]["doc_id"], "distant": cell.is_distant(i)}
        for i, (row, root) in enumerate(zip(rows, roots))
    ]


def _count_similar_rows(rows: Rows, cell: Cell) -> Rows:
    """Count each member's similar rows as ``n``, skipping pairs that share an earlier tile.

    Each similar set is weighted by its number of ``copies``.
    """
    sides = _column_to_numpy(rows, "side")
    copies = _column_to_numpy(rows, "copies")
    earlier_tiles = [
        {(tile["pivot"], tile["band"]) for tile in row["earlier"]} for row in rows
    ]
    counts = np.zeros(len(rows), np.int64)
    for i, side in enumerate(sides):
        candidates = cell.possible_partners(i, among=sides[:i] == -side)
        matches = [
            j
            for j in candidates
            if earlier_tiles[i].isdisjoint(earlier_tiles[j]) and cell.are_similar(i, j)
        ]
        counts[matches] += copies[i]
        counts[i] += copies[matches].sum()
    return [
        {"address": row["address"], "n": count}
        for row, count in zip(rows, counts)
        if count
    ]


def _column_to_numpy(rows: Rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])
