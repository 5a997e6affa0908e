"""Removing passages that an earlier document already has, word for word or lightly edited.

1. **Seed.** Every occurrence of a shared run of words is joined to the run's first occurrence, so a
   passage in a million documents makes a million matches, not a million squared.
2. **Chain.** A document's matches with one source are chained in order.
3. **Align.** Each chain is aligned with the source's words; what is long and close enough is cut.
4. **Search the rest.** A seed's first occurrence may hold too little of the passage. Seeds that are
   still uncut are therefore compared with every distinct earlier context of theirs, in tiles. The
   tiles are searched in waves, so that their shuffle never takes much more disk than the corpus.

Short seeds are all runs of ``seed_words``, a length that no passage can be edited enough to lose.
Long seeds are all runs of ``min_words``; through them, no exact repeat of that length is ever
missed. A seed is left out only where the unique runs around it prove that it is in no passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.llm.arrays import (
    SLICE_BYTES,
    Columns,
    Rows,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    unique_with_inverse,
    release_memory,
    run_offsets,
    transpose_cells,
    unflatten,
    rebatch_by_group,
)
from tillbook.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockStore,
    process_shard_messages,
    address_to_block,
    lookup_log_counts,
    count_hashes_across_blocks,
    get_reply_payloads,
)
from tillbook.llm.chaining import Match, align_chain, chains
from tillbook.llm.frames import arrow_schema, checkpoint_and_free_shuffles, map_batches
from tillbook.llm.passage_bounds import (
    range_coverage_mask,
    max_match_lengths,
    passage_candidate_mask,
)
from tillbook.llm.passage_tile import select_required_contexts, search_tile
from tillbook.llm.words import (
    WordSpans,
    hash_ngrams,
    split_words,
    count_remaining_words,
)

BLOCK_BYTES = 4 * 2**20
CONTEXTS_PER_PART = 8000
# A wave of tiles holds as many words as the corpus, or this many if that is more.
FEWEST_WORDS_PER_WAVE = 2**24

# Most tiles are tiny, so a search takes whole tiles until it has about this many contexts.
_CONTEXTS_PER_SEARCH = 256
# Seeds that first occur within one such section of a document are searched together.
_SECTION_WORDS = 64
_LOCATION_DTYPE = np.dtype([("address", "<i8"), ("position", "<i4")])
_SEED_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("place", _LOCATION_DTYPE)])
# Consecutive seeds of a text, from ``place`` on, that first occur in one section; their context.
# ``marks`` has a bit for each word of the section at which one of them first occurs.
_PIECE_DTYPE = np.dtype(
    [
        ("place", _LOCATION_DTYPE),
        ("section", _LOCATION_DTYPE),
        ("marks", "<i8"),
        ("seeds", "<i4"),
        ("start", "<i4"),
        ("stop", "<i4"),
    ]
)
_SECTION_KEYS = ["origin", "section"]
_SPAN_SCHEMA = (
    "start int, stop int, source_id long, source_start int, source_stop int, edits int"
)
_PASSAGE_SCHEMA = f"address long, source long, {_SPAN_SCHEMA}"
_CANDIDATE_SCHEMA = "age long, origin long, section int, first int, marks long, open_marks long, is_open binary"


@dataclass(frozen=True)
class PassageRules:
    """What counts as a repeated passage. Lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    # Ten edits leave 40 of 50 words in at most eleven runs, so one run has four words or more.
    seed_words: int = 4
    # A chain is aligned once its seeds cover this much: those 40 words less ten runs of three.
    min_seeded_words: int = 10
    # An alignment may run this far past a chain's outermost seeds.
    reach: int = 100

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_seeded_words <= self.min_words:
            raise ValueError(
                "0 < seed_words <= min_seeded_words <= min_words must hold"
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError("0 < min_identity <= 1 must hold")
        lengths = range(self.min_words, self.core_words + 1)
        intact = min(n // (int(n * self.edit_rate) + 1) for n in lengths)
        if self.seed_words > intact:
            raise ValueError(
                f"seed_words above {intact} would miss passages of this identity"
            )

    @property
    def edit_rate(self) -> float:
        """The edits allowed per word, and a trifle more so that rounding never loses one."""
        return 1 - self.min_identity + 1e-7

    @property
    def core_words(self) -> int:
        """Any longer passage has matches enough to split in two, and one part is a passage too."""
        return math.ceil((2 * self.min_words - 1) / self.min_identity)

    @property
    def shorter_words(self) -> int:
        """Around seeds, runs of this length are counted too: it takes more edits to spoil them."""
        return max(self.seed_words - 1, 1)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Cut from each text the passages that a document with a smaller id has too.

    Each row gives ``doc_id``; ``repeated``, whether it shares a passage, as copy or as source;
    ``n_words``; ``removed_words``; the ``passages`` cut, as word ranges in it and in their source;
    and the ``text`` that is left. Words lie between ASCII white space and compare exactly.

    A passage starts and ends with words that match its source, and has ``min_words`` or more. Its
    identity is one less the words changed, added or dropped per word of its length.

    Repeats within one text stay. A null text comes back empty. Of rows with the same id, repeated
    rows included, the one read first counts as the earlier; rows without an id count as the latest.
    Other columns are ignored.
    """

    def prepare(texts: pa.Array) -> tuple[Columns, int]:
        return {"text": texts}, len(split_words(texts).starts)

    def short_seeds(block: Block) -> np.ndarray:
        words = split_words(block["text"])
        return _hash_word_ngrams(
            rules.seed_words, words.hashes(), count_remaining_words(words.offsets)
        )[1]

    def shorter_runs(block: Block, stored: pa.Table) -> np.ndarray:
        words = split_words(block["text"])
        at, left = _find_context_words(block, words, _load_pieces(stored))
        around = words._replace(starts=words.starts[at], stops=words.stops[at])
        return _hash_word_ngrams(rules.shorter_words, around.hashes(), left)[1]

    blocks = BlockStore(docs, BLOCK_BYTES, prepare)
    counted = checkpoint_and_free_shuffles(
        count_hashes_across_blocks(blocks, short_seeds), "seed-counts"
    )
    send = partial(_build_seed_messages, rules, blocks.shards(keys_per_shard=1_000_000))
    firsts = process_shard_messages(
        blocks.join(send, MESSAGE_SCHEMA, counted), _resolve_first_locations
    )
    columns = (
        "address long, source long, anchors binary, excerpt_start int, excerpt_stop int"
    )
    matched = blocks.join(
        partial(_match, rules), f"{columns}, pieces binary", counted, firsts
    )
    matched = checkpoint_and_free_shuffles(matched, "chains")
    chained = matched.filter("source IS NOT NULL").drop("pieces")
    pieces = matched.filter("source IS NULL").select(
        address_to_block("address"), "pieces"
    )

    wanted = chained.select(address_to_block("source"), "source").distinct()
    sources = blocks.join(
        _fetch_source_words, "source long, source_id long, words binary", wanted
    )
    excerpts = lookup_join(
        chained,
        checkpoint_and_free_shuffles(sources, "sources"),
        "source",
        spread_by="address",
    )
    excerpt = (
        "substring(words, 4 * excerpt_start + 1, 4 * (excerpt_stop - excerpt_start))"
    )
    excerpts = excerpts.withColumns(
        {"excerpt": F.expr(excerpt), "block": address_to_block("address")}
    )
    excerpts = excerpts.drop("words")
    recounted = count_hashes_across_blocks(blocks, shorter_runs, pieces)
    columns = f"{_PASSAGE_SCHEMA}, {_CANDIDATE_SCHEMA}"
    settled = blocks.join(
        partial(_resolve_chains, rules), columns, excerpts, pieces, recounted
    )
    settled = checkpoint_and_free_shuffles(settled, "passages")
    passages = settled.filter("source IS NOT NULL").select(
        arrow_schema(_PASSAGE_SCHEMA).names
    )
    candidates = settled.filter("source IS NULL")
    candidates = candidates.select(
        "address", "start", "stop", *arrow_schema(_CANDIDATE_SCHEMA).names
    )
    passages = reduce(
        DataFrame.unionByName,
        _search_remaining_passages(rules, blocks, candidates),
        passages,
    )

    columns = (
        "doc_id long, repeated boolean, n_words long, removed_words long, "
        f"passages array<struct<{_SPAN_SCHEMA}>>, text string"
    )
    copied_from = passages.select(address_to_block("source"), "source").distinct()
    return blocks.join(
        _remove_block_passages,
        columns,
        passages.select("*", address_to_block("address")),
        copied_from,
    )


def _search_remaining_passages(
    rules: PassageRules, blocks: BlockStore, candidates: DataFrame
) -> Iterator[DataFrame]:
    """The passages through the open seeds of the candidates, whichever their source is, by wave.

    A section's contexts are salted into parts, and each two parts meet in one tile.
    """

    def each_task(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        for contexts in rebatch_by_group(batches, keys, _CONTEXTS_PER_SEARCH):
            if found := search_tile(rules, contexts, keys):
                yield found
            if contexts.nbytes > SLICE_BYTES:
                release_memory()

    keys = [*_SECTION_KEYS, "low", "high"]
    sought = candidates.filter("open_marks != 0").groupBy(*_SECTION_KEYS)
    sought = sought.agg(
        F.bit_or("open_marks").alias("sought"), F.max("age").alias("latest")
    )
    wanted = lookup_join(
        candidates,
        checkpoint_and_free_shuffles(sought, "sought"),
        _SECTION_KEYS,
        spread_by="address",
    )
    wanted = wanted.filter("marks & sought != 0 AND age <= latest")
    wanted = checkpoint_and_free_shuffles(
        wanted.drop("marks", "open_marks", "sought", "latest"), "candidates"
    )
    sections = wanted.groupBy(*_SECTION_KEYS).agg(
        F.ceil(F.count("*") / CONTEXTS_PER_PART).cast("int").alias("parts"),
        F.expr("sum(stop - start) AS words"),
        F.expr("min(address) < max(address) AS has_pairs"),
    )
    sections = checkpoint_and_free_shuffles(sections.filter("has_pairs"), "sections")
    words = sections.agg(F.expr("sum(words * parts)")).first()[0] or 0
    waves = math.ceil(words / max(blocks.keys, FEWEST_WORDS_PER_WAVE))
    wanted = lookup_join(
        wanted,
        sections.select(*_SECTION_KEYS, "parts"),
        _SECTION_KEYS,
        spread_by="address",
    )
    wanted = wanted.select("*", address_to_block("address"))

    columns = (
        "origin long, section int, parts int, part int, doc_id long, address long, "
        "start int, first int, is_open binary, words binary"
    )
    tile = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    tasks = blocks.shards(keys_per_shard=1_000_000)
    first_wave = F.pmod(F.xxhash64(*_SECTION_KEYS), waves)
    for wave in range(waves):
        needed = wanted.filter((F.col("parts") > 1) | (first_wave == wave))
        contexts = blocks.join(_extract_contexts, columns, needed)
        contexts = contexts.selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        contexts = contexts.filter(
            (first_wave + F.col("part") + F.col("other")) % waves == wave
        )
        contexts = contexts.withColumns(tile).drop("parts", "other")
        tiles = contexts.repartition(tasks, *keys).sortWithinPartitions(*keys)
        yield checkpoint_and_free_shuffles(
            map_batches(tiles, each_task, _PASSAGE_SCHEMA), "hidden-passages"
        )


def _hash_word_ngrams(
    length: int, word_hashes: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of so many words start among a block's words, and their hashes."""
    starts = np.flatnonzero(left >= length)
    return starts, hash_ngrams(word_hashes, starts, length)


def _candidate_ngram_mask(
    rules: PassageRules, shared: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Whether the run from each word on may be in a passage or its source, given the shared runs.

    An edit spoils at most ``seed_words`` runs, which bounds the unique runs of such a stretch.
    """
    run = rules.seed_words
    allowed = rules.seed_words * rules.edit_rate
    lengths = np.arange(rules.min_words, rules.core_words + 1)
    edits = (lengths * rules.edit_rate).astype(int)
    fewest_runs = max((lengths - edits).min() - run + 1, 1)
    fewest_shared = (lengths + 1 - run * (edits + 1)).min()

    is_shared = _indices_to_mask(shared, len(left))
    shared_before = lengths_to_offsets(is_shared)
    credit = shared_before - (1 - allowed) * np.arange(len(left) + 1)
    # A drop after each text's last word keeps the texts that follow from paying for its stretches.
    sizes = np.diff(np.flatnonzero(left == 1), prepend=-1)
    drops = run * (sizes + np.append(sizes, 0)[1:] + run)
    dropped = np.repeat(lengths_to_offsets(drops)[:-1].astype(float), sizes)
    best_after = np.maximum.accumulate((credit[1:] - dropped)[::-1])[::-1]
    needed = credit[:-1] - (allowed * (run - 1) + dropped)
    # Few words start a stretch that is long enough, and only those need its end looked up.
    far_enough = best_after[fewest_runs - 1 :]
    at = np.flatnonzero(far_enough >= needed[: len(far_enough)])
    at = at[left[at] - run + 1 >= fewest_runs]
    # A stretch right after a shared run reaches no further than the one that includes the run.
    at = at[(left[at - 1] == 1) | ~is_shared[at - 1]]
    stop = np.searchsorted(-best_after, -needed[at], side="right")
    stop = np.minimum(stop, at + left[at] - run + 1)

    is_seeded = shared_before[stop] - shared_before[at] >= fewest_shared
    return range_coverage_mask(at[is_seeded], stop[is_seeded], len(left))


def _extract_seeds(
    rules: PassageRules, block: Block, counted: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's seeds that may occur elsewhere too, the short ones first, and their lengths.

    Also, for each short one, the start and stop of the words that a passage through it may hold.
    """
    words = split_words(block["text"])
    word_hashes = words.hashes()
    left = count_remaining_words(words.offsets)
    short, hashes = _hash_word_ngrams(rules.seed_words, word_hashes, left)
    is_shared = lookup_log_counts(hashes, counted) > 0
    shared = short[is_shared]
    further = rules.min_words - rules.seed_words
    last_runs = shared[further:]
    long = last_runs[last_runs - shared[: len(last_runs)] == further] - further
    long = long[left[long] >= rules.min_words]
    possible = _candidate_ngram_mask(rules, shared, left)
    is_seed = is_shared & possible[short]
    short = short[is_seed]

    starts = np.concatenate([short, long])
    lengths = np.repeat([rules.seed_words, rules.min_words], [len(short), len(long)])
    rows = offsets_to_parent_indices(words.offsets)[starts]
    seeds = np.empty(len(starts), _SEED_DTYPE)
    seeds["hash"] = np.append(
        hashes[is_seed], hash_ngrams(word_hashes, long, rules.min_words)
    )
    seeds["doc_id"] = block["doc_id"].fill_null(2**63 - 1).to_numpy()[rows]
    seeds["place"]["address"] = block.first_address + rows
    seeds["place"]["position"] = starts - words.offsets[rows]

    edges = run_offsets(possible)
    alike = np.unique(np.searchsorted(short, np.append(edges, words.offsets)))
    after = np.searchsorted(edges, short[alike[:-1]], side="right")
    rows = rows[alike[:-1]]
    bounds = np.stack([edges[after - 1], edges[after] + rules.seed_words - 1])
    bounds = (
        bounds.clip(words.offsets[rows], words.offsets[rows + 1]) - words.offsets[rows]
    )
    return seeds, lengths, bounds.repeat(np.diff(alike), axis=1)


def _find_first_occurrences(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct seed's earliest occurrence, in hash order, and which of them each seed has."""
    distinct, which = unique_with_inverse(seeds["hash"])

    def least(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        found = np.full(len(distinct), 2**63 - 1)
        # A dtype that reached the task by pickle would send NumPy down a far slower path.
        np.minimum.at(found, groups, values.view(np.int64))
        return found

    tied, groups = np.arange(len(seeds)), which.astype(np.intp)
    for ages in (seeds["doc_id"], seeds["place"]["address"]):
        age = ages[tied]
        is_least = age == least(groups, age).take(groups)
        tied, groups = tied[is_least], groups[is_least]
    return seeds.take(least(groups, tied)), which


def _byte_shuffle(payloads: pa.Array, dtype: np.dtype) -> pa.Array:
    """Records with their like bytes side by side, where the shuffle's compression finds them."""
    return transpose_cells(payloads, (-1, dtype.itemsize))


def _byte_unshuffle(
    payloads: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return flatten(transpose_cells(payloads, (dtype.itemsize, -1)), dtype)


def _build_seed_messages(
    rules: PassageRules, shards: int, block: Block, counted: pa.Table
) -> Columns:
    firsts, _ = _find_first_occurrences(_extract_seeds(rules, block, counted)[0])
    parcels = block.send(firsts, firsts["hash"], shards)
    return {**parcels, "payload": _byte_shuffle(parcels["payload"], _SEED_DTYPE)}


def _resolve_first_locations(payloads: pa.Array) -> pa.Array:
    seeds, offsets = _byte_unshuffle(payloads, _SEED_DTYPE)
    firsts, which = _find_first_occurrences(seeds)
    return _byte_shuffle(
        unflatten(firsts["place"].take(which), offsets), _LOCATION_DTYPE
    )


def _match(
    rules: PassageRules, block: Block, counted: pa.Table, firsts: pa.Table
) -> Rows:
    """A row for each of the block's chains, and one without a source that holds its pieces."""
    seeds, lengths, bounds = _extract_seeds(rules, block, counted)
    _, which = unique_with_inverse(seeds["hash"])
    origins = _byte_unshuffle(get_reply_payloads(firsts), _LOCATION_DTYPE)[0].take(
        which
    )
    short = slice(bounds.shape[1])
    pieces = _merge_seeds_into_pieces(
        rules, seeds["place"][short], origins[short], bounds
    )
    last = {"address": block.first_address, "pieces": pieces.tobytes()}
    return [*_chain_seeds(rules, seeds, lengths, origins), last]


def _chain_seeds(
    rules: PassageRules, seeds: np.ndarray, lengths: np.ndarray, origins: np.ndarray
) -> Rows:
    matches = _merge_seeds_into_anchors(
        seeds["place"], origins, lengths, rules.min_seeded_words
    )
    return [
        {
            "address": address,
            "source": source,
            "anchors": np.array(chain, np.int32).tobytes(),
            "excerpt_start": max(chain[0].source_start - rules.reach, 0),
            "excerpt_stop": chain[-1].source_stop + rules.reach,
        }
        for address, source, anchors in matches
        for chain in chains(_drop_redundant_anchors(anchors))
        if sum(anchor.words for anchor in chain) >= rules.min_seeded_words
    ]


def _merge_seeds_into_anchors(
    places: np.ndarray, origins: np.ndarray, lengths: np.ndarray, fewest_words: int
) -> Iterator[tuple[int, int, list[Match]]]:
    """For each document and source that share enough, the seeds merged into maximal matches."""
    shift = origins["position"] - places["position"]
    copied = np.flatnonzero(origins["address"] != places["address"])
    columns = places["address"], origins["address"], shift, places["position"], lengths
    columns = [column[copied] for column in columns]
    order = np.lexsort(columns[::-1])
    address, source, shift, start, length = (column[order] for column in columns)
    # Each diagonal gets a range of its own, so that one running maximum serves all of them.
    diagonals = run_offsets(address, source, shift)
    base = np.repeat(diagonals[:-1] << 32, np.diff(diagonals))
    reached = np.maximum.accumulate(base + start + length)
    first = np.flatnonzero(base + start > np.concatenate([[-1], reached])[:-1])
    stop = (reached - base)[np.append(first, len(start))[1:] - 1]
    address = address[first]
    source = source[first]
    shift = shift[first]
    start = start[first]
    anchors = np.column_stack([start, stop, start + shift, stop + shift])
    pairs = run_offsets(address, source)
    is_enough = np.diff(lengths_to_offsets(stop - start)[pairs]) >= fewest_words
    for a, b in zip(pairs[:-1][is_enough], pairs[1:][is_enough]):
        yield address[a], source[a], [*starmap(Match, anchors[a:b].tolist())]


def _drop_redundant_anchors(anchors: list[Match]) -> list[Match]:
    """Drop anchors that two neighbours at least as long cover; periodic text has one per word."""
    kept, sizes = [], []
    for anchor in sorted(anchors):
        size = anchor.stop - anchor.start
        while (
            len(kept) > 1
            and size >= sizes[-1] <= sizes[-2]
            and anchor.start <= kept[-2].stop
        ):
            del kept[-1], sizes[-1]
        kept.append(anchor)
        sizes.append(size)
    return kept


def _fetch_source_words(block: Block, wanted: pa.Table) -> Columns:
    rows = wanted["source"].to_numpy() - block.first_address
    words = split_words(block["text"].take(rows))
    return {
        "source": rows + block.first_address,
        "source_id": block["doc_id"].take(rows),
        "words": unflatten(words.hashes().astype(np.uint32), words.offsets),
    }


def _resolve_chains(
    rules: PassageRules,
    block: Block,
    excerpts: pa.Table,
    stored: pa.Table,
    recounted: pa.Table,
) -> Columns:
    """The passages of a block's chains, and rows without a source for the pieces still in play."""
    words = split_words(block["text"])
    pieces = _load_pieces(stored)
    hashes = words.hashes()
    offsets = lengths_to_offsets(pieces["seeds"])
    place = pieces["place"]
    section = pieces["section"]
    rows = place["address"] - block.first_address
    piece_of = offsets_to_parent_indices(offsets)
    seeds = (words.offsets[rows] + place["position"] - offsets[:-1])[piece_of]
    seeds += np.arange(len(seeds))
    is_copy = (place["address"] != section["address"])[piece_of]

    at, left = _find_context_words(block, words, pieces)
    starts, shorter = _hash_word_ngrams(rules.shorter_words, hashes[at], left)
    is_shared = _indices_to_mask(
        starts[lookup_log_counts(shorter, recounted) > 0], len(at)
    )
    longest = max_match_lengths(is_shared, rules.shorter_words)

    def within(usable: np.ndarray) -> np.ndarray:
        seeded = max_match_lengths(
            _indices_to_mask(usable, len(hashes))[at], rules.seed_words
        )
        return _indices_to_mask(
            at[passage_candidate_mask(rules, np.minimum(longest, seeded), left)],
            len(hashes),
        )

    def in_piece(chosen: np.ndarray) -> np.ndarray:
        return _indices_to_mask(piece_of[chosen], len(pieces))

    in_copy = within(seeds[is_copy])
    passages = _align_chains(
        rules, block, hashes.astype(np.uint32), words.offsets, in_copy, excerpts
    )
    is_open = (
        is_copy
        & in_copy[seeds]
        & _uncovered_seed_mask(rules, block, words, seeds, passages)
    )
    candidates = {
        "address": place["address"],
        "start": pieces["start"],
        "stop": pieces["stop"],
        "age": block["doc_id"].fill_null(2**63 - 1).to_numpy()[rows],
        "origin": section["address"],
        "section": section["position"],
        "first": place["position"] - pieces["start"],
        "marks": pieces["marks"],
        "open_marks": pieces["marks"] * in_piece(is_open),
    }
    candidates = pa.table({name: values.copy() for name, values in candidates.items()})
    candidates = candidates.append_column("is_open", unflatten(is_open, offsets))
    candidates = candidates.filter(in_piece(within(seeds)[seeds]))
    both = pa.concat_tables([passages, candidates], promote_options="default")
    return {name: both[name].combine_chunks() for name in both.column_names}


def _indices_to_mask(chosen: np.ndarray, length: int) -> np.ndarray:
    flags = np.zeros(length, bool)
    flags[chosen] = True
    return flags


def _align_chains(
    rules: PassageRules,
    block: Block,
    hashes: np.ndarray,
    offsets: np.ndarray,
    in_copy: np.ndarray,
    excerpts: pa.Table,
) -> pa.Table:
    texts = np.split(hashes, offsets[1:])
    in_copy = np.split(in_copy, offsets[1:])
    passages = []
    for row in excerpts.to_pylist():
        anchors = np.frombuffer(row.pop("anchors"), np.int32).reshape(
            -1, len(Match._fields)
        )
        start = max(anchors[0, 0] - rules.reach, 0)
        stop = anchors[-1, 1] + rules.reach
        if not in_copy[row["address"] - block.first_address][start:stop].any():
            continue
        text = texts[row["address"] - block.first_address][start:stop]
        source = np.frombuffer(row.pop("excerpt"), np.uint32)
        origin = np.array([start, start, row["excerpt_start"], row["excerpt_start"], 0])
        chain = [Match(*anchor) for anchor in (anchors - origin).tolist()]
        for match in _extract_valid_passages(
            rules, chain, text.tolist(), source.tolist()
        ):
            passages.append(row | dict(zip(Match._fields, (origin + match).tolist())))
    types = dict.fromkeys(("address", "source", "source_id"), pa.int64())
    types |= dict.fromkeys(Match._fields, pa.int32())
    return pa.Table.from_pylist(passages, pa.schema(types))


def _extract_valid_passages(
    rules: PassageRules, chain: list[Match], text: list[int], source: list[int]
) -> Iterator[Match]:
    """A chain's passages. Of an alignment with too many edits, the long exact parts still count."""
    for match in align_chain(chain, text, source):
        parts = [match]
        if match.words - match.edits < rules.min_identity * match.words:
            parts = [
                anchor for anchor in chain if match.start <= anchor.start < match.stop
            ]
        yield from (part for part in parts if part.words >= rules.min_words)


def _merge_seeds_into_pieces(
    rules: PassageRules, places: np.ndarray, origins: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Short seeds joined into pieces. Two texts that share a seed have pieces of its section."""
    sections = origins.copy()
    sections["position"] //= _SECTION_WORDS
    at = np.arange(len(places))
    keys = (
        places["address"],
        places["position"] - at,
        sections["address"],
        sections["position"],
    )
    runs = run_offsets(*keys)
    # Periodic text stays in one section however long it is.
    runs = run_offsets(
        *keys, (at - np.repeat(runs[:-1], np.diff(runs))) // _SECTION_WORDS
    )
    first, last = runs[:-1], runs[1:] - 1
    pieces = np.empty(len(first), _PIECE_DTYPE)
    pieces["place"], pieces["section"] = places[first], sections[first]
    pieces["seeds"] = np.diff(runs)
    marks = np.int64(1) << origins["position"] % _SECTION_WORDS
    pieces["marks"] = np.bitwise_or.reduceat(marks, first)
    furthest = places["position"][first] + rules.seed_words - rules.core_words
    pieces["start"] = np.maximum(furthest, bounds[0, first])
    pieces["stop"] = np.minimum(
        places["position"][last] + rules.core_words, bounds[1, last]
    )
    return pieces


def _load_pieces(stored: pa.Table) -> np.ndarray:
    return flatten(stored["pieces"].combine_chunks(), _PIECE_DTYPE)[0]


def _find_context_words(
    block: Block, words: WordSpans, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The block's words in the context of some piece, and for each how many such words go on."""
    base = words.offsets[pieces["place"]["address"] - block.first_address]
    size = len(words.starts)
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, base + pieces["start"], 1)
    np.add.at(depth, base + pieces["stop"], -1)
    at = np.flatnonzero(depth.cumsum(dtype=np.int32) > 0)
    rows = offsets_to_parent_indices(np.searchsorted(at, words.offsets))
    return at, count_remaining_words(run_offsets(at - np.arange(len(at)), rows))


def _uncovered_seed_mask(
    rules: PassageRules,
    block: Block,
    words: WordSpans,
    seeds: np.ndarray,
    cut: pa.Table,
) -> np.ndarray:
    """Whether no passage holds the whole of the seed at each of these words of the block."""
    cut = cut.sort_by([("address", "ascending"), ("start", "ascending")])
    base = words.offsets[cut["address"].to_numpy() - block.first_address]
    reached = np.maximum.accumulate(np.append(0, base + cut["stop"].to_numpy()))
    reached = reached[
        np.searchsorted(base + cut["start"].to_numpy(), seeds, side="right")
    ]
    return reached < seeds + rules.seed_words


def _extract_contexts(block: Block, wanted: pa.Table) -> Columns:
    """The words around each wanted piece. Of equal sources the earliest is enough."""
    wanted = wanted.sort_by(
        [(name, "ascending") for name in ("age", "address", "start", "first")]
    )
    rows, which = np.unique(
        wanted["address"].to_numpy() - block.first_address, return_inverse=True
    )
    words = split_words(block["text"].take(rows))
    hashes = words.hashes().astype(np.uint32)
    starts, stops = (
        words.offsets[which] + wanted[name].to_numpy() for name in ("start", "stop")
    )
    around = [
        hashes[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, around), np.uint64)
    contexts = dict(zip(wanted.column_names, wanted.columns)) | {
        "part": pa.array(
            digests % wanted["parts"].to_numpy().astype(np.uint64), pa.int32()
        ),
        "doc_id": block["doc_id"].take(rows[which]),
        "words": pa.array(around, pa.binary()),
    }
    sections = list(zip(*(wanted[name].to_numpy().tolist() for name in _SECTION_KEYS)))
    needed = select_required_contexts(
        sections, contexts["words"], wanted["first"], wanted["is_open"]
    )
    return {name: column.take(needed) for name, column in contexts.items()}


def _remove_block_passages(
    block: Block, passages: pa.Table, copied_from: pa.Table
) -> Columns:
    words = split_words(block["text"])
    texts = block["text"].to_pylist()
    spans = [[] for _ in texts]
    order = ["start", "stop", "edits", "source_id", "source_start"]
    longest_first = [
        (name, "descending" if name == "stop" else "ascending") for name in order
    ]
    for passage in passages.sort_by(longest_first).to_pylist():
        own = spans[passage["address"] - block.first_address]
        if not own or passage["stop"] > own[-1]["stop"]:
            own.append(passage)

    removed = np.zeros(len(texts), np.int64)
    for row, own in enumerate(spans):
        if own:
            texts[row], removed[row] = _remove_spans(words, row, own)
    repeated = removed > 0
    repeated[copied_from["source"].to_numpy() - block.first_address] = True
    return {
        "doc_id": block["doc_id"],
        "repeated": repeated,
        "n_words": np.diff(words.offsets),
        "removed_words": removed,
        "passages": spans,
        "text": texts,
    }


def _remove_spans(words: WordSpans, row: int, spans: Rows) -> tuple[str, int]:
    """A text without the words of some spans and the white space after each, and their number."""
    starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
    goes = np.zeros(len(starts), bool)
    for span in spans:
        goes[span["start"] : span["stop"]] = True
    first, end = words.edges[row : row + 2]
    stays = np.repeat(
        np.append(True, ~goes), np.diff(starts, prepend=first, append=end)
    )
    return words.content[first:end][stays].tobytes().decode(), goes.sum()
