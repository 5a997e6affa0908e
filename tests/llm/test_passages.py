import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.effort import measured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words
from tests.scale import planned_as_if_large
from tillbook.llm import blocks, chaining, passage_bounds, passage_tile, passages
from tillbook.llm.arrays import unique_with_inverse, rebatch_by_group
from tillbook.llm.chaining import GAP_COST, Match, chains, extend_alignment
from tillbook.llm.passage_bounds import max_match_lengths, passage_candidate_mask
from tillbook.llm.passage_tile import search_tile
from tillbook.llm.words import hash_ngrams, hash_sequences, split_words


def gap(a: Match, b: Match) -> float:
    return GAP_COST * (b.start - a.stop + b.source_start - a.source_stop)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 150)] * 2, st.integers(1, 20)),
        min_size=1,
        max_size=12,
    )
)
def test_first_chain_has_optimal_score(triples):
    anchors = sorted(Match(x, x + n, y, y + n) for x, y, n in triples)
    best_scores = []
    for b in anchors:
        predecessor_scores = (
            score - gap(a, b)
            for a, score in zip(anchors, best_scores)
            if a.stop <= b.start and a.source_stop <= b.source_start
        )
        best_scores.append(b.words + max([0, *predecessor_scores]))
    result = chains(anchors)
    score = sum(a.words for a in result[0]) - sum(
        gap(a, b) for a, b in pairwise(result[0])
    )
    assert score == pytest.approx(max(best_scores))
    assert sorted(anchor for chain in result for anchor in chain) == anchors


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=8)] * 2)
def test_short_gap_alignment_matches_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    assert extend_alignment(a, b, closing=True) == (len(a), len(b), row[-1])


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)

    def pad_text(passage: list[str]) -> str:
        return " ".join(words(rng, 30) + passage + words(rng, 20))

    exact, fuzzy, short, masked, frequent, two_part = (
        words(rng, n) for n in (50, 120, 49, 52, 70, 120)
    )
    edited = [word for n, word in enumerate(fuzzy) if n != 45]
    edited[20], edited[70], edited[95:95] = "other", "words", ["put", "in"]
    texts = {
        1: pad_text(exact),
        2: "  Kept\twords " + "\n".join(exact) + " and the rest.",
        3: pad_text(fuzzy),
        4: pad_text(edited),
        5: pad_text(short),
        6: pad_text(short),
        7: pad_text(masked[:45]),
        8: pad_text(masked[-45:]),
        9: pad_text(masked),
        10: pad_text(masked),
        11: pad_text(words(rng, 60) * 3),
        12: "la di " * 3000,
        13: "la di " * 2000,
        14: pad_text(two_part),
        15: pad_text(two_part[:60] + words(rng, 40) + two_part[60:]),
        16: random_text(rng, 30_000),
    }
    texts[17] = texts[16]
    texts |= {100 + n: pad_text(frequent) for n in range(40)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 200))
    lines = [words(rng, rng.randint(15, 40)) for _ in range(5)]
    texts |= {300 + n: pad_text(sum(rng.choices(lines, k=5), [])) for n in range(30)}
    duplicate_text = random_text(rng, 55)
    rows = [
        *texts.items(),
        (900, duplicate_text),
        (900, duplicate_text),
        (None, pad_text(exact)),
    ]
    with pytest.MonkeyPatch.context() as patch, planned_as_if_large(spark):
        patch.setattr(passages, "BLOCK_BYTES", 8000)
        patch.setattr(blocks, "_FEWEST_KEYS_PER_SHARD", 1)
        result = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    return texts, {row.doc_id: row for row in result}, result


def test_removes_later_copy_and_preserves_surrounding_text(corpus):
    texts, by_id, _ = corpus
    assert (by_id[1].repeated, by_id[1].removed_words, by_id[1].text) == (
        True,
        0,
        texts[1],
    )
    assert by_id[2].text == "  Kept\twords and the rest."
    assert [tuple(passage) for passage in by_id[2].passages] == [(2, 52, 1, 30, 80, 0)]


def test_edited_passage_aligns_as_single_match(corpus):
    assert [tuple(passage) for passage in corpus[1][4].passages] == [
        (30, 151, 3, 30, 150, 5)
    ]


def test_keeps_unrelated_words_between_passages(corpus):
    assert [(p.start, p.stop) for p in corpus[1][15].passages] == [(30, 90), (130, 190)]


def test_keeps_short_and_intra_document_repeats(corpus):
    texts, by_id, _ = corpus
    for doc_id in (5, 6, 7, 8, 11, *range(200, 200 + len(EDGE_CASE_TEXTS))):
        assert (by_id[doc_id].repeated, by_id[doc_id].text) == (
            False,
            texts[doc_id] or "",
        )


def test_removes_all_exact_repeats_found_by_brute_force(corpus):
    texts, by_id, _ = corpus
    seen, docs_with_repeats = set(), 0
    for doc_id, text in sorted(texts.items()):
        tokens = (text or "").split()
        windows = [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]
        repeated = {
            j for i, window in enumerate(windows) if window in seen for j in (i, i + 49)
        }
        removed = {
            j
            for passage in by_id[doc_id].passages
            for j in range(passage.start, passage.stop)
        }
        assert repeated <= removed and len(removed) == by_id[doc_id].removed_words
        seen.update(windows)
        docs_with_repeats += bool(repeated)
    assert (
        docs_with_repeats > 50
        and by_id[10].removed_words == 52
        and by_id[17].text == ""
    )


def test_handles_duplicate_rows_and_null_ids(corpus):
    _, by_id, result = corpus
    assert sorted(row.removed_words for row in result if row.doc_id == 900) == [0, 55]
    assert by_id[None].removed_words == 50


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    result = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert [tuple(row) for row in result] == [
        (doc_id, False, 0, 0, [], "") for doc_id, _ in rows
    ]


def test_removes_evenly_edited_passages_down_to_min_identity(spark):
    # Synthetic passages with evenly spaced substitutions, which minimize the exact-match runs.
    rng, rows, expected = random.Random(5), [], {}
    for length, edits in [(50, 10), (55, 11), (60, 9), (59, 5), (60, 3)] * 8:
        passage = words(rng, length)
        copy = [*passage]
        for n in range(1, edits + 1):
            copy[n * (length + 1) // (edits + 1) - 1] = random_text(rng, 1)
        for variant, removed_words in ((passage, 0), (copy, length)):
            expected[len(rows)] = (True, removed_words)
            rows.append(
                (len(rows), " ".join(words(rng, 30) + variant + words(rng, 20)))
            )
    result = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: (row.repeated, row.removed_words) for row in result} == expected


def test_rejects_seeds_too_long_for_min_identity():
    with pytest.raises(ValueError, match="seed_words above 4"):
        passages.PassageRules(seed_words=5)


def edit_distance_rows(text: list[str], source: list[str], row: np.ndarray):
    """Yield the edit distance matrix rows that follow ``row``, one per word of ``text``."""
    source, offsets = np.array(source), np.arange(len(source) + 1)
    for word in text:
        substitution_costs = np.append(row[0] + 1, row[:-1] + (source != word))
        row = (
            np.minimum.accumulate(np.minimum(substitution_costs, row + 1) - offsets)
            + offsets
        )
        yield row


def brute_force_passages(text: list[str], source: list[str]):
    """Yield each span of 50+ words that aligns to ``source`` with matching ends and at most 20% edits."""
    is_match = np.array(text)[:, None] == np.array(source)
    for start in np.flatnonzero(is_match[:-49].any(axis=1)):
        offsets = np.arange(len(source) + 1)
        first_row = np.where(np.append(False, is_match[start]), 0, 999)
        first_row = np.minimum.accumulate(first_row - offsets) + offsets
        rows = [first_row, *edit_distance_rows(text[start + 1 : -1], source, first_row)]
        for stop, row in enumerate(rows[48:], start + 50):
            if 5 * row[:-1][is_match[stop - 1]].min(initial=999) <= stop - start:
                yield start, stop


@pytest.fixture(scope="module")
def quoted(spark):
    # Synthetic document groups: quotes of a passage, the passage itself, and a deliberately corrupted copy.
    rng, groups = random.Random(11), []
    for n in range(121):
        passage = words(rng, rng.randint(50, 140) if n else 52)
        copy = [*passage]
        for _ in range(
            int(len(passage) * (0.05, 0.1, 0.15, 0.2, 0.3)[n % 5]) if n else 0
        ):
            pos, (deleted, inserted) = rng.randrange(len(copy)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            copy[pos : pos + deleted] = words(rng, inserted)
        quotes = (
            [passage[pos : pos + 30] for pos in range(0, len(passage), 15)]
            if n % 2
            else []
        )
        if not n:
            quotes, copy[26] = [passage[:45], passage[-45:]], "other"
        groups.append(
            [words(rng, 9) + p + words(rng, 9) for p in (*quotes, passage, copy)]
        )
    id_ranges = [
        range(100 * n - len(group) + 1, 100 * n + 1) for n, group in enumerate(groups)
    ]
    texts = {
        n: text
        for doc_ids, group in zip(id_ranges, groups)
        for n, text in zip(doc_ids, group)
    }
    docs = documents(spark, [(n, " ".join(text)) for n, text in texts.items()])
    with pytest.MonkeyPatch.context() as patch, planned_as_if_large(spark):
        patch.setattr(passages, "BLOCK_BYTES", 20_000)
        patch.setattr(passages, "CONTEXTS_PER_PART", 2)
        return texts, {
            row.doc_id: row for row in passages.remove_repeated_passages(docs).collect()
        }


def test_earlier_quotes_do_not_mask_source_of_edited_copy(quoted):
    _, by_id = quoted
    assert [tuple(passage) for passage in by_id[0].passages] == [(9, 61, -1, 9, 61, 1)]
    assert [by_id[n].repeated for n in range(-3, 1)] == [False, False, True, True]


def test_removes_all_edited_copies_found_by_brute_force(quoted):
    texts, by_id = quoted
    spans_by_id = {
        n: list(brute_force_passages(texts[n], texts[n - 1]))
        for n in texts
        if n % 100 == 0
    }
    expected_ids = {n for n, spans in spans_by_id.items() if spans}
    assert {n for n in texts if by_id[n].passages} == expected_ids
    assert 90 < len(expected_ids) < len(spans_by_id)
    for n in expected_ids:
        for start, stop in spans_by_id[n]:
            assert any(p.start < stop and start < p.stop for p in by_id[n].passages)


def test_removed_passages_meet_length_and_identity_thresholds(quoted):
    texts, by_id = quoted
    for doc_id, row in by_id.items():
        for p in row.passages:
            source = texts[p.source_id][p.source_start : p.source_stop]
            *_, last_row = edit_distance_rows(
                texts[doc_id][p.start : p.stop], source, np.arange(len(source) + 1)
            )
            assert p.source_id < doc_id and last_row[-1] <= p.edits
            assert p.stop - p.start >= max(50, 5 * p.edits)


def test_short_boilerplate_line_avoids_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", 10)
    rng = random.Random(17)
    line = words(rng, 13)
    rows = [(n, " ".join(words(rng, 60) + line + words(rng, 60))) for n in range(400)]
    with measured(spark) as metrics:
        result = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in result) == rows
    assert metrics.largest_shuffle_rows < 2 * len(rows)


def test_multiple_waves_bound_shuffle_size_without_changing_results(spark, monkeypatch):
    # Synthetic texts: a shared line just under the minimum passage length, plus two corrupted copies.
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", 10)
    rng = random.Random(19)
    line = words(rng, 44)
    texts = [line + words(rng, 6) + words(rng, 150) for _ in range(60)]
    texts += [line + words(rng, 3) + texts[n][47:50] for n in (20, 40)]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    with measured(spark) as single_wave_metrics:
        expected = sorted(passages.remove_repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "FEWEST_WORDS_PER_WAVE", 1)
    with measured(spark) as multi_wave_metrics:
        assert sorted(passages.remove_repeated_passages(docs).collect()) == expected
    removed = [(row.doc_id, *passage) for row in expected for passage in row.passages]
    assert removed == [(60, 0, 50, 20, 0, 50, 3), (61, 0, 50, 40, 0, 50, 3)]
    assert (
        multi_wave_metrics.largest_shuffle_rows
        < 0.6 * single_wave_metrics.largest_shuffle_rows
    )


def test_candidate_mask_covers_entire_passage_and_source():
    # Synthetic passages, deliberately corrupted with the maximum allowed number of edits.
    rng = random.Random(23)
    rules = passages.PassageRules()
    for _ in range(300):
        copy = words(rng, rng.randint(50, 240))
        source = [*copy]
        edit_types = rng.sample([(1, 1), (1, 0), (0, 1)], rng.randint(1, 3))
        for pos in sorted(
            rng.sample(range(1, len(copy) - 1), len(copy) // 5), reverse=True
        ):
            deleted, inserted = rng.choice(edit_types)
            source[pos : pos + deleted] = words(rng, inserted)
        for passage, other in ((copy, source), (source, copy)):
            text = words(rng, 30) + passage + words(rng, rng.choice([0, 30]))
            other_trigrams = set(zip(other, other[1:], other[2:]))
            is_shared = np.array(
                [tuple(text[n : n + 3]) in other_trigrams for n in range(len(text))]
            )
            remaining_words = np.arange(len(text), 0, -1)
            is_candidate = passage_candidate_mask(
                rules, max_match_lengths(is_shared, 3), remaining_words
            )
            assert is_candidate[30 : 30 + len(passage)].all()


def test_substitutions_in_periodic_text_count_as_one_edit_each():
    texts = [[1] * 24 + [middle] * 12 + [2] * 24 for middle in (3, 4)]
    contexts = [
        {"doc_id": n, "address": n, "start": 0, "first": 0, "part": 0}
        | {"is_open": bytes([n] * 21), "words": np.array(text, np.uint32).tobytes()}
        for n, text in enumerate(texts)
    ]
    matches = search_tile(passages.PassageRules(), pa.Table.from_pylist(contexts))
    assert [(p["start"], p["stop"], p["edits"]) for p in matches] == [(0, 60, 12)]


@pytest.mark.parametrize("count", [0, 3, 50, 70])
@pytest.mark.parametrize("length", [1, 3, 4, 50])
def test_hash_ngrams_matches_hash_sequences(count, length):
    hashes = np.random.default_rng(1).integers(2**64, size=count, dtype=np.uint64)
    starts = np.arange(count - length + 1)
    expected = hash_sequences(hashes, starts, starts + length)
    assert hash_ngrams(hashes, starts, length).tolist() == expected.tolist()


def count_executed_lines(func) -> tuple[object, int]:
    """Return the result of ``func`` and its executed line count, a deterministic proxy for runtime."""
    count, previous_trace = 0, sys.gettrace()

    def trace(frame, event, argument):
        nonlocal count
        count += event == "line"
        return trace

    func()
    sys.settrace(trace)
    try:
        return func(), count
    finally:
        sys.settrace(previous_trace)


def make_tile(source: list[int], copy: list[int], seeds: int) -> pa.Table:
    contexts = [
        {"doc_id": n, "address": n, "start": 0, "first": 0, "part": 0}
        | {"is_open": bytes([n] * seeds), "words": np.array(text, np.uint32).tobytes()}
        for n, text in enumerate((source, copy))
    ]
    return pa.Table.from_pylist(contexts)


def test_alignment_exits_early_on_unrelated_words():
    result, line_count = count_executed_lines(
        lambda: extend_alignment([*range(100)], [*range(100, 200)])
    )
    assert result == (0, 0, 0) and line_count < 50


def test_periodic_text_aligns_in_few_steps_per_word():
    tile = make_tile(
        *([1] * 54 + [middle] * 12 + [2] * 54 for middle in (3, 4)), seeds=9
    )
    matches, line_count = count_executed_lines(
        lambda: search_tile(passages.PassageRules(), tile)
    )
    assert [(p["start"], p["stop"], p["edits"]) for p in matches] == [(0, 120, 12)]
    assert line_count < 45 * 120


def test_early_exit_does_not_change_alignments(monkeypatch):
    rng = random.Random(29)
    texts = [[rng.randrange(6) for _ in range(rng.randrange(60))] for _ in range(600)]
    pairs = [*pairwise(texts)]
    # Synthetic copies with every third word deliberately corrupted up to a cutoff.
    for cutoff in range(40):
        pairs.append(
            ([*range(99)], [-1 if n < cutoff and n % 3 == 0 else n for n in range(99)])
        )
    cases = [(*pair, closing) for pair in pairs for closing in (False, True)]
    alignments = [extend_alignment(*case) for case in cases]
    monkeypatch.setattr(chaining, "_early_runs", lambda _: [()])
    assert alignments == [extend_alignment(*case) for case in cases]


@pytest.mark.parametrize("most_cells", [0, 10**9])
def test_insertions_and_deletions_align_in_narrow_and_wide_batches(
    monkeypatch, most_cells
):
    monkeypatch.setattr(passage_tile, "_MOST_CELLS_ACCUMULATED", most_cells)
    copy = [*range(30), *range(37, 70), 200, 201, *range(70, 100)]
    matches = search_tile(
        passages.PassageRules(), make_tile([*range(100)], copy, seeds=1)
    )
    assert [tuple(p[name] for name in Match._fields) for p in matches] == [
        (0, 95, 0, 100, 9)
    ]


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_unique_with_inverse_handles_hashes_differing_only_in_low_bits(hashes):
    distinct, inverse = unique_with_inverse(np.array(hashes, np.uint64))
    assert (
        distinct.tolist() == sorted(set(hashes))
        and distinct[inverse].tolist() == hashes
    )


def test_chunked_hashing_does_not_change_hashes(monkeypatch):
    tokenized = split_words(pa.array([" ".join("x" * n for n in range(1, 80))]))
    hashes, starts = tokenized.hashes(), np.arange(30)
    monkeypatch.setattr("tillbook.llm.words._HASHES_PER_STEP", 7)
    assert tokenized.hashes().tolist() == hashes.tolist()
    expected = hash_sequences(hashes, starts, starts + 50)
    assert hash_ngrams(hashes, starts, 50).tolist() == expected.tolist()


def test_small_tiles_are_searched_in_batches(spark, monkeypatch):
    # Synthetic text pairs, each sharing a distinct line just under the minimum passage length.
    rng, tile_count, search_count = random.Random(31), *map(
        spark.sparkContext.accumulator, (0, 0)
    )

    def search_tile_spy(rules, contexts, *keys):
        tile_count.add(len(contexts["origin"].unique()))
        search_count.add(1)
        return search_tile(rules, contexts, *keys)

    monkeypatch.setattr(passages, "search_tile", search_tile_spy)
    lines = [words(rng, 44) for _ in range(200)]
    suffixes = [words(rng, 6), words(rng, 6)]
    rows = [
        *enumerate(" ".join(line + suffix) for line in lines for suffix in suffixes)
    ]
    result = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in result) == rows
    assert tile_count.value >= 200 and search_count.value < 20


def test_batched_search_matches_per_tile_search():
    # Deliberately corrupted copies of one synthetic passage, in one-part and two-part tiles.
    rng = random.Random(37)
    rules = passages.PassageRules()
    tiles = [[] for _ in range(40)]
    for tile, contexts in enumerate(tiles):
        for n in rng.sample(range(9), rng.randint(1, 6)):
            text = [
                word if rng.random() < 0.88 else 100 + n
                for word in range(rng.randint(45, 90))
            ]
            contexts.append(
                {"tile": tile, "doc_id": n, "address": n, "start": 0, "first": 0}
                | {"part": n * tile % 2, "is_open": bytes([n % 4 > 0] * 30)}
                | {"words": np.array(text, np.uint32).tobytes()}
            )
    per_tile = [
        p for tile in tiles for p in search_tile(rules, pa.Table.from_pylist(tile))
    ]
    batched = search_tile(rules, pa.Table.from_pylist(sum(tiles, [])), ["tile"])
    assert batched == per_tile and len(per_tile) > 10


@given(st.lists(st.integers(0, 9)), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    tables = [
        table["key"].to_pylist()
        for table in rebatch_by_group(batches, ["key"], target_rows)
    ]
    assert sum(tables, []) == sorted(keys)
    assert all(a[-1] < b[0] for a, b in pairwise(tables))
    assert all(table.index(table[-1]) < target_rows for table in tables)


def test_alignment_exits_early_after_common_prefix():
    result, line_count = count_executed_lines(
        lambda: extend_alignment([*range(100)], [0, 1, *range(100, 200)])
    )
    assert result == (2, 2, 0) and line_count < 50


@pytest.mark.parametrize(("repeats", "lengths"), [(39, set()), (40, {50})])
def test_match_requires_enough_word_occurrences_in_source(repeats, lengths):
    source = [1] * 20 + [2] * 10 + [1] * (repeats - 20)
    matches = search_tile(
        passages.PassageRules(), make_tile(source, [1] * 50, seeds=17)
    )
    assert {p["stop"] - p["start"] for p in matches} == lengths


@pytest.mark.parametrize("run", [1, 3])
def test_candidate_mask_matches_brute_force(monkeypatch, run):
    monkeypatch.setattr(passage_bounds, "_WORDS_PER_STEP", 200)
    rng = np.random.default_rng(41)
    rules = passages.PassageRules()
    remaining_words = np.concatenate(
        [np.arange(n, 0, -1) for n in rng.integers(1, 150, 30)]
    )
    max_lengths = np.minimum(
        max_match_lengths(rng.random(len(remaining_words)) < 0.85 - 0.15 * run, run),
        remaining_words,
    )
    match_counts, expected = max_lengths.tolist(), np.zeros(len(remaining_words), bool)
    for edits in range(50):
        for n, count in enumerate(match_counts):
            if count + edits >= max(50, 5 * edits):
                expected[n : n + min(count + edits, remaining_words[n])] = True
        match_counts = [
            length
            + max(match_counts[n + length : n + min(length + 2, remaining)], default=0)
            for n, (length, remaining) in enumerate(
                zip(max_lengths.tolist(), remaining_words.tolist())
            )
        ]
    assert (
        passage_candidate_mask(rules, max_lengths, remaining_words).tolist()
        == expected.tolist()
    )
    assert 0.05 < expected.mean() < 0.95
