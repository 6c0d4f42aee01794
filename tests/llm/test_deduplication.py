"""Check connected components, SimHash groups and line deduplication against brute force.

All test texts are synthetic.
"""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from rainlane.llm import queries, simhash
from rainlane.llm.components import EDGE_SCHEMA, connected_components
from rainlane.llm.frames import materialize_with_stats
from rainlane.llm.line_dedup import dedupe_lines
from rainlane.llm.minhash import MinHashConfig, band_keys, compute_signatures
from rainlane.llm.simhash import SimHashConfig
from rainlane.operators import joins
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_text,
    find_connected_components,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def test_long_paths_and_star_graphs_contract_over_multiple_passes(frame):
    rng = random.Random(1)
    edges = [
        *pairwise(range(400)),
        *((-1, n) for n in range(1_000, 1_300)),
        (2**63 - 1, -(2**63)),
    ]
    edges += [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(200)]
    edges_df = frame(EDGE_SCHEMA, [*edges, *edges[:9], (7_777, 7_777), (None, 5)])
    actual = collect_rows(connected_components(edges_df, links_per_task=100).rows)
    nodes = {node for edge in edges for node in edge}
    expected = find_connected_components(nodes, edges)
    assert sorted(node for node, _ in actual) == sorted(nodes)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_simhash_groups_match_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(2)
    original = generate_random_text(rng, 400)
    texts = [text for (text,) in read_table_rows(tiny_dir, "documents", "text")[:60]]
    texts += [
        *EDGE_CASE_TEXTS,
        "same " * 999,
        *(apply_random_edits(rng, original, n // 8) for n in range(40)),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = find_connected_components(range(len(texts)), edges)
    assert len(set(components.values())) < len(set(fingerprints))
    corpus = write_corpus(tmp_path, documents=list(enumerate(texts)))
    expected = [(n, f"{fingerprints[n]:016x}", components[n]) for n in components]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("tile_size", "group_size"), [(4_096, 10**6), (7, 10**6), (3, 1)]
)
def test_tiling_and_blocking_preserve_connectivity(frame, tile_size, group_size):
    rng, fingerprints = random.Random(3), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(12):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = [
        (a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    config = SimHashConfig(tile_size=tile_size, group_size=group_size)
    actual = collect_rows(
        simhash.build_fingerprint_edges(
            materialize_with_stats(frame("fingerprint bigint", signed)), config
        )
    )
    assert find_connected_components(signed, actual) == find_connected_components(
        signed, edges
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 1), (10**8, 5), (10**11, 15)]
)
def test_similar_fingerprints_share_a_blocking_key_at_any_scale(
    n_fingerprints, n_masks
):
    rng = random.Random(4)
    masks = simhash.build_blocking_masks(n_fingerprints, SimHashConfig())
    assert len(masks) == n_masks
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    rows = [(3, "a b", "x"), (2, "A  b", "y"), (2, "A  b", "y"), (None, "a b", "z")]
    rows += [
        (None, "alone", "v"),
        (None, "alone", "v"),
        (2, "other", "u"),
        (9, None, None),
        (10, "", ""),
    ]
    deduped_df = simhash.drop_near_duplicates(frame(f"{DOCS_SCHEMA}, key string", rows))
    assert_same_rows(deduped_df, [rows[1], rows[4], rows[6], rows[7]])


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


@pytest.mark.parametrize("n_words", [7, 20, 150])
def test_minhash_estimates_jaccard_with_high_lsh_recall_at_threshold(n_words):
    rng, config = random.Random(5), MinHashConfig()
    lines = [generate_random_text(rng, n_words) for _ in range(1_000)]
    prefixes = [line[: 8 + int(0.8 * (len(line) - 7))] for line in lines]
    shingle_sets = [
        (shingles(a), shingles(b)) for a, b in zip(lines, prefixes, strict=True)
    ]
    jaccard = np.mean([len(a & b) / len(a | b) for a, b in shingle_sets])
    agreement = compute_signatures(lines, config) == compute_signatures(
        prefixes, config
    )
    assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
    assert (band_keys(lines, config) == band_keys(prefixes, config)).any(
        axis=1
    ).mean() > 0.995


def reference_line_dedup(docs, config, is_candidate):
    occurrences = [
        ((doc_id is None, doc_id or 0, line_number), stripped)
        for doc_id, text in docs
        for line_number, line in enumerate((text or "").split("\n"))
        if (stripped := line.strip(" \t\r\f\v"))
    ]
    first_pos = {line: pos for pos, line in sorted(occurrences, reverse=True)}
    shingle_sets = {line: shingles(line) for line in first_pos}
    edges = [
        (first_pos[a], first_pos[b])
        for a, b in combinations(first_pos, 2)
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= config.threshold
        and is_candidate(a, b)
    ]
    duplicates = {pos for pos, _ in occurrences} - {
        *find_connected_components(first_pos.values(), edges).values()
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        removed = [
            n
            for n in range(len(lines))
            if (doc_id is None, doc_id or 0, n) in duplicates
        ]
        yield doc_id, text and "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        ), removed


def make_near_duplicate_docs():
    rng, lines = random.Random(6), []
    for n_words in (8, 25, 25, 60):
        variants = [generate_random_text(rng, n_words)]
        for _ in range(45):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        lines += variants
    lines += [generate_random_text(rng, 9) for _ in range(30)] + [
        "",
        " ",
        "Menu",
        " Menu\r",
        "menu",
    ] * 6
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    return [
        *docs,
        docs[3],
        (None, f"{lines[0]}\nnameless"),
        *enumerate(EDGE_CASE_TEXTS, 1_000),
    ]


def test_line_dedup_matches_brute_force(frame):
    docs = make_near_duplicate_docs()
    config = MinHashConfig()
    actual = dedupe_lines(frame(DOCS_SCHEMA, docs), config).drop("n_lines")
    assert_same_rows(actual, reference_line_dedup(docs, config, lambda a, b: True))


def test_anchors_tiling_and_salting_preserve_matches_within_buckets(frame, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = make_near_duplicate_docs()
    config = MinHashConfig(bands=1, rows=1)

    def in_same_bucket(a, b):
        return len(np.unique(band_keys([a, b], config))) == 1

    actual = dedupe_lines(frame(DOCS_SCHEMA, docs), config, tile_chars=700).drop(
        "n_lines"
    )
    assert_same_rows(actual, reference_line_dedup(docs, config, in_same_bucket))


def test_large_document_keeps_first_occurrence_of_each_line(frame):
    rng = random.Random(5)
    lines = [generate_random_text(rng, 8) for _ in range(100)]
    last_line = generate_random_text(rng, 8)
    result = dedupe_lines(
        frame(DOCS_SCHEMA, [(1, "\n".join([*lines * 2_000, last_line]))])
    ).first()
    assert (result.text, result.n_lines) == ("\n".join([*lines, last_line]), 200_001)
