import random
from itertools import combinations

import numpy as np
import pytest

from pollferry.llm import line_dedup
from pollferry.llm.line_dedup import dedup_lines
from pollferry.llm.postings import meetings, build_postings
from pollferry.llm.segments import NearDuplicateCriteria
from pollferry.sources.scratch import Workspace
from tests.llm.corpus import (
    find_components,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

LINE = "the quick brown fox jumps over the lazy dog"


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_chars: int
) -> list[tuple]:
    lines = {line for text in texts for line in text.split("\n")}
    pairs = combinations([line for line in lines if len(line) >= min_chars], 2)
    near_duplicate_pairs = [
        (a, b)
        for a, b in pairs
        if abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits
    ]
    components = find_components(lines, near_duplicate_pairs)
    canonical_by_line = {}
    rows = []
    for doc_id, text in enumerate(texts):
        retained_lines, exact_match_flags = [], []
        for line in text.split("\n"):
            if line in canonical_by_line:
                exact_match_flags.append(canonical_by_line[line] == line)
            else:
                canonical_by_line.update(dict.fromkeys(components[line], line))
                retained_lines.append(line)
        rows.append(
            (
                doc_id,
                len(retained_lines) + len(exact_match_flags),
                exact_match_flags.count(True),
                exact_match_flags.count(False),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize(
    ("max_edits", "block_load", "large"), [(2, 1_000_000, False), (3, 3_000, True)]
)
def test_matches_brute_force(request, spark, max_edits, block_load, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcé𝄞", k=rng.randint(10, 22))) for _ in range(45)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), "abcé𝄞")
        for _ in range(240)
    ]
    lines += [
        apply_random_edits(rng, base_lines[0], rng.randint(1, 4)) for _ in range(60)
    ]
    texts = ["\n".join(lines[start::60]) for start in range(60)]
    expected = brute_force_line_dedup(texts, max_edits, 12)
    assert sum(row[3] for row in expected) > 50
    assert (
        collect_sorted_tuples(
            dedup_lines(
                make_documents_df(spark, enumerate(texts)), max_edits, 12, block_load
            )
        )
        == expected
    )


def test_removes_line_with_one_word_replaced(spark):
    rng, rows = random.Random(1), []
    for doc_id, num_words in enumerate((40, 60, 120, 500, 3_000)):
        words = generate_text(rng, num_words).split()
        pos = rng.randrange(num_words)
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 5, " ".join([*words[:pos], "WXYZWXYZ", *words[pos + 1 :]])),
        ]
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, rows)), "doc_id", "n_near"
    ) == [(n, n // 5) for n in range(10)]


def test_edit_threshold_is_five_percent_of_shorter_line(spark):
    rng, rows, expected = random.Random(2), [], []
    for length in (59, 60, 79, 80, 99, 162, 399, 400, 1_500):
        for extra_edits in (0, 1):
            line = rng.choices("abcdefghé𝄞", k=length)
            variant = line.copy()
            for _ in range(length // 20 + extra_edits):
                variant.insert(rng.randint(0, len(variant)), "#")
            expected.append((len(rows), 1 - extra_edits))
            rows.append((len(rows), "".join([*line, "\n", *variant])))
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, rows)), "doc_id", "n_near"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "nearness",
    [
        NearDuplicateCriteria(2, 0.05, 20),
        NearDuplicateCriteria(3, 0.0, 12),
        NearDuplicateCriteria(0, 0.2, 5),
    ],
)
def test_near_duplicates_share_a_bucket_regardless_of_edit_positions(nearness):
    rng = random.Random(3)
    for length in [*range(nearness.min_chars, 700), 5_000]:
        line = "".join(chr(0x4E00 + rng.randrange(5_000)) for _ in range(length))
        num_edits = max(nearness.max_edits, int(length * nearness.edit_rate))
        edit_positions = {length * i // (num_edits + 1) + 1 for i in range(num_edits)}
        evenly_edited = "".join(
            "#" * (pos in edit_positions) + char for pos, char in enumerate(line)
        )
        shifted_variants = [
            line[num_edits // 2 :] + "#" * (num_edits // 2),
            ("#" * (num_edits // 2) + line)[:length],
        ]
        index_keys = set(nearness.segment_keys([line])[1].tolist())
        for variant in (
            "#" * num_edits + line,
            line + "#" * num_edits,
            evenly_edited,
            *shifted_variants,
            apply_random_edits(rng, line, num_edits),
        ):
            keys = [
                *nearness.segment_keys([variant])[1].tolist(),
                *nearness.probe_keys([variant])[1].tolist(),
            ]
            assert len(variant) < length or index_keys.intersection(keys)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 40_000)
    rows = [
        (None, f"{LINE}\nonly here"),
        (1, f"{LINE}\n\n \nYes.\n\n{LINE}"),
        (2, f"{LINE}s!\nYes!\nYes."),
        (2, f"{LINE}s!\nYes!\nYes."),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, f"x{long_text[:-1]}"),
    ]
    assert collect_sorted_tuples(dedup_lines(make_documents_df(spark, rows))) == [
        (1, 3, 1, 0, f"{LINE}\n\n \nYes.\n"),
        (2, 3, 1, 1, "Yes!"),
        (2, 3, 1, 1, "Yes!"),
        (3, 0, 0, 0, None),
        (4, 0, 0, 0, ""),
        (5, 1, 0, 0, long_text),
        (6, 1, 0, 1, ""),
        (None, 2, 1, 0, "only here"),
    ]


def test_rejects_max_edits_that_would_produce_empty_segments(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(make_documents_df(spark, []), max_edits=5, min_chars=5)


def test_lines_with_only_one_common_segment_do_not_share_a_bucket():
    rng = random.Random(4)
    criteria = NearDuplicateCriteria(2, 0.05, 20)
    lines = [
        LINE[:20] + "".join(chr(0x4E00 + rng.randrange(5_000)) for _ in range(380))
        for _ in range(50)
    ]
    index_keys = criteria.segment_keys(lines)[1].tolist()
    assert len(set(index_keys)) == len(index_keys)
    assert not set(index_keys).intersection(criteria.probe_keys(lines)[1].tolist())


@pytest.mark.parametrize(
    "nearness",
    [
        NearDuplicateCriteria(2, 0.05, 20),
        NearDuplicateCriteria(4, 0.0, 5),
        NearDuplicateCriteria(0, 0.3, 5),
    ],
)
def test_near_duplicates_share_a_bucket_at_max_allowed_edits(nearness):
    rng = random.Random(5)
    for _ in range(3_000):
        line = "".join(
            map(
                chr,
                rng.sample(range(0x4E00, 0x6000), rng.randint(nearness.min_chars, 130)),
            )
        )
        variant = apply_random_edits(
            rng, line, max(nearness.max_edits, int(len(line) * nearness.edit_rate))
        )
        keys = [
            *nearness.segment_keys([variant])[1].tolist(),
            *nearness.probe_keys([variant])[1].tolist(),
        ]
        assert len(variant) < len(line) or set(
            nearness.segment_keys([line])[1].tolist()
        ).intersection(keys)


def test_partitions_index_that_exceeds_filter_capacity(spark, monkeypatch):
    rng, index_partitions = random.Random(6), []
    base_lines = [
        "".join(rng.choices("abcé𝄞", k=length))
        for length in [34] * 6 + [37] * 6 + [38] * 20
    ]
    texts = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(3), "abcé𝄞")
        for _ in range(150)
    ]
    original_bucket_members = line_dedup._bucket_members
    monkeypatch.setattr(line_dedup, "MAX_KEYS", 250)
    monkeypatch.setattr(
        line_dedup,
        "_bucket_members",
        lambda *args: index_partitions.append(args[2])
        or original_bucket_members(*args),
    )
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_line_dedup(texts, 2, 20)
    assert max(partition.n_keys for partition in index_partitions) <= 250
    assert {partition.slices for partition in index_partitions} == {1, 2}


def test_intermediate_tables_do_not_store_a_row_per_segment(spark, monkeypatch):
    rng = random.Random(7)
    original_store = Workspace.store
    row_counts = []
    line = generate_text(rng, 2_000)
    texts = [f"{line} {doc_id}" for doc_id in range(40)]

    def store_and_count(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    deduplicated_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_near") == sort_rows(
        [(doc_id, min(doc_id, 1)) for doc_id in range(40)]
    )
    assert max(row_counts) < len(texts) * (len(line) // 20) / 4


def test_both_keys_of_a_segment_share_one_posting(spark):
    rng = random.Random(8)
    node_indices, keys = NearDuplicateCriteria(2, 0.05, 20).segment_keys(
        [generate_text(rng, 100) for _ in range(50)]
    )
    postings = build_postings(
        spark.range(50, numPartitions=1).toDF("node"), lambda _: (node_indices, keys), 0
    ).collect()
    assert sum(
        len(field) for row in postings for field in row if not isinstance(field, int)
    ) < 7.5 * len(keys)


def test_nodes_match_on_any_key_with_a_common_prefix_and_are_listed_once(spark):
    keys_by_node = [[1, 2, 3, 4, 5], [2], [6, 3], [4, 4], [7, 8], [9, 10], [9, 10], [5]]
    node_indices = np.array(
        [node for node, keys in enumerate(keys_by_node) for _ in keys]
    )
    keys = np.concatenate(keys_by_node) - 2**60
    postings_df = build_postings(
        spark.range(8, numPartitions=1).toDF("node"), lambda _: (node_indices, keys), 0
    )
    assert collect_sorted_tuples(meetings(postings_df), "first", "node") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 7),
        (5, 5),
        (5, 6),
    ]


def test_detects_near_duplicates_when_text_after_only_unchanged_segment_is_shifted(
    spark,
):
    rng, rows = random.Random(9), []
    for doc_id in range(100):
        # Lines of 54 to 56 characters are split into three 18-character segments.
        line = "".join(rng.choices("abcdefghé𝄞", k=55))
        edited_prefix = line[:20] + ("#" + line[20:45] if doc_id % 2 else line[21:45])
        rows.append((doc_id, f"{line}\n{edited_prefix}#{line[46:]}"))
    assert (
        collect_sorted_tuples(dedup_lines(make_documents_df(spark, rows)), "n_near")
        == [(1,)] * 100
    )


def test_matches_brute_force_with_repeated_phrases_and_low_byte_collisions(spark):
    rng = random.Random(10)
    alphabet = "ab\u0161\u0162"
    phrases = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(12)]
    texts = [
        apply_random_edits(
            rng, (rng.choice(phrases) * 45)[:45], rng.randrange(4), alphabet
        )
        for _ in range(80)
    ]
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_line_dedup(texts, 2, 20)
