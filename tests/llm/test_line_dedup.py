import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    lower,
    words,
)
from thinfile.llm.line_dedup import (
    deduplicated_lines,
    is_emptied,
    remove_duplicate_lines,
)
from thinfile.llm.neighbourhoods import HashedLines, is_within_edit_distance


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    tokens = line.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
    return " ".join(tokens)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_hash_keys_match_edit_distance_for_all_short_lines(max_edits):
    lines = [
        letters for length in range(3, 7) for letters in product("ab", repeat=length)
    ]
    hashed_lines = HashedLines(pa.array([" ".join(line) for line in lines]))
    segment_keys = [set(row) for row in hashed_lines.segment_keys(max_edits)]
    variants = [{} for _ in lines]
    for deletions in range(max_edits + 1):
        for block in hashed_lines.variants(deletions):
            for line_idx, key, gaps in zip(*block):
                variants[line_idx].setdefault(key, []).append(set(gaps))

    for a, b in combinations(range(len(lines)), 2):
        is_near_duplicate = edit_distance(lines[a], lines[b]) <= max_edits
        gap_pairs = (
            product(variants[a][key], variants[b].get(key, [])) for key in variants[a]
        )
        assert is_near_duplicate == any(
            len(left | right) <= max_edits
            for pairs in gap_pairs
            for left, right in pairs
        )
        assert is_near_duplicate == is_within_edit_distance(
            lines[a], lines[b], max_edits
        )
        assert segment_keys[a] & segment_keys[b] or not is_near_duplicate


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [random_text(n, 3 + n) for n in range(8)] + [random_text(0, 9)] * 4
    doc_lines = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5))
            for _ in range(5)
        ]
        for _ in range(50)
    ]
    expected, seen_lines = {}, []
    for doc_id, lines in enumerate(doc_lines):
        removed_lines = []
        for line_idx, line in enumerate(map(words, lines)):
            candidates = (
                (other, max_edits * (min(len(line), len(other)) >= 6))
                for other in seen_lines
            )
            if line and any(
                edit_distance(line, other) <= threshold
                for other, threshold in candidates
            ):
                removed_lines.append(line_idx)
            seen_lines.append(line)
        expected[doc_id] = (
            "\n".join(line for n, line in enumerate(lines) if n not in removed_lines),
            removed_lines,
        )

    docs = make_docs_df(
        spark, [Doc(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)]
    )
    rows = remove_duplicate_lines(docs, max_edits=max_edits).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in rows} == expected


def test_handles_edge_case_rows_and_lines(spark, rough_cluster):
    long_line = random_text(9007, 30_000)
    expected_texts = {
        Doc(1, "Menu\n\nfirst body\n \nMENU\n"): "Menu\n\nfirst body\n \n",
        Doc(2, " menu\r\n\nsecond body"): "\nsecond body",
        Doc(3, "first  body"): "",
        Doc(9500, f"own line\n{long_line} extra"): "own line",
        Doc(None, "second body\nlast"): "last",
        Doc(4, "echo " * 50_000 + "\n" + "echo " * 50_001): "echo " * 50_000,
    }
    docs = [*EDGE_CASE_DOCS, *expected_texts, *list(expected_texts)[:2]]
    emptied_ids = {3, 9006, 2**63 - 2}
    expected_texts |= {doc: "" for doc in docs if doc.doc_id in emptied_ids}
    deduped_df = remove_duplicate_lines(make_docs_df(spark, docs))
    rows = deduped_df.withColumn("emptied", is_emptied()).collect()
    expected = Counter((doc.doc_id, expected_texts.get(doc, doc.text)) for doc in docs)
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert {row.doc_id for row in rows if row.emptied is not False} == emptied_ids
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_docs_df(spark, [])).isEmpty()


def test_query_output_has_no_duplicate_lines(spark, small_data):
    rows = deduplicated_lines(spark, small_data).collect()
    lines = [tuple(words(line)) for row in rows for line in lower(row.text).split("\n")]
    assert max(Counter(filter(None, lines)).values()) == 1
    assert sum(row.n_removed for row in rows) > 0
