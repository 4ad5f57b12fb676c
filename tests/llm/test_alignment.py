import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwright.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    banded_edit_distance,
    smith_waterman,
)

sequences = st.lists(st.integers(0, 3), max_size=30)
thorough_settings = settings(
    max_examples=600, deadline=None, derandomize=True, database=None
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def local_alignment_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        prev_row, row = row, [0]
        for j, passage_token in enumerate(passage):
            diagonal = prev_row[j] + (
                MATCH if item_token == passage_token else -MISMATCH
            )
            row.append(max(0, diagonal, prev_row[j + 1] - GAP, row[-1] - GAP))
        best_score = max(best_score, *row)
    return best_score


@thorough_settings
@given(sequences, sequences, st.integers(0, 32))
def test_banded_edit_distance_is_exact_up_to_max_distance(source, target, max_distance):
    distance = edit_distance(source, target)
    assert banded_edit_distance(np.array(source), np.array(target), max_distance) == (
        distance if distance <= max_distance else None
    )


def test_band_widens_for_large_alignment_offset():
    source = np.arange(20_000)
    target = np.concatenate([-1 - np.arange(700), source[:-700]])
    assert (
        banded_edit_distance(source, target, 4000) == 1400
        and banded_edit_distance(source, target, 1399) is None
    )


@thorough_settings
@given(sequences, sequences)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )
