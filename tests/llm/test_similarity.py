"""Tests for the word sequence similarity check against a full edit distance computation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm.order_minhash import OrderMinHash
from tests.llm.test_near_duplicates import edit_distance

PARTS = st.lists(st.integers(0, 2), max_size=15)


@settings(max_examples=600, deadline=None, database=None)
@given(PARTS, PARTS, PARTS, PARTS)
def test_common_prefix_and_suffix_count_towards_similarity(
    prefix, first_middle, second_middle, suffix
):
    first = prefix + first_middle + suffix
    second = prefix + second_middle + suffix
    expected = edit_distance(first, second) <= max(len(first), len(second)) // 5
    assert (
        OrderMinHash().similar(np.array(first, np.uint64), np.array(second, np.uint64))
        == expected
    )
