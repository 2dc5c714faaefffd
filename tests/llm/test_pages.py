"""How the trees of two pages are matched."""

import pytest

from formsift.llm.pages import tree_match


@pytest.mark.parametrize("n", [3, 40, 300])
def test_lists_of_any_length_are_aligned_in_full(n):
    """A list that moved from one end to the other doesn't keep the paragraphs apart."""
    def paragraphs(page):
        return [["p", [["", f"{page} {i}"]]] for i in range(n)]

    a = ["html", [["ul", [["", "first"]]], *paragraphs("a")]]
    b = ["html", [*paragraphs("b"), ["ul", [["", "last"]]]]]
    score, pairs = tree_match(a, b, {})
    assert score == 1 + 2 * n
    assert pairs == [(i + 1, i) for i in range(n)]
