"""Prune a page to its main article using branch statistics from the site's style tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

from starloom.llm.page_outline import ARTICLE, ASIDE, CELL, MAIN

# Smoothing term so that text repeated on every page still gets a small score when selecting the main branch.
_MIN_IMPORTANCE = 0.02


def compute_keep_mask(branches: list[dict], threshold: float) -> list[bool]:
    """Return a mask keeping the branches around the main one that score at least ``threshold`` times its score.

    Each branch holds its own statistics, plus the ``importance`` and ``usual_chars`` of its style tree node.
    """
    scores = {
        index: (branch["importance"] + _MIN_IMPORTANCE)
        * (1 - branch["link_chars"] / branch["chars"])
        for index in _filter_to_article_element(
            branches, _exclude_boilerplate(branches)
        )
        if (branch := branches[index])["chars"] > branch["link_chars"]
    }
    if not scores:
        return [False] * len(branches)
    main_index = max(
        scores, key=lambda index: scores[index] * branches[index]["usual_chars"]
    )
    keep_indices = {
        index
        for index, score in scores.items()
        if score >= threshold * scores[main_index]
    }
    # Table cells inside the article are content even when they repeat across pages.
    keep_indices |= {
        index
        for index in scores
        if main_index < index < branches[main_index]["end"]
        and branches[index]["role"] == CELL
    }
    keep_indices &= _find_article_candidates(branches, main_index, keep_indices)
    return [index in keep_indices for index in range(len(branches))]


def _find_article_candidates(
    branches: list[dict], main_index: int, keep_indices: set[int]
) -> set[int]:
    """Find possible article branches by structure, since unmarked comments vary across pages as much as articles do.

    The article shares an enclosing branch with its headline. Later branches with a byline are treated as comments.
    """
    main_end = branches[main_index]["end"]
    heading_level, headline_index = min(
        (branches[index]["heading"], index)
        for index in keep_indices
        if index < main_end
    )
    root_index = (
        max(
            index
            for index in range(min(main_index, headline_index) + 1)
            if branches[index]["end"] > main_index
        )
        if heading_level == 1
        else 0
    )
    char_prefix_sums = [0, *accumulate(branch["chars"] for branch in branches)]

    def has_byline(index: int) -> bool:
        return (
            0
            < branches[index]["byline_chars"]
            < char_prefix_sums[branches[index]["end"]] - char_prefix_sums[index]
        )

    trailing_indices = _iter_unpruned_branches(
        branches,
        main_end,
        branches[root_index]["end"],
        lambda index: has_byline(index) and not has_byline(main_index),
    )
    return {*range(root_index, main_end), *trailing_indices}


def _iter_unpruned_branches(
    branches: list[dict], index: int, end: int, should_prune: Callable[[int], bool]
) -> Iterator[int]:
    """Yield branch indices from ``index`` to ``end`` (exclusive), skipping pruned branches and their descendants."""
    while index < end:
        if should_prune(index):
            index = branches[index]["end"]
        else:
            yield index
            index += 1


def _exclude_boilerplate(branches: list[dict]) -> list[int]:
    """Return the branch indices outside boilerplate subtrees, ignoring markers on wrappers of the whole article."""
    char_prefix_sums = [
        0,
        *accumulate(branch["chars"] - branch["link_chars"] for branch in branches),
    ]
    headline_prefix_sums = [
        0,
        *accumulate(branch["heading"] == 1 for branch in branches),
    ]
    main_prefix_sums = [0, *accumulate(branch["role"] == MAIN for branch in branches)]

    def is_boilerplate(index: int) -> bool:
        end = branches[index]["end"]
        contains_article = (
            headline_prefix_sums[end] > headline_prefix_sums[index]
            and char_prefix_sums[end] - char_prefix_sums[index]
            > 0.75 * char_prefix_sums[-1]
        )
        return (
            branches[index]["role"] == ASIDE
            and not contains_article
            and main_prefix_sums[end] == main_prefix_sums[index]
        )

    return list(_iter_unpruned_branches(branches, 0, len(branches), is_boilerplate))


def _filter_to_article_element(branches: list[dict], indices: list[int]) -> list[int]:
    """Restrict ``indices`` to the page's article or main element, if any. A missing headline identifies a teaser."""
    headline_level = min([2, *(branches[index]["heading"] for index in indices)])
    for role in (ARTICLE, MAIN):
        groups, end = [], 0
        for index in indices:
            if index >= end and branches[index]["role"] == role:
                groups.append([])
                end = branches[index]["end"]
            if index < end:
                groups[-1].append(index)
        groups_with_headline = [
            group
            for group in groups
            if any(branches[index]["heading"] == headline_level for index in group)
        ]
        article_indices = [
            index for group in groups_with_headline or groups for index in group
        ]
        if article_indices and (
            groups_with_headline
            and headline_level == 1
            or 3 * _count_chars(branches, article_indices)
            >= _count_chars(branches, indices)
        ):
            return article_indices
    return indices


def _count_chars(branches: list[dict], indices: list[int]) -> int:
    return sum(branches[index]["chars"] for index in indices)
