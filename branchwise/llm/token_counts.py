"""Update token counts incrementally after edits, without re-encoding the whole document.

A document is encoded once into a segment tree whose leaves are runs of whole pre-tokens. The tree
is an array column, about a tenth of the size of the text, and can be stored alongside it. An edit
re-encodes only the leaves that overlap it or its context, and updates their ancestors' sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    get_string_buffers,
    iter_slice_bounds,
)
from branchwise.llm.segment_tree import TOKENS, SegmentTree
from branchwise.llm.tokenizing import CUT_CONTEXT, Encoder, broadcast_tokenizer

# Leaves are split when an insertion would grow them beyond this multiple of their target size.
_LEAF_OVERFLOW_FACTOR = 2

_EDIT_RESULT_SCHEMA = "text string, tree array<int>, reencoded long"
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": pa.list_(pa.int32()), "reencoded": pa.int64()}
)


class Edit(NamedTuple):
    """A replacement of the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


class TokenCounter:
    """Column functions that build and update trees with about ``leaf_size`` pre-tokens per leaf.

    A null text is treated as empty and has no tokens. Longer texts simply produce deeper trees.
    Rows are processed independently, including duplicates, and only the named columns are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        leaf_size: int = 32,
    ) -> None:
        self._trees = TokenTreeWorker(
            broadcast_tokenizer(spark, tokenizer_path), leaf_size
        )

    def tree(self, text: Column | str) -> Column:
        """Build the segment tree for a whole text."""
        worker = self._trees

        @F.arrow_udf("array<int>")
        def build_token_trees(texts: pa.Array) -> pa.Array:
            sums = [tree.sums.ravel() for tree in worker.build(texts.fill_null(""))]
            return build_list_array(
                np.concatenate(sums), sizes_to_offsets(np.array([len(s) for s in sums]))
            )

        return build_token_trees(text)

    @staticmethod
    def tokens(tree: Column | str) -> Column:
        """Return the total token count stored in a tree."""
        return F.get(tree, 2 + TOKENS).cast("long")

    def edited(self, text: str, tree: str, edits: str) -> Column:
        """Return a struct of the edited ``text``, its ``tree`` and the ``reencoded`` character count.

        ``edits`` is an array of structs like :class:`Edit`, in any order, whose offsets all refer
        to the unedited text. Offsets are clamped to the text, and a null replacement is treated as
        empty. Edits with null offsets or contained in another edit are ignored, and an edit that
        overlaps the end of another is trimmed to start after it. Insertions at the same offset keep
        their order. Rows without edits are unchanged. Editing raises an error if the tree's length
        does not match the text.
        """
        worker = self._trees

        @F.arrow_udf(_EDIT_RESULT_SCHEMA)
        def edit_token_trees(
            texts: pa.Array, sums: pa.Array, edit_lists: pa.Array
        ) -> pa.Array:
            results = [None] * len(texts)
            for row in np.flatnonzero(texts.is_valid()):
                old_tree = SegmentTree(np.array(sums[row].values).reshape(-1, 2))
                row_edits = [
                    Edit(*map(e.get, Edit._fields))
                    for e in edit_lists[row].as_py()
                    if e
                ]
                new_text, new_tree, reencoded_chars = worker.edit(
                    texts[row].as_py(), old_tree, row_edits
                )
                results[row] = (new_text, new_tree.sums.ravel(), reencoded_chars)
            return pa.array(results, _ARROW_EDIT_RESULT_TYPE)

        # Only the texts and trees of rows with edits are sent to Python.
        has_edits = F.size(edits) > 0
        udf_inputs = (
            F.when(has_edits, value)
            for value in (F.coalesce(text, F.lit("")), F.col(tree))
        )
        unchanged = F.struct(F.col(text), F.col(tree), F.lit(0)).cast(
            f"struct<{_EDIT_RESULT_SCHEMA}>"
        )
        return F.coalesce(edit_token_trees(*udf_inputs, edits), unchanged)


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its character span, and the edits within that span."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[Edit]


class TokenTreeWorker:
    """Executor-side implementation of :class:`TokenCounter`."""

    def __init__(self, tokenizer: Broadcast, leaf_size: int) -> None:
        self._tokenizer = tokenizer
        self._leaf_size = leaf_size
        self._encoder: Encoder | None = None

    def build(self, texts: pa.Array) -> Iterator[SegmentTree]:
        for bounds in iter_slice_bounds(texts):
            for prefix_sums in self._cuts(texts[bounds]):
                yield SegmentTree.over(
                    _build_leaves(prefix_sums, self._leaves_needed(prefix_sums))
                )

    def edit(
        self, text: str, tree: SegmentTree, edits: list[Edit]
    ) -> tuple[str, SegmentTree, int]:
        """Apply edits and return the new text, its tree and the number of re-encoded characters."""
        if tree.characters != len(text):
            raise ValueError("the token tree was built for another text")
        edits = _normalize_edits(edits, len(text))
        regions = _find_dirty_regions(tree, edits)
        region_texts = [
            _splice(text, region.start, region.end, region.edits) for region in regions
        ]

        overflow_leaves = []
        for region, prefix_sums in zip(
            regions, self._cuts(pa.array(region_texts, pa.string()))
        ):
            capacity, required = (
                region.last_leaf - region.first_leaf + 1,
                self._leaves_needed(prefix_sums),
            )
            leaves = _build_leaves(
                prefix_sums,
                required if required > _LEAF_OVERFLOW_FACTOR * capacity else capacity,
            )
            tree.update(region.first_leaf, leaves[:capacity])
            overflow_leaves += [
                (region.last_leaf + 1, leaf) for leaf in leaves[capacity:]
            ]
        if overflow_leaves:
            all_leaves = np.insert(tree.leaves, *zip(*overflow_leaves), axis=0)
            tree = SegmentTree.over(all_leaves[all_leaves.any(axis=1)])
        return _splice(text, 0, len(text), edits), tree, sum(map(len, region_texts))

    def _leaves_needed(self, prefix_sums: np.ndarray) -> int:
        return -(-(len(prefix_sums) - 1) // self._leaf_size)

    def _cuts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield, for each text, the prefix sums of characters and tokens at its chunk boundaries."""
        self._encoder = self._encoder or Encoder(self._tokenizer.value)
        encoded = self._encoder.encode(texts)
        continuation_offsets = np.flatnonzero(
            get_string_buffers(texts)[0] & 0xC0 == 0x80
        )
        char_offsets = encoded.chunk_bytes - np.searchsorted(
            continuation_offsets, encoded.chunk_bytes
        )
        prefix_sums = np.column_stack([char_offsets, encoded.chunk_tokens])
        for first, last in zip(encoded.text_chunks[:-1], encoded.text_chunks[1:]):
            yield prefix_sums[first : last + 1]


def _build_leaves(prefix_sums: np.ndarray, num_leaves: int) -> np.ndarray:
    """Distribute a text's chunks evenly across ``num_leaves`` leaves."""
    boundaries = prefix_sums[
        np.arange(num_leaves + 1) * (len(prefix_sums) - 1) // max(1, num_leaves)
    ]
    return boundaries[1:] - boundaries[:-1]


def _normalize_edits(edits: list[Edit], text_length: int) -> list[Edit]:
    """Clamp edits to the text, sort them by offset and resolve overlaps."""
    clamped = []
    for start, end, replacement in edits:
        if start is not None and end is not None:
            start = max(0, min(start, text_length))
            clamped.append(
                Edit(start, max(start, min(end, text_length)), replacement or "")
            )
    clamped.sort(key=lambda edit: (edit.start, edit.end > edit.start, -edit.end))
    normalized, prev_end = [], 0
    for edit in clamped:
        if edit.start >= prev_end or edit.end > prev_end:
            normalized.append(edit._replace(start=max(edit.start, prev_end)))
            prev_end = edit.end
    return normalized


def _find_dirty_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    """Find the leaf ranges to re-encode, padded so no edit can invalidate their outer boundaries."""
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit.start - CUT_CONTEXT)
        last_leaf, _, end = tree.locate(edit.end + CUT_CONTEXT - 1)
        if regions and first_leaf <= regions[-1].last_leaf:
            regions[-1].last_leaf, regions[-1].end = last_leaf, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end, [edit]))
    return regions


def _splice(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
