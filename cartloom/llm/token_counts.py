"""Byte-pair encoding (BPE) token counts, updated incrementally after edits without re-encoding whole documents.

A BPE tokenizer first splits text into pre-tokens, and no token crosses their boundaries. A document's count is
therefore a sum over its pre-tokens, maintained in a segment tree. The tree is a regular column that can be persisted.
"""

from __future__ import annotations

from base64 import b64decode
from functools import partial

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartloom.llm.batches import with_computed
from cartloom.llm.columns import sanitise_text
from cartloom.llm.vocabularies import BYTE_PAIR_RANKS_FILE, read_vocabulary

# The GPT-2 style pre-tokenization pattern. It has no lookbehind and reads at most two characters past a match.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOOKAHEAD = 2

_PRE_TOKENS_PER_LEAF = 16
_MAX_PRE_TOKENS_PER_LEAF = 4 * _PRE_TOKENS_PER_LEAF
_PRE_TOKEN_CACHE_SIZE = 300_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64
_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by ``apply_edits``.

    ``vocabulary`` is the path to a BPE ranks file. Null or empty text has 0 tokens. Special token strings are encoded
    as ordinary text. Rows are processed independently, regardless of id or length.
    """
    return with_computed(
        docs,
        partial(_count, PreTokenCountCache(vocabulary)),
        [sanitise_text()],
        _TOKEN_COUNT_SCHEMA,
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, vocabulary: str | None = None
) -> DataFrame:
    """Apply edits, updating ``text``, ``n_tokens`` and ``token_tree`` and adding ``n_reencoded_chars``.

    ``edits`` is an array of (start, n_deleted, inserted), with zero-based code point offsets. Edits are applied in
    order, each clipped to the result of the previous one. Null arrays and edits with a null start are no-ops; any other
    null, including null text, is treated as empty. ``vocabulary`` must match the one used to count the documents.
    """
    inputs = [sanitise_text(), col("token_tree"), edits]
    schema = f"text string, {_TOKEN_COUNT_SCHEMA}, n_reencoded_chars bigint"
    return with_computed(
        counted_docs,
        partial(_apply_edits_to_batch, PreTokenCountCache(vocabulary)),
        inputs,
        schema,
    )


class PreTokenCountCache(dict):
    """A bounded cache of token counts, keyed by pre-token."""

    def __init__(self, vocabulary: str | None = None) -> None:
        self._rank_file = read_vocabulary(vocabulary, BYTE_PAIR_RANKS_FILE)
        self._encoding = None

    def __missing__(self, pre_token: str) -> int:
        if self._encoding is None:
            ranks = {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._rank_file.splitlines())
            }
            self._encoding = tiktoken.Encoding(
                "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        n_tokens = len(self._encoding.encode_ordinary(pre_token))
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = n_tokens
        return n_tokens

    def leaves(
        self, pre_tokens: list[str], leaf_size: int
    ) -> tuple[list[int], list[int]]:
        """Return the character and token counts for each chunk of ``leaf_size`` pre-tokens."""
        chunks = [
            pre_tokens[start : start + leaf_size]
            for start in range(0, len(pre_tokens), leaf_size)
        ]
        return [sum(map(len, chunk)) for chunk in chunks], [
            sum(map(self.__getitem__, chunk)) for chunk in chunks
        ]


class TokenTree:
    """A segment tree of character and token counts over chunks of pre-tokens.

    Node 1 is the root; node n has children 2n and 2n + 1.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_text(cls, text: str, counts: PreTokenCountCache) -> TokenTree:
        return cls(
            *map(
                _build_sum_tree,
                counts.leaves(PRE_TOKEN.findall(text), _PRE_TOKENS_PER_LEAF),
            )
        )

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def update(
        self, text: str, start: int, stop: int, counts: PreTokenCountCache
    ) -> int:
        """Update the tree after an edit that replaced ``start:stop`` to produce ``text``.

        Returns the number of re-encoded characters.
        """
        first, begin = self._leaf_at(max(start - _LOOKAHEAD, 0))
        last, last_begin = self._leaf_at(stop)
        end = last_begin + self.chars[last] + len(text) - self.chars[1]
        # Once a new pre-token ends on an existing leaf boundary, all later pre-tokens are unchanged.
        pre_tokens = []
        for match in PRE_TOKEN.finditer(text, begin):
            pre_tokens.append(match[0])
            while match.end() > end:
                last += 1
                end += self.chars[last]
            if match.end() == end:
                break
        self._replace_leaves(first, last + 1, pre_tokens, counts)
        return end - begin

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. The end of the text maps to the last leaf."""
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def _replace_leaves(
        self, first: int, stop: int, pre_tokens: list[str], counts: PreTokenCountCache
    ) -> None:
        leaf_size = len(pre_tokens) // (stop - first) + 1
        needs_rebuild = leaf_size > _MAX_PRE_TOKENS_PER_LEAF
        new_leaves = counts.leaves(
            pre_tokens, _PRE_TOKENS_PER_LEAF if needs_rebuild else leaf_size
        )
        for sums, leaves in zip((self.chars, self.tokens), new_leaves, strict=True):
            if needs_rebuild:
                sums[:] = _build_sum_tree(
                    [
                        n
                        for n in sums[len(sums) // 2 : first] + leaves + sums[stop:]
                        if n
                    ]
                )
            else:
                sums[first:stop] = leaves + [0] * (stop - first - len(leaves))
                _update_ancestors(sums, first, stop - 1)


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    _update_ancestors(sums, width, width + len(leaves) - 1)
    return sums


def _update_ancestors(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _count(counts: PreTokenCountCache, texts: pa.Array) -> tuple[list, list]:
    trees = [TokenTree.of_text(text, counts) for text in texts.to_pylist()]
    return [tree.n_tokens for tree in trees], [vars(tree) for tree in trees]


def _apply_edits_to_batch(
    counts: PreTokenCountCache, *columns: pa.Array
) -> list[tuple]:
    rows = []
    for text, tree_fields, edits in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        tree = (
            TokenTree(**tree_fields) if tree_fields else TokenTree.of_text(text, counts)
        )
        n_reencoded = 0
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                stop = min(
                    max(edit["start"] + (edit["n_deleted"] or 0), start), len(text)
                )
                text = text[:start] + (edit["inserted"] or "") + text[stop:]
                n_reencoded += tree.update(text, start, stop, counts)
        rows.append((text, tree.n_tokens, vars(tree), n_reencoded))
    return list(zip(*rows, strict=True))
