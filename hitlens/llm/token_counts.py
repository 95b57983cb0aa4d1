"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves that begin at white space, where no
token can reach across. Two trees over the leaves hold sums of characters and
of tokens. An edit re-encodes the words it touches, up to the white space
around them, and updates the sums above their leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.tokens import encoder

LEAF_BYTES = 2048
TREES = "chars_tree array<int>, tokens_tree array<int>"
EDITED = "edited string, chars_tree array<int>, tokens_tree array<int>, n_tokens long, reencoded_chars long"
_SPACES = tuple(chr(b) for b in words.WHITE_SPACE)


def build(leaves: np.ndarray) -> np.ndarray:
    """A tree of sums: entry 1 holds the total, 2k and 2k + 1 the halves of k, the last half the leaves."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size : 2] + tree[size + 1 : 2 * size : 2]
        size //= 2
    return tree


def add(tree: np.ndarray, leaf: int, change: int) -> None:
    """Add to a leaf and to every sum above it."""
    node = len(tree) // 2 + leaf
    while node:
        tree[node] += change
        node //= 2


def find(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds a place, and the place where the leaf begins."""
    node, before = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if before + tree[node] <= place and tree[node + 1]:
            before += int(tree[node])
            node += 1
    return node - len(tree) // 2, before


def _leaf_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cut rows before white space that follows a word, at least LEAF_BYTES apart; row bounds are always cuts."""
    space = words.SPACED[data] == 0
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    slot = (cuts - bounds[words.row_of(cuts, bounds)]) // LEAF_BYTES
    row = words.row_of(cuts, bounds)
    first = np.append(True, (slot[1:] != slot[:-1]) | (row[1:] != row[:-1]))[: len(cuts)]
    return cuts[first & (slot > 0)]


def count_tokens(documents: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Count every text's tokens once: the kept columns in `document`, chars_tree and tokens_tree.

    The first entry of a tree is unused, the second is the text's total. Null
    and empty texts have trees of one empty leaf.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def count(texts: pa.Array) -> list[pa.Array]:
            data, bounds = words.text_bytes(texts)
            cuts = np.sort(np.concatenate([bounds, _leaf_bounds(data, bounds)])) if len(data) else bounds
            tokens = encoder(tokenizer).counts(data, cuts)
            chars = words.per_row(data & 0xC0 != 0x80, cuts)
            first = np.searchsorted(cuts, bounds[:-1], "right") - 1
            last = np.searchsorted(cuts, bounds[1:], "left")
            first = np.minimum(first, last)
            return [pa.array([build(values[a:b] if b > a else values[:0]) for a, b in zip(first, last)], pa.list_(pa.int32())) for values in (chars, tokens)]

        return count

    return annotate(documents, make, TREES, keep)


class EditedText:
    """A text with its trees; edits note which words must be encoded."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.text, self.chars, self.tokens = text, chars, tokens
        self.changed: list[tuple[int, int, str]] = []

    def edit(self, at: int, remove: int, insert: str) -> None:
        """Replace `remove` characters from `at` on; both are cut to the text's length."""
        text = self.text
        at = min(max(at, 0), len(text))
        end = min(at + max(remove, 0), len(text))
        low = max((text.rfind(s, 0, at) for s in _SPACES), default=-1)
        low = max(low, 0)
        high = min((p for p in (text.find(s, end) for s in _SPACES) if p >= 0), default=len(text))
        new = text[low:at] + insert + text[end:high]
        leaf, start = find(self.chars, low)
        home, leaves = leaf, len(self.chars) // 2
        while True:
            stop = start + int(self.chars[leaves + leaf])
            a, b = max(low, start), min(high, stop)
            if b > a:
                self.changed.append((leaf, -1, text[a:b]))
                add(self.chars, leaf, a - b)
            if stop >= high or leaf + 1 == leaves:
                break
            start, leaf = stop, leaf + 1
        self.changed.append((home, 1, new))
        add(self.chars, home, len(new))
        self.text = text[:low] + new + text[high:]


def apply_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's `edits` to its text and bring its trees up to date.

    `counted` has `document` with text and edits, an array of structs (at,
    remove, insert) in characters, applied one after the other; it also has
    both trees. Returns `document` with the edited text, the new trees,
    n_tokens and reencoded_chars. Null texts count as empty, null edits as none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                document = part.column("document")
                edits = document.field("edits").to_pylist()
                texts = [EditedText(t or "", np.array(c), np.array(n)) for t, c, n in zip(
                    document.field("text").to_pylist(), part.column("chars_tree").to_pylist(), part.column("tokens_tree").to_pylist())]
                for text, own in zip(texts, edits):
                    for e in own or []:
                        text.edit(e["at"] or 0, e["remove"] or 0, e["insert"] or "")
                regions = pa.array([region for t in texts for _, _, region in t.changed], pa.large_string())
                counts = iter(encoder(tokenizer).counts(*words.text_bytes(regions)).tolist())
                for text in texts:
                    for leaf, sign, _ in text.changed:
                        add(text.tokens, leaf, sign * next(counts))
                yield pa.RecordBatch.from_arrays([
                    document, pa.array([t.text for t in texts], pa.string()),
                    pa.array([t.chars for t in texts], pa.list_(pa.int32())), pa.array([t.tokens for t in texts], pa.list_(pa.int32())),
                    pa.array([int(t.tokens[1]) for t in texts], pa.int64()),
                    pa.array([sum(len(r) for _, _, r in t.changed) for t in texts], pa.int64()),
                ], names=["document", "edited", "chars_tree", "tokens_tree", "n_tokens", "reencoded_chars"])

    return counted.select("document", "chars_tree", "tokens_tree").mapInArrow(
        run, f"document {counted.schema['document'].dataType.simpleString()}, {EDITED}")
