"""SentencePiece token ids with seeded merge-dropout, and the way back to the text.

A word's characters are merged pair by pair, best-scored piece first, as the
model's own encoder does; but some merges are skipped when their turn comes,
drawn by a hash of the seed, the row's key and the word's place in the text.
So every occurrence of a word is cut on its own, a text gets other
segmentations under other seeds or keys, the same ones under the same, and
with a dropout of 0 those of the model itself. Characters without a piece
become byte pieces, so decoding restores every text exactly.

A word's pieces follow from which of its merges are skipped. Occurrences that
skip the same merges, mostly none or one, therefore share the work: each word
has a tree whose branches are the merges skipped, filled as they are drawn.
The model's encoder cuts words that skip nothing; other branches are merged together in arrays, one merge per word and step;
`merge_word` states the same rule for one word with an agenda and handles
very long ones.
"""

from __future__ import annotations

import heapq
import os
import re

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.shingles import mixed

#: Words longer than this go through the agenda one by one.
LONG = 32
#: Words merged together, so that their arrays stay in the CPU's cache.
ROWS = 1024
#: Bytes of the texts encoded together (a longer text is encoded alone), and of the words remembered before starting afresh.
CHUNK, REMEMBERED = 1 << 21, 1 << 26
#: A word's text and its place in a dictionary, in bytes.
ENTRY = 160
_NONE = np.int64(1) << 40
# leading spaces belong to the next word; no piece crosses from a word into a space, or a line end
_WORDS = re.compile(r" *[^ \n]+| +|\n")


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the spans (start, length), end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Words:
    """Segmented words: a node for each word and each set of skipped merges met, with its pieces end to end.

    A node has `turns` merges that are made or skipped, the last skipped one
    being `last`; each later one could be skipped too and has a place in
    `branches`, from `first` on, for the node where it is (-1 if not met yet).
    """

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.words: list[str] = []
        self.pieces, self.branches = np.empty(0, np.int32), np.empty(0, np.int32)
        self.starts, self.lengths, self.turns, self.last, self.first, self.parent = (np.empty(0, np.int64) for _ in range(6))

    def size(self) -> int:
        """Bytes held, nearly."""
        # branches refer to their word's text and do not copy it
        return len(self.known) * ENTRY + len(self.words) * 8 + sum(a.nbytes for a in vars(self).values() if isinstance(a, np.ndarray))

    def add(self, words: list[str], pieces: np.ndarray, lengths: np.ndarray, turns: np.ndarray, last: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """The numbers of new nodes."""
        new = np.arange(len(self.words), len(self.words) + len(words))
        places = np.maximum(turns - last - 1, 0)
        self.words += words
        for name, more in (
            ("starts", len(self.pieces) + np.cumsum(lengths) - lengths), ("lengths", lengths), ("turns", turns), ("last", last),
            ("first", len(self.branches) + np.cumsum(places) - places), ("parent", parent),
            ("pieces", pieces), ("branches", np.full(places.sum(), -1, np.int32)),
        ):
            setattr(self, name, np.concatenate([getattr(self, name), more]))
        return new


@dataclass
class Pieces:
    """A model's pieces as arrays: which pairs merge into what, and the bytes of each piece."""

    model: bytes
    dropout: float
    seed: int
    _memory: _Words = field(default_factory=_Words)

    def __post_init__(self) -> None:
        self.encoder = sp = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.count = sp.get_piece_size()
        texts = [sp.id_to_piece(i) for i in range(self.count)]
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(self.count)]
        ids = {t: i for i, t in enumerate(texts) if not special[i]}
        self.of_byte = {int(t[1:-1], 16): i for i, t in enumerate(texts) if sp.is_byte(i)}
        if len(self.of_byte) < 256:
            raise ValueError("the model has no byte pieces, so texts could not be restored")
        order = sorted(range(self.count), key=lambda i: -sp.get_score(i))
        rank = {i: r for r, i in enumerate(order)}
        pairs = {}
        for text, i in ids.items():
            for cut in range(1, len(text)):
                left, right = ids.get(text[:cut]), ids.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self.count + right] = rank[i] * self.count + i
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        # a character is its piece, or -1 minus its code point; a space is written as the mark of a word's start
        self.of_char = -1 - np.arange(0x110000, dtype=np.int64)
        for text, i in ids.items():
            if len(text) == 1:
                self.of_char[ord(text)] = i
        mark = ids["▁"]
        self.of_char[0x20], self.of_char[0x2581] = mark, -1 - 0x2581
        values = {i: b for b, i in self.of_byte.items()}
        raw = [bytes([values[i]]) if i in values else b"" if special[i] else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.lengths = np.array([len(r) for r in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        # of the bytes that spell a character, only the first counts as one
        self.begins = np.array([0x80 > values.get(i, 0) or values[i] >= 0xC0 for i in range(self.count)], np.int64)

    def __reduce__(self):
        return Pieces, (self.model, self.dropout, self.seed)

    def _candidates(self, left, right):
        """Rank and piece of merging neighbours, packed in a number; _NONE if they do not merge."""
        key = left * self.count + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def _made(self, keys: np.ndarray, skipped: int) -> np.ndarray:
        """How many merges are made before the next skipped one, when so many have been skipped: each is with the same chance."""
        if self.dropout <= 0:
            return np.full(len(keys), _NONE)
        if self.dropout >= 1:
            return np.zeros(len(keys), np.int64)
        salt = np.array([self.seed, skipped + 1], np.int64).view(np.uint64)
        drawn = mixed(mixed(keys + mixed(salt[:1])) + mixed(salt[1:]))
        even = ((drawn >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)
        return np.minimum(np.log(even) / np.log1p(-self.dropout), float(_NONE)).astype(np.int64)

    def merge_word(self, word: str, key: int = 0) -> list[int]:
        """The pieces of one word: an agenda of candidate merges, best first, then leftmost."""
        keys = np.array([key]).astype(np.uint64)
        return self._merge_alone(word, lambda skipped: int(self._made(keys, skipped)[0]))[0]

    def _merge_alone(self, word: str, made: Callable[[int], int]) -> tuple[list[int], int]:
        """The pieces of one word and the number of merges made or skipped."""
        piece = self.of_char[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)].tolist()
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        agenda = []

        def propose(i: int) -> None:
            left, right = piece[i], piece[after[i]]
            if left >= 0 and right >= 0 and (found := self.pairs.get(left * self.count + right)) is not None:
                heapq.heappush(agenda, (found // self.count, i, left, right, found % self.count))

        for i in range(len(piece) - 1):
            propose(i)
        turn, skipped, skip = 0, 0, made(0)
        while agenda:
            _, i, left, right, whole = heapq.heappop(agenda)
            j = after[i]
            if piece[i] != left or j >= len(piece) or piece[j] != right:
                continue
            turn += 1
            if turn - 1 == skip:
                skipped += 1
                skip = turn + made(skipped)
                continue
            piece[i], piece[j], after[i] = whole, None, after[j]
            if after[i] < len(piece):
                before[after[i]] = i
                propose(i)
            if before[i] >= 0:
                propose(before[i])
        return self._with_bytes([p for p in piece if p is not None]), turn

    def _with_bytes(self, pieces: list[int]) -> list[int]:
        if min(pieces, default=0) >= 0:
            return pieces
        spelt = [[p] if p >= 0 else [self.of_byte[b] for b in chr(-1 - p).encode("utf-8", "surrogatepass")] for p in pieces]
        return [i for s in spelt for i in s]

    def merge_words(self, words: list[str], keys: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of many words, each under its key, end to end, and their numbers."""
        if self._memory.size() > REMEMBERED:
            self._memory = _Words()
        memory = self._memory
        new = list(set(words).difference(memory.known))
        if new:
            # the model's encoder writes a space before each text and takes ▁ for one
            plain = [w for w in new if w[0] == " " != w[-1] and "▁" not in w]
            other = list(set(new).difference(plain))
            for some, add in ((plain, self._whole), (other, self._branch)):
                none = np.full(len(some), -1)
                memory.known.update(zip(some, add(some, none, none).tolist()))
        node = np.fromiter(map(memory.known.__getitem__, words), np.int64, len(words))
        keys = np.broadcast_to(np.asarray(keys).astype(np.uint64), len(words))
        going, skipped = np.arange(len(words)), 0
        while len(going):
            here = node[going]
            made = self._made(keys[going], skipped)
            some = made < memory.turns[here] - memory.last[here] - 1
            going, here, made = going[some], here[some], made[some]
            if not skipped:
                # so long a word hardly ever skips the same merges again
                long = np.fromiter((len(words[i]) > LONG for i in going), bool, len(going))
                if long.any():
                    node[going[long]] = self._alone([words[i] for i in going[long]], keys[going[long]])
                    going, here, made = going[~long], here[~long], made[~long]
            place = memory.first[here] + made
            missing, at = np.unique(place[memory.branches[place] < 0], return_index=True)
            if len(missing):
                at = np.flatnonzero(memory.branches[place] < 0)[at]
                parent = here[at]
                found = self._branch([memory.words[i] for i in parent], memory.last[parent] + 1 + made[at], parent)
                memory.branches[missing] = found
            node[going] = memory.branches[place]
            skipped += 1
        lengths = memory.lengths[node]
        return memory.pieces[_ragged(memory.starts[node], lengths)], lengths

    def _alone(self, words: list[str], keys: np.ndarray) -> np.ndarray:
        """New nodes without branches for long words, each merged under its key."""
        found = [self.merge_word(w, k) for w, k in zip(words, keys)]
        none = np.full(len(words), -1)
        return self._memory.add(
            words, np.array([p for f in found for p in f], np.int32), np.array([len(f) for f in found]), np.zeros(len(words), np.int64), none, none
        )

    def _whole(self, words: list[str], last: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """New nodes for words that skip no merge, which the model's own encoder cuts."""
        found = self.encoder.encode([w[1:] for w in words], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(words))
        pieces = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
        left = np.add.reduceat(self.begins[pieces], np.cumsum(lengths) - lengths) if words else lengths
        turns = np.fromiter(map(len, words), np.int64, len(words)) - left
        return self._memory.add(words, pieces, lengths, turns, last, parent)

    def _branch(self, words: list[str], last: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """New nodes for words that skip the merges of their parent and the one numbered `last`; -1 stands for none."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        lengths, turns, groups, low = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for high in (6, 10, 16, LONG):
            some = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            for some in np.array_split(some, -(-len(some) // ROWS)) if len(some) else []:
                # each merge brings up to two new candidates
                skips = np.zeros((len(some), 3 * high), bool)
                row, skip, above = np.arange(len(some)), last[some], parent[some]
                while (more := skip >= 0).any():
                    row, skip, above = row[more], skip[more], above[more]
                    skips[row, skip] = True
                    skip, above = self._memory.last[above], self._memory.parent[above]
                groups.append((some, *self._merge_block([words[i] for i in some], sizes[some], high, skips)))
        some = np.flatnonzero(sizes > LONG)
        if len(some):
            long = [self._merge_alone(words[i], lambda skipped: int(_NONE)) for i in some]
            groups.append((some, np.array([p for w, _ in long for p in w], np.int32), np.array([len(w) for w, _ in long]), np.array([t for _, t in long])))
        for some, _, counts, taken in groups:
            lengths[some], turns[some] = counts, taken
        starts = np.cumsum(lengths) - lengths
        flat = np.empty(int(lengths.sum()), np.int32)
        for some, pieces, counts, _ in groups:
            flat[_ragged(starts[some], counts)] = pieces
        return self._memory.add(words, flat, lengths, turns, last, parent)

    def _merge_block(self, words: list[str], sizes: np.ndarray, width: int, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces end to end, their numbers, and the merges made or skipped; all words take their next merge together."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.arange(width) < sizes[:, None]
        piece = np.full(inside.shape, -1, np.int64)
        piece[inside] = self.of_char[codes]
        found = np.full(inside.shape, _NONE, np.int64)
        rows, at = np.nonzero(inside[:, 1:])
        found[rows, at] = self._candidates(piece[rows, at], piece[rows, at + 1])
        left, turns = sizes.copy(), np.zeros(len(words), np.int64)
        going_on = np.arange(len(words))
        columns = np.arange(width)
        while True:
            # two merges into the same piece have equal numbers, and argmin takes the leftmost
            at = found[going_on].argmin(axis=1)
            best = found[going_on, at]
            going = best < _NONE
            going_on, at, best = going_on[going], at[going], best[going]
            if not len(going_on):
                break
            skip = skips[going_on, turns[going_on]]
            turns[going_on] += 1
            found[going_on[skip], at[skip]] = _NONE
            live, at, best = going_on[~skip], at[~skip], best[~skip]
            shift = np.minimum(columns + (columns > at[:, None]), width - 1)
            row = live[:, None]
            piece[live], found[live] = piece[row, shift], found[row, shift]
            piece[live, at] = best % self.count
            left[live] -= 1
            found[live, np.maximum(left[live] - 1, 0)] = _NONE
            for more, here in ((at + 1 < left[live], at), (at > 0, at - 1)):
                r, c = live[more], here[more]
                found[r, c] = self._candidates(piece[r, c], piece[r, c + 1])
        kept = columns < left[:, None]
        flat = piece[kept]
        if flat.min() >= 0:
            return flat.astype(np.int32), left, turns
        # characters without a piece are spelt in bytes
        spelt = [self._with_bytes([p]) for p in flat[flat < 0].tolist()]
        counts = np.ones(len(flat), np.int64)
        counts[flat < 0] = [len(b) for b in spelt]
        out = np.repeat(flat, counts)
        out[out < 0] = [i for b in spelt for i in b]
        return out.astype(np.int32), np.add.reduceat(counts, np.cumsum(left) - left), turns

    def encode(self, texts: list[str], keys: list[int] | np.ndarray) -> pa.ListArray:
        """Token ids of texts, each under its key; an empty text has none."""
        # the model starts every text with a space of its own
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        places = _ragged(np.zeros(len(words), np.int64), counts).astype(np.uint64)
        own = np.repeat(mixed(np.asarray(keys, np.int64).view(np.uint64)), counts)
        pieces, lengths = self.merge_words([w for ws in words for w in ws], own + places)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts of lists of token ids."""
        ids, ends = tokens.flatten().to_numpy(), np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0))])
        lengths = self.lengths[ids]
        data = self.bytes[_ragged(self.starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[ends]
        whole = [data[a + 1 : b].tobytes() if b > a else b"" for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(whole, pa.binary()).cast(pa.string())

    def encode_column(self, texts: pa.Array, keys: pa.Array) -> pa.Array:
        """Structs of `token_ids` and `restored` for a column of any length, a few texts at a time."""
        parts, at = [], 0
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        while at < len(texts):
            count = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, "right")) - at or 1
            part = texts.slice(at, count)
            ids = self.encode(part.fill_null("").to_pylist(), keys.slice(at, count).to_numpy())
            same = pc.equal(self.decode(ids), part).fill_null(True)
            ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=part.is_null())
            parts.append(pa.StructArray.from_arrays([ids, same], names=["token_ids", "restored"]))
            at += count
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("token_ids", pa.list_(pa.int32())), ("restored", pa.bool_())]))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, model: bytes, text: str = "text", dropout: float = 0.1, seed: int = 1, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """`docs` with the columns `token_ids` (array of int) and `restored`.

    `restored` tells whether decoding gave back the whole text. A null text
    has null token_ids and counts as restored, an empty one has no tokens.
    Rows that differ in the columns `key` are cut independently of each other,
    so copies of a document vary if a column tells them apart.
    The model (half a megabyte) is broadcast; rows never leave their
    partition. Other columns pass through; the two names are replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model, dropout, seed))

    @F.arrow_udf("struct<token_ids:array<int>,restored:boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pieces.value.encode_column(texts, keys)

    whole = F.col(f"`{text}`")
    coded = docs.withColumn("token_ids", encode(whole, F.xxhash64(*[F.col(f"`{k}`") for k in key])))
    return coded.withColumn("restored", F.col("token_ids.restored")).withColumn("token_ids", F.col("token_ids.token_ids"))
