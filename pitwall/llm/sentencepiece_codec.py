"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Every word starts as single characters.  An agenda holds its adjacent symbol
pairs that form a vocabulary piece, ordered by the piece's score and then
from left to right; the best pair is merged and its neighbours' pairs enter
the agenda, until none is left.  Characters outside the vocabulary become
byte pieces.  No piece holds a space after another character or a line end
next to one, so the words between them are independent and each distinct one
is encoded once.  The new words of every Arrow batch are also encoded by the
sentencepiece library; a difference is an error.
Decoding uses the library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.word_table import WordIds, split_at_spaces, sum_by_text, text_slices

SPACE = "▁"
LINE = "\n"
#: Longer words are merged one at a time, on a heap.
SHORT_WORD = 48
#: Text encoded at once, and words that a task keeps: other steps of a job need memory too.
PART_BYTES = 4 << 20
KNOWN_WORDS = 200_000
_SHIFT = 21
_NO_PAIR = np.iinfo(np.int64).max
_GONE = (1 << _SHIFT) - 1


class PieceEncoder:
    """Encodes words by a score-ordered agenda of adjacent symbol pairs."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(lib.vocab_size())
        self.piece_ids = {
            lib.id_to_piece(i): i for i in every if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))
        }
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        probe = "Aa  Éé　ﬁ\n x "
        if (
            not all(map(lib.is_byte, self.byte_ids))
            or any(map(lib.is_unused, every))
            or any(re.search(f"[^{SPACE}]{SPACE}|{LINE}.|.{LINE}", p, re.DOTALL) for p in self.piece_ids)
            or lib.normalize(probe) != SPACE + probe.replace(" ", SPACE)
        ):
            raise ValueError(f"{model_file}: a merge-type vocabulary with byte pieces, a space prefix and no text normalisation is needed")
        order = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in self.piece_ids.values()}, reverse=True))}
        self.rank = {p: order[lib.get_score(i)] for p, i in self.piece_ids.items()}
        self._pair_table()
        self.table = WordIds(self.encode_words, KNOWN_WORDS)

    def _symbol(self, piece: str) -> int | None:
        return self.piece_ids.get(piece, len(self.byte_ids) + self.library.vocab_size() + ord(piece) if len(piece) == 1 else None)

    def _pair_table(self) -> None:
        """Every pair of symbols that forms a piece: sorted keys, with rank and piece."""
        pairs = []
        for piece, i in self.piece_ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << _SHIFT | right, self.rank[piece], i))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.pair_keys, self.pair_ranks, self.pair_pieces = (np.ascontiguousarray(c) for c in table.T)
        self.char_ids = np.full(0x110000, -1, np.int64)
        self.char_ids[:128] = self.byte_ids[:128]
        for piece, i in self.piece_ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i

    @staticmethod
    def _spaced(word: str) -> str:
        """A word with the space before it; one that starts a line has none."""
        return word if word.startswith(LINE) else SPACE + word.replace(" ", SPACE)

    def merge(self, word: str) -> list[int]:
        """Ids of one word; the agenda is a heap."""
        symbols = list(self._spaced(word))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            piece = symbols[left] + symbols[right]
            if piece in self.rank:
                heapq.heappush(agenda, (self.rank[piece], left, right, piece))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or after[left] != right or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        ids: list[int] = []
        for s in filter(None, symbols):
            ids += [self.piece_ids[s]] if s in self.piece_ids else [self.byte_ids[b] for b in s.encode()]
        return ids

    def merge_short(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short words of known characters, one merge in each at a time.

        ``symbols`` are the characters' ids of all words in a row and
        ``starts`` the words' first places.  The agenda is an array with the
        rank and place of each pair; its minimum over a word is the pair due.
        """
        n = len(symbols)
        symbols = np.append(symbols, _GONE)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[np.append(starts[1:], n) - 1] = n
        before[starts] = n
        due, becomes = np.full(n + 1, _NO_PAIR), np.zeros(n + 1, np.int64)

        def offer(left: np.ndarray) -> None:
            keys = symbols[left] << _SHIFT | symbols[after[left]]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            due[left] = np.where(self.pair_keys[at] == keys, self.pair_ranks[at] << 32 | left, _NO_PAIR)
            becomes[left] = self.pair_pieces[at]

        offer(np.arange(n))
        while True:
            best = np.minimum.reduceat(due[:n], starts)
            left = best[best != _NO_PAIR] & 0xFFFFFFFF
            if not len(left):
                break
            right = after[left]
            symbols[left], symbols[right], due[right] = becomes[left], _GONE, _NO_PAIR
            after[left] = after[right]
            before[after[left]] = left
            offer(left)
            previous = before[left]
            offer(previous[previous < n])
        stay = symbols[:n] != _GONE
        return symbols[:n][stay], np.add.reduceat(stay.astype(np.int64), starts)

    def encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Ids of words, checked against the library."""
        spaced = [self._spaced(w) for w in words]
        sizes = np.fromiter(map(len, spaced), np.int64, len(words))
        symbols = self.char_ids[np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        short = (sizes <= SHORT_WORD) & (np.minimum.reduceat(symbols, starts) >= 0)
        order = [w for w, s in zip(words, short, strict=True) if s]
        ids, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        if order:
            lengths = sizes[short]
            ids, counts = self.merge_short(symbols[np.repeat(short, sizes)], np.cumsum(lengths) - lengths)
        others = [w for w, s in zip(words, short, strict=True) if not s]
        merged = [self.merge(w) for w in others]
        order += others
        ids = np.concatenate([ids, *(np.array(m, np.int64) for m in merged)])
        counts = np.concatenate([counts, np.fromiter(map(len, merged), np.int64, len(merged))])
        self._check(order, ids)
        return order, ids, counts

    def _check(self, words: list[str], ids: np.ndarray) -> None:
        """Compare with the library's ids of a text that has each word on its own line."""
        lines = LINE + LINE.join(map(self._spaced, words))
        expected = np.array(self.library.encode(lines.replace(SPACE, " ")), np.int64)[1:]  # the first is a space
        end = self.byte_ids[ord(LINE)]
        if not np.array_equal(expected[expected != end], ids[ids != end]):
            raise ValueError("ids differ from the sentencepiece library's")

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words of a text with runs of spaces; all spaces but the first stay in the word."""
        return [w.removeprefix(" ") for w in re.findall("\n[^ \n]*| +[^ \n]*", " " + text)]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        texts = pc.replace_substring(texts, SPACE, " ")
        words, per_text = split_at_spaces(texts, "^ |  | \n", self._split)
        ids, sizes = self.table.of(words)
        counts = sum_by_text(sizes, per_text)
        blank = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return ids[~np.repeat(blank, counts)], np.where(blank, 0, counts)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """Begin id, piece ids and end id of every whole text.

    Returns a row per row of ``docs``: ``doc_id``, ``token_ids`` (binary:
    little-endian unsigned 32-bit integers) and, if ``decoded``, the text
    that these ids decode to.  A null text counts as empty and has the begin
    and end id alone; repeated rows and null ids pass through; other columns
    of ``docs`` are not read.  ``model_file`` must exist on every executor.
    """
    schema = "doc_id bigint, token_ids binary" + ", decoded_text string" * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        lib = encoder.library
        begin, end = (np.array([i], "<u4").tobytes() for i in (lib.bos_id(), lib.eos_id()))
        for part in (p for b in batches for p in text_slices(b, size=PART_BYTES)):
            ids, counts = encoder.encode_texts(part.column("text"))
            ids = ids.astype("<u4")
            ends = np.cumsum(counts)
            packed = [begin + ids[e - c : e].tobytes() + end for e, c in zip(ends, counts, strict=True)]
            columns = [part.column("doc_id"), pa.array(packed, pa.binary())]
            if decoded:
                columns.append(pa.array([lib.decode(np.frombuffer(p, "<u4").tolist()) for p in packed], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded_text"][: len(columns)])
            pa.default_memory_pool().release_unused()
        encoder.table.reset()  # the process outlives the task

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, schema)
