"""Byte-pair encoding with a SentencePiece vocabulary, by a table of prefixes.

Every prefix of a text has exactly one last token in its encoding. An automaton names the pieces that
end at a position; the right one is the piece whose neighbour, the last token of the rest, stays
apart from it when the two are encoded together. The table of these tokens is filled from left to
right, and the ids are then read backwards from the end. Words don't depend on each other, so each
step is an array operation over the new words of many texts: first on every word's first character,
then on every second one, and so on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import free_memory, read_table

SPACE_MARK = "▁"
#: Characters of encoded words that a worker remembers; it starts anew beyond.
REMEMBERED_CHARACTERS = 1_000_000
#: Texts are encoded in groups of about so many characters, and their new words in blocks of so many words.
GROUP_CHARACTERS = 500_000
BLOCK_WORDS = 20_000
#: Where fewer words than this are long enough for a step, plain loops finish them sooner than array operations.
FEW_WORDS = 32
NEVER = float("inf")


class Remembered:
    """A function of two small whole numbers for arrays of them, computed once per pair.

    It holds 2^bits results, the newest at each place, and computes the others again.
    """

    def __init__(self, function: Callable[[int, int], int], bits: int):
        self.function = function
        self.pairs = np.full(1 << bits, -1)
        self.results = np.zeros(1 << bits, np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = (a.astype(np.int64) << 21) | b
        places = (pairs * 0x9E3779B97F4A7C1 >> 35) & (len(self.pairs) - 1)
        found = self.results[places]
        new = np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            distinct, origin = np.unique(pairs[new], return_inverse=True)
            found[new] = np.array([self.function(p >> 21, p & 0x1FFFFF) for p in distinct.tolist()])[origin]
            self.pairs[places[new]], self.results[places[new]] = pairs[new], found[new]
        return found


class PieceEncoder:
    """Encodes like the library's default for a byte-pair model with byte fallback.

    Takes a serialized model. Its normalization must leave texts as they are but for the mark that
    stands for a space; other models raise a ValueError.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.library.normalize("ﬁ  Å ") != f"{SPACE_MARK}ﬁ{SPACE_MARK * 2}Å{SPACE_MARK}":
            raise ValueError("the model normalizes its input, which this encoder doesn't")
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.ids = {self.library.id_to_piece(i): i for i in range(len(self.library)) if not any(f(i) for f in special)}
        self.rank = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        if not joined <= self.ids.keys() or any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.ids):
            raise ValueError("the model has pieces across words, or characters that are no pieces")
        # No piece reaches over a space mark that follows another character. The group leaves out a word's first mark.
        self.spaced = re.compile(f"{SPACE_MARK}({SPACE_MARK}*[^{SPACE_MARK}]*)")
        self.built: dict[str, tuple[list[tuple[float, str, str]], bool]] = {}
        self.decimal = [str(i) for i in range(len(self.library))]
        self.texts = [""] * len(self.library)
        for piece, i in self.ids.items():
            self.texts[i] = piece
        # Id 0, the unknown piece, stands for a character that is no piece, and for nothing on the left.
        self.sizes = np.array([max(len(p), 1) for p in self.texts])
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # The automaton's states are the beginnings of pieces; each has a longest piece at its end, and each
        # piece a next shorter one.
        self.states = list(dict.fromkeys(chain([""], (p[:i] for p in self.ids for i in range(1, len(p) + 1)))))
        self.state_ids = {p: i for i, p in enumerate(self.states)}
        self.longest = np.array([self._piece_at_end(p) for p in self.states])
        self.shorter = np.array([self._piece_at_end(p[1:]) for p in self.texts])
        self.step = Remembered(self._step, 18)
        self.apart = Remembered(self._stay_apart, 21)
        self.step_once = lru_cache(1 << 15)(self._step)
        self.apart_once = lru_cache(1 << 15)(self._stay_apart)
        self.words: dict[str, tuple[int, ...]] = {}
        self.characters = 0

    def _piece_at_end(self, text: str) -> int:
        return next((self.ids[text[i:]] for i in range(len(text)) if text[i:] in self.ids), 0)

    def _step(self, state: int, character: int) -> int:
        text = self.states[state] + chr(character)
        return next(self.state_ids[text[i:]] for i in range(len(text) + 1) if text[i:] in self.state_ids)

    def _merges(self, piece: str) -> tuple[list[tuple[float, str, str]], bool]:
        """How merging the best pair again and again builds a piece from its characters.

        Per state, the rank of the next merge and the symbols at both ends; and whether the piece comes
        out whole.
        """
        parts, states = list(piece), []
        while True:
            rank, i = min(((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(NEVER, 0))
            states.append((rank, parts[0], parts[-1]))
            if rank == NEVER:
                return states, len(parts) == 1
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _states(self, piece: str) -> tuple[list[tuple[float, str, str]], bool]:
        if piece not in self.built:
            self.built[piece] = self._merges(piece)
        return self.built[piece]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Whether the texts of two pieces, written together, are encoded as these two pieces.

        Replays both pieces' merges in order of rank, leftmost first among equals, and looks for a
        merge over the border that comes before the next one on either side.
        """
        left = self.texts[left_id]
        after, whole = self._states(self.texts[right_id])
        if not left or not whole:
            return whole
        before, get, i, j = self._states(left)[0], self.rank.get, 0, 0
        while True:
            (a, _, end), (b, start, _) = before[i], after[j]
            over = get(end + start, NEVER)
            if over < a and over <= b:
                return False
            if a == b == NEVER:
                return True
            if a <= b:
                i += 1
            else:
                j += 1

    def _last_pieces(self, text: str, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The table: for each character, the last piece of the word's prefix that ends with it.

        The words come with the longest first, each after a character that is no part of it. The table
        holds 0 there and at characters that are no pieces, since nothing merges with them.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.int32)
        last = np.zeros(len(text), np.int32)
        state = np.zeros(len(starts), np.int32)
        reaching = np.cumsum(np.bincount(sizes)[::-1])[::-1].tolist()
        for i, words in enumerate(reaching[1:]):
            if words < FEW_WORDS:
                for start, size, before in zip(starts[:words].tolist(), sizes.tolist(), state.tolist()):
                    self._finish_word(text, last, range(start + i, start + size), before)
                break
            at = starts[:words] + i
            state = self.step(state[:words], codes[at])
            piece = self.longest[state]
            at, piece = at[piece > 0], piece[piece > 0]
            while len(at):
                apart = self.apart(last[at - self.sizes[piece]], piece) > 0
                last[at[apart]] = piece[apart]
                at, piece = at[~apart], self.shorter[piece[~apart]]
        return last

    def _finish_word(self, text: str, last: np.ndarray, rest: range, state: int) -> None:
        for at in rest:
            state = self.step_once(state, ord(text[at]))
            piece = self.longest.item(state)
            while piece and not self.apart_once(last.item(at - self.sizes.item(piece)), piece):
                piece = self.shorter.item(piece)
            last[at] = piece

    def _encode_words(self, words: list[str]) -> None:
        """Fill the table of last pieces, and read all words' ids backwards from their ends."""
        words.sort(key=len, reverse=True)
        text = "".join([" " + SPACE_MARK + w for w in words])
        self.characters += len(text)
        sizes = np.fromiter(map(len, words), int, len(words)) + 1
        stops = np.cumsum(sizes + 1)
        starts = stops - sizes
        last = self._last_pieces(text, starts, sizes)
        used = np.zeros(len(text), int)
        at = stops - 1
        while len(at):
            used[at] = 1
            at = at - self.sizes[last[at]]
            inside = at >= starts
            at, starts = at[inside], starts[inside]
        unknown = np.flatnonzero((last == 0) & (used == 1))
        spelled = [text[i].encode() for i in unknown.tolist()]
        used[unknown] = [len(b) for b in spelled]
        ids = np.repeat(last, used)
        ids[ids == 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        found, cuts = tuple(ids.tolist()), np.cumsum(used)[stops - 1].tolist()
        for word, i, j in zip(words, [0, *cuts], cuts):
            self.words[word] = found[i:j]

    def _split(self, text: str) -> list[str]:
        """A text's words, each with the space marks before it but for the first mark."""
        if not text:
            return []
        if "  " in text or SPACE_MARK in text or text[-1] == " " or text[0] == " ":
            return self.spaced.findall(SPACE_MARK + text.replace(" ", SPACE_MARK))
        return text.split(" ")

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, in order."""
        group, characters = [], 0
        for text in texts:
            group.append(self._split(text))
            characters += len(text)
            if characters > GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, characters = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[list[int]]:
        if self.characters > REMEMBERED_CHARACTERS:
            self.words.clear()
            self.characters = 0
        new = list(set(chain.from_iterable(group)).difference(self.words))
        for i in range(0, len(new), BLOCK_WORDS):
            self._encode_words(new[i:i + BLOCK_WORDS])
        for words in group:
            yield list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared(model: str | None):
    with open(model or default_model(), "rb") as file:
        return SparkSession.active().sparkContext.broadcast(file.read())


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """The token ids of a text as an array; a null text has none. ``model`` is a file on the driver."""
    shared = _shared(model)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(shared.value)
        for batch in texts:
            yield pd.Series(list(encoder.encode([t or "" for t in batch])), dtype=object)
        del encoder
        free_memory()
    return encode(text)


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text of an array of token ids; null for a null array."""
    shared = _shared(model)

    @F.pandas_udf("string")
    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(shared.value)
        for batch in rows:
            yield batch.map(lambda x: None if x is None else encoder.decode([int(i) for i in x]))
        del encoder
        free_memory()
    return decode(ids)


def piece_round_trip(text: Column, model: str | None = None, keep_ids: bool = False) -> Column:
    """Encode a text and decode it again, returning digests, and with ``keep_ids`` the ids themselves.

    A struct of ``ids`` (if kept), ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8). A null text counts as an empty one.
    """
    shared = _shared(model)

    def digests(encoder: PieceEncoder, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(",".join(map(encoder.decimal.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    @F.pandas_udf(("ids array<int>, " if keep_ids else "") + "n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Made for each task, so that idle workers don't keep the words it remembers.
        encoder = PieceEncoder(shared.value)
        for texts in batches:
            found = [(*((np.array(ids, np.int32),) if keep_ids else ()), *digests(encoder, ids)) for ids in encoder.encode([t or "" for t in texts])]
            yield pd.DataFrame(found, columns=[*(["ids"] if keep_ids else []), "n_tokens", "ids_sha256", "decoded_sha256"])
        del encoder
        free_memory()
    return compute(text)


def digest_pieces(docs: DataFrame, model: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its id and the digests of its token ids, after the ``ids`` if kept."""
    return docs.select("doc_id", piece_round_trip(F.col("text"), model, keep_ids).alias("found")).select("doc_id", "found.*")


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every whole document and decode it again.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    return digest_pieces(read_table(spark, data_dir, "documents"))
