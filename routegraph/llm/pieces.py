"""SentencePiece encoding and decoding of whole texts.

``PieceCoder`` encodes with a byte-pair model without running its merges over
the text.  A sequence of pieces is the model's encoding exactly when merging any
two neighbours anew gives the same two pieces.  So the encoder takes the longest
piece at each position (found by an Aho-Corasick automaton), tests it against
the piece before, tries shorter ones, and steps back when none fits; a bit field
remembers positions from which no encoding can go on.

No piece holds a word's end and the next word's space, so words are encoded
apart, and so are letters and signs if no piece of the model has both.  Words seen
before come from a table of bounded size; a word enters it when it is met again.

Special cases: a null text counts as empty; an empty text has the end id alone
and decodes to an empty text; characters outside the vocabulary become byte
pieces; the markers of special pieces are ordinary text.  Repeated rows each get
their own result.
"""

from __future__ import annotations

import hashlib
import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

#: Entries in each table of words, or of pairs of pieces, that a Python worker remembers.
REMEMBERED = 160_000
#: Bytes that mark words met once.
MARKS = 2**21
SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Letters, and characters that are neither letters nor spaces.
_LETTER, _SIGN = "[^\\W\\d_²³¹]", f"(?:[\\d_²³¹]|[^\\w{SPACE}])"
_LETTERS_OR_SIGNS = re.compile(f"{SPACE}*{_LETTER}+|{SPACE}*{_SIGN}+|{SPACE}+")


class PieceCoder:
    """Encoder and decoder for a SentencePiece model of merge type with byte fallback."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._library.get_piece_size()
        self.end_id = self._library.eos_id()
        self._text: list[str] = []
        self._bytes: dict[int, int] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids = [0] * 256
        for i in range(size):
            piece = self._library.id_to_piece(i)
            self._text.append(piece.replace(SPACE, " "))
            if self._library.is_byte(i):
                self._bytes[i] = int(piece[3:5], 16)
                self._byte_ids[self._bytes[i]] = i
            elif self._library.is_control(i) or self._library.is_unknown(i):
                self._text[i] = " ⁇ " if self._library.is_unknown(i) else ""
            else:
                self._ids[piece] = i
        if not self._bytes:
            raise ValueError("the model has no byte pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._ids):
            raise ValueError("the model has pieces that span words")
        mixed = re.compile(f"{_LETTER}{_SIGN}|{_SIGN}{_LETTER}")
        self._word = _WORD if any(map(mixed.search, self._ids)) else _LETTERS_OR_SIGNS
        self._digits = {piece: str(i) for piece, i in self._ids.items()}
        self._plain = {str(i): self._text[i] for i in self._ids.values()}
        self._score = {piece: self._library.get_score(i) for piece, i in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        self._last: dict[str, tuple[str, str] | None] = {}
        reachable = {piece for piece in self._ids if len(piece) == 1 or self._halves(piece)}
        #: For each piece, the next shorter one that it begins with.
        self._shorter: dict[str, str | None] = {}
        for piece in reachable:
            self._automaton.add_word(piece, len(piece))
            self._shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), None)
        self._automaton.make_automaton()
        self._strange = re.compile(f"[^{re.escape(''.join(piece for piece in reachable if len(piece) == 1))}]")
        self._fits: dict[tuple[str, str], bool] = {}
        #: Words with their ids as decimal text and what these decode to, and marks of words met once.
        self._words, self._older_words = {}, {}
        self._met = bytearray(MARKS)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the last merge of a piece joins; None for a character."""
        if piece not in self._last:
            parts, last = list(piece), None
            while len(parts) > 1:
                best = max(
                    ((self._score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score),
                    default=None,
                )
                if best is None:  # no merges lead to this piece
                    last = None
                    break
                i = -best[1]
                last = parts[i], parts[i + 1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._last[piece] = last
        return self._last[piece]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging two neighbouring pieces anew gives them back.

        Takes back their merges, latest first, along the border between them.  If
        the parts that then meet there form a piece of a better score than the
        merge taken back last, that piece would have been made instead.
        """
        known = self._fits.get((left, right))
        if known is not None:
            return known
        score, halves = self._score, self._halves
        a, b, seen, equal = left, right, -math.inf, False
        known = True
        while True:
            across = score.get(a + b)
            if across is not None and (across > seen or equal and across == seen):
                known = False
                break
            of_a, of_b = halves(a), halves(b)
            if of_a is None and of_b is None:
                break
            if of_b is None or of_a is not None and score[a] < score[b]:
                a, seen, equal = of_a[1], score[a], False
            else:
                b, seen, equal = of_b[0], score[b], True  # of equal scores the left one merges first
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        self._fits[left, right] = known
        return known

    def _search(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        shorter, fits, reach = self._shorter, self._fits, self._automaton.longest_prefix
        failed = 0  # bit field of positions that no encoding passes
        pieces: list[str] = []
        last, rest = None, text  # the piece before, and what is left to encode
        while rest:
            # The automaton tells how far some piece agrees with the text; the longest whole one is no longer.
            piece = rest[: reach(rest)]
            while piece not in shorter:
                piece = piece[:-1]
            while True:
                while piece is not None:
                    if not failed or not failed >> (len(rest) - len(piece)) & 1:
                        if last is None:
                            break
                        fit = fits.get((last, piece))
                        if fit or fit is None and self._fit(last, piece):
                            break
                    piece = shorter[piece]
                if piece is not None:
                    break
                failed |= 1 << len(rest)
                piece = shorter[pieces.pop()]
                rest = text[sum(map(len, pieces)) :]
                last = pieces[-1] if pieces else None
            pieces.append(piece)
            last, rest = piece, rest[len(piece) :]
        return pieces

    def _encode_word(self, word: str) -> str:
        """Ids of a word as decimal text."""
        digits = self._digits
        if not self._strange.search(word):
            return " ".join([digits[piece] for piece in self._search(word)])
        ids: list[str] = []
        known = ""
        for char in word:
            if char in digits:
                known += char
                continue
            ids += [digits[piece] for piece in self._search(known)]
            ids += [str(self._byte_ids[b]) for b in char.encode()]
            known = ""
        return " ".join(ids + [digits[piece] for piece in self._search(known)])

    def _known(self, word: str) -> tuple[str, str]:
        """Ids of a word that the newer table lacks, as decimal text, and what they decode to."""
        known = self._older_words.get(word)
        if known is None:
            ids = self._encode_word(word)
            known = ids, self._said(ids)
            mark = hash(word) % MARKS
            if not self._met[mark]:
                self._met[mark] = 1
                return known
        if len(self._words) >= REMEMBERED:
            self._words, self._older_words, self._met = {}, self._words, bytearray(MARKS)
        if len(word) <= 64:
            self._words[word] = known
        return known

    def _said(self, ids: str) -> str:
        """What ids, given as decimal text, decode to."""
        try:
            return "".join([self._plain[i] for i in ids.split(" ")])
        except KeyError:  # byte pieces
            return self._join(list(map(int, ids.split(" "))))

    def _split(self, text: str) -> list[str]:
        return self._word.findall(self._library.normalize(text)) if text else []

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, without an end id."""
        return [int(i) for word in self._split(text) for i in (self._words.get(word) or self._known(word))[0].split()]

    def _join(self, ids: list[int]) -> str:
        if self._bytes.keys().isdisjoint(ids):
            return "".join([self._text[i] for i in ids])
        out: list[str] = []
        run = bytearray()
        for i in [*ids, None]:
            if i in self._bytes:
                run.append(self._bytes[i])
                continue
            while run:
                for size in (1, 2, 3, 4):
                    try:
                        out.append(run[:size].decode())
                        break
                    except UnicodeDecodeError:
                        pass
                else:
                    out.append("�")
                    size = 1
                del run[:size]
            if i is not None:
                out.append(self._text[i])
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space that encoding puts first is taken off."""
        text = self._join(ids)
        return text[1:] if ids and self._text[ids[0]].startswith(" ") and ids[0] != self._library.unk_id() else text

    def digest(self, text: str) -> tuple[str, str, str]:
        """All ids as decimal text, and SHA-256 of that and of the decoded text."""
        words = self._words
        known = [words.get(word) or self._known(word) for word in self._split(text)]
        decoded = "".join([text for _, text in known]).removeprefix(" ")
        ids = [ids for ids, _ in known]
        ids.append(str(self.end_id))
        joined = " ".join(ids)
        return joined, hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder for each model and Python worker."""
    return PieceCoder(model)


def read_model(path: str) -> bytes:
    """A model file, read where the job is planned; tasks get its bytes."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``ids``: the ids of each whole text, the end id last."""
    return _mapped(
        docs, model, id_col, text_col, "ids array<int>",
        lambda own, texts: {"ids": pa.array([[*own.encode(t), own.end_id] for t in texts], pa.list_(pa.int32()))},
    )


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Columns ``id_col`` and ``text``: the text of each list of ids; null for a null list."""
    return _mapped(
        encoded, model, id_col, ids_col, "text string",
        lambda own, lists: {"text": pa.array([None if ids is None else own.decode(ids) for ids in lists], pa.string())},
        null=None,
    )


def round_trip(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode and decode each whole text, keeping digests of both results.

    Columns: ``id_col``, ``n_tokens`` (all ids), ``ids_sha256`` (decimal ids
    joined by one space), ``decoded_sha256`` (the decoded text in UTF-8) and, if
    asked for, ``ids``.
    """

    def made(own: PieceCoder, texts: list[str]) -> dict[str, pa.Array]:
        rows = [own.digest(text) for text in texts]
        sizes = np.array([row[0].count(" ") + 1 for row in rows], np.int64)
        columns = {
            "n_tokens": pa.array(sizes),
            "ids_sha256": pa.array([row[1] for row in rows], pa.string()),
            "decoded_sha256": pa.array([row[2] for row in rows], pa.string()),
        }
        if with_ids:
            ids = np.fromstring(" ".join([row[0] for row in rows]), np.int32, sep=" ")
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
        return columns

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return _mapped(docs, model, id_col, text_col, added, made)


def _mapped(df: DataFrame, model: bytes, id_col: str, value_col: str, added: str, make, null: str | None = "") -> DataFrame:
    df = df.select(id_col, value_col)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = coder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                values = [null if v is None else v for v in part.column(1).to_pylist()]
                columns = make(own, values)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()], names=[id_col, *columns])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.mapInArrow(run, f"`{id_col}` {id_type}, {added}")
