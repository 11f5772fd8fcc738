"""SentencePiece encoding and decoding of whole texts, in a bounded window.

The models are of the byte-pair kind: adjacent pieces merge, best score first. Its result
needs no merging to find. For the text up to any position there is exactly one last piece
that may follow the best path to where it starts, so a Viterbi pass keeps one backpointer
per position. Only positions within the longest piece of the end can still be continued;
once their paths all run through one boundary, everything before it is final.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlens.functions.shipping import ship_with_udfs

ship_with_udfs(__name__)

SPACE = "▁"  # stands for a blank inside pieces
_LATIN = "A-Za-z\u00c0-\u024f"
_UNIT = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}]+|{SPACE}+")
_WHOLE = re.compile("(?s).+")
_REMEMBERED_CHARS = 5_000_000
_STEM = 7  # characters; words that begin alike share the start of their pass


def default_model() -> str:
    """The byte-pair model file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_file: str) -> tuple[list[str], list[float], int]:
    """Pieces and scores by id, and the id of the first byte piece, of a byte-pair model file."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return ([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], model.piece_to_id("<0x00>"))


class PieceCodec:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, pieces: list[str], scores: list[float], first_byte: int):
        special = {*range(3), *range(first_byte, first_byte + 256)}
        self.first_byte = first_byte
        self.pieces = pieces
        self.scores = {p: scores[i] for i, p in enumerate(pieces) if i not in special}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and self._merged(p) == [p]}
        self.longest = max(map(len, self.ids))
        # Where no piece crosses the border between two units, each is encoded alone.
        self.unit = _UNIT if all(len(_UNIT.findall(p)) == 1 for p in self.ids) else _WHOLE
        # Sizes of the pieces that end in given three characters, and those that are just two.
        self.pairs = {p: (2,) for p in self.ids if len(p) == 2}
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                endings.setdefault(piece[-3:], {*self.pairs.get(piece[-2:], ())}).add(len(piece))
        self.sizes = {end: sorted(sizes, reverse=True) for end, sizes in endings.items()}
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, list[str]] = {}
        self.held = 0  # characters in ``known``
        self.raw = [b"" if i < 3 else bytes([i - first_byte]) if i in special else p.replace(SPACE, " ").encode()
                    for i, p in enumerate(pieces)]

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging; only used to judge neighbours."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        found = self.follows[before, piece] = self._merged(before + piece) == [before, piece]
        return found

    def _ids_of(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.first_byte + b for b in piece.encode("utf-8", "replace")]

    def _extend(self, last: list[str], text: str, done: int, stop: int) -> None:
        """Add the last pieces of the best paths to the positions up to ``stop``; last[0] is position ``done``."""
        ids, follows, sizes, pairs = self.ids, self.follows, self.sizes, self.pairs
        for end in range(done + len(last), stop + 1):
            found = text[end - 1]
            for size in (end > 2 and sizes.get(text[end - 3:end])) or pairs.get(text[end - 2:end], ()) if end - done > 1 else ():
                if size <= end - done:
                    piece = text[end - size:end]
                    if piece in ids:
                        before = last[end - size - done]
                        follow = not before or follows.get((before, piece))
                        if follow or (follow is None and self._may_follow(before, piece)):
                            found = piece
                            break
            last.append(found)

    def _begun(self, stem: str) -> list[str]:
        """The last pieces of the best paths to all positions of ``stem``, which no later text changes."""
        last = self.stems.get(stem)
        if last is None:
            last = [""]
            self._extend(last, stem, 0, len(stem))
            self.stems[stem] = last
        return last.copy()

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` (blanks replaced), each given out once it is final."""
        last = self._begun(text[:_STEM])  # last[i - done] is the last piece of the best path to position i
        done, window = 0, 4 * self.longest
        while True:
            self._extend(last, text, done, min(len(text), done + window))
            if done + len(last) > len(text):
                break  # nothing can follow, so the rest is final
            boundary = self._converged(last)
            if boundary:
                yield from self._path(last, boundary)
                last, done, window = last[boundary:], done + boundary, 4 * self.longest
            else:
                window *= 2
        yield from self._path(last, len(last) - 1)

    def _converged(self, last: list[str]) -> int:
        """The latest boundary that the paths to all open positions share; 0 if only the start."""
        open_ends = set(range(max(0, len(last) - self.longest), len(last)))
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - len(last[end]) if end else 0)
        return open_ends.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _packed(self, path: Iterable[str]) -> bytes:
        return array("i", [i for piece in path for i in self._ids_of(piece)]).tobytes()

    def _streamed(self, unit: str) -> bytes:
        """The ids of a unit from the streaming pass, remembered, as most units come again."""
        if self.held > _REMEMBERED_CHARS:
            self.known.clear()
            self.stems.clear()
            self.held = 0
        found = self.known[unit] = self._packed(self.stream(unit))
        self.held += len(unit)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        units = self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known
        return np.frombuffer(b"".join([known.get(u) or self._streamed(u) for u in units]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


_CODECS: dict[str, PieceCodec] = {}


def _codec(vocabulary) -> PieceCodec:
    """The worker's codec for a broadcast vocabulary; its memory serves all tasks of the process."""
    pieces, scores, first_byte = vocabulary.value
    key = f"{hash(tuple(pieces))}:{hash(tuple(scores))}"
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(pieces, scores, first_byte)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int), ``n_pieces`` and ``decodes_back`` in place of the text.

    ``decodes_back`` tells whether decoding the ids gives the text again; only texts that
    hold the piece sign U+2581 themselves do not, as it comes back as a blank. Null and
    empty texts have no ids. One row for each input row; result columns replace input
    columns of the same name. The vocabulary, some ten thousand pieces, goes to every task.
    """
    results = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
                            T.StructField("n_pieces", T.LongType(), False), T.StructField("decodes_back", T.BooleanType(), False)])
    names = {text_col.lower(), *[f.name.lower() for f in results]}
    columns = [c for c in docs.columns if c.lower() not in names]
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encode(batches):
        codec = _codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                ids = [codec.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype("i4")
                flat = pa.array(np.concatenate(ids), pa.int32())
                back = [codec.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(np.diff(ends).astype("i8")), pa.array(back)],
                    names=[*part.schema.names[:-1], *results.names])

    kept = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text_col}`").alias("text"))
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields[:-1], *results.fields]))
