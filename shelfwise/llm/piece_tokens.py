"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text becomes one leading space mark plus its characters, with every space
written as the mark.  Adjacent symbols are merged in the order of an agenda:
best score first, leftmost on ties.  No vocabulary entry has a space mark behind
another character or a line break in company, which ``PieceEncoder`` verifies, so
merges never cross those places and each stretch between them is encoded once and
remembered.  Every stretch that the agenda encodes is compared with the
sentencepiece library within the same Arrow batch; a difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
STRETCH = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
ENCODED = "struct<ids: array<int>, decoded: string>"
_encoders: dict[bytes, "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes with the model in ``proto``, remembering up to ``memory`` stretches."""

    def __init__(self, proto: bytes, memory: int = 1_000_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = [i for i in range(self.library.get_piece_size()) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in ids}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in self.scores):
            raise ValueError("this vocabulary merges across spaces or line breaks")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.fresh: list[str] = []
        self.lead = len(self.library.encode("\n"))

    def merged(self, stretch: str) -> list[str]:
        """The pieces of a stretch, by an agenda of adjacent pairs."""
        pieces: list[str | None] = list(stretch)
        after = list(range(1, len(pieces) + 1))
        before = list(range(-1, len(pieces) - 1))
        agenda = [(-self.scores[pair], i, pair) for i in range(len(pieces) - 1) if (pair := stretch[i : i + 2]) in self.scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if pieces[left] is None or right == len(pieces) or len(pieces[left]) + len(pieces[right]) != len(pair):
                continue  # one of the two has been merged meanwhile
            pieces[left], pieces[right] = pair, None
            after[left] = behind = after[right]
            if behind < len(pieces):
                before[behind] = left
                if (joined := pair + pieces[behind]) in self.scores:
                    heapq.heappush(agenda, (-self.scores[joined], left, joined))
            if (ahead := before[left]) >= 0 and (joined := pieces[ahead] + pair) in self.scores:
                heapq.heappush(agenda, (-self.scores[joined], ahead, joined))
        return [piece for piece in pieces if piece is not None]

    def stretch_ids(self, stretch: str) -> bytes:
        """Ids as packed 32-bit integers; characters outside the vocabulary become their bytes."""
        ids = array("i")
        for piece in self.merged(stretch):
            if (i := self.ids.get(piece)) is not None:
                ids.append(i)
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        if len(self.known) >= self.memory:
            self.check()
            self.known.clear()
        self.fresh.append(stretch)
        self.known[stretch] = packed = ids.tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        known, own = self.known, self.stretch_ids
        stretches = STRETCH.findall(MARK + text.replace(" ", MARK))
        return np.frombuffer(b"".join([known.get(s) or own(s) for s in stretches]), np.int32)

    def check(self) -> None:
        """Compare what was encoded since the last call with the library."""
        fresh, self.fresh = self.fresh, []
        # Behind a line break the library adds no space mark of its own.
        for stretch, ids in zip(fresh, self.library.encode(["\n" + s for s in fresh], num_threads=1)):
            if array("i", ids[self.lead :]).tobytes() != self.known[stretch]:
                raise RuntimeError(f"the agenda and the library encode {stretch[:200]!r} differently")


def _encoder(proto: bytes) -> PieceEncoder:
    """One encoder for each model and Python worker, so that what it remembers serves later tasks."""
    if proto not in _encoders:
        _encoders.clear()
        _encoders[proto] = PieceEncoder(proto)
    return _encoders[proto]


def encode_texts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` (no begin or end ids) and ``decoded``, the text that the
    library makes of those ids.

    A null text counts as empty: no ids and an empty decoded text.  Columns of
    ``df`` that have one of the two names are replaced; all others stay.  The
    model file is read where the job is planned and travels with its tasks.
    """
    with open(model_file, "rb") as f:
        proto = f.read()

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(proto)
        for batch in batches:
            ids = [encoder.encode(t) for t in batch.to_pylist()]
            encoder.check()
            decoded = [encoder.library.decode(x.tolist()) if len(x) else "" for x in ids]  # one by one, for lists are large
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), pa.array(decoded, pa.string())], ["ids", "decoded"])

    kept = [c for c in df.columns if c not in ("token_ids", "decoded")]
    return df.select(*kept, encoded(F.coalesce(F.col(text), F.lit(""))).alias("_encoded")).select(
        *kept, F.col("_encoded.ids").alias("token_ids"), F.col("_encoded.decoded").alias("decoded")
    )
