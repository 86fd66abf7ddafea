"""SentencePiece encoding and decoding of documents of any length.

A BPE segmentation is valid exactly when each two neighbouring pieces are, so
encoding is a search for the one path whose steps all weigh 0 and not minus
infinity: a max-plus problem.  Giant documents are cut into chunks.  For each
chunk a matrix says which pieces across its end follow from which pieces across
its start; products of these matrices fix the pieces at every cut, and each
chunk is then traced back on its own.

No piece holds a white space after another character, so a cut before a space
has one state.  Chunks between two such cuts, like documents of one chunk, are
encoded by the SentencePiece library itself.  Identifiers equal those of
encoding the whole text with the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from farewatch.llm.tables import saved, small_batches

SPACE = "▁"
#: Characters in a chunk; longer documents are cut.
CHUNK = 1 << 14
#: Chunks whose text or identifiers a task holds at once.
HELD = 64


def read_model(path: str | None = None) -> bytes:
    """A BPE model's bytes, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """Pieces of a BPE model, and which two may stand side by side."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
            raise ValueError("a BPE model is needed")
        if proto.normalizer_spec.remove_extra_whitespaces or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("a model that leaves texts as they are is needed")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.longest = max(map(len, self.score))
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("a model without spaces inside pieces is needed")
        self.fits = lru_cache(1 << 18)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best pair first, ends with these two pieces."""
        parts = list(left + right)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts == [left, right]
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def id_list(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode("utf-8", "replace")]


@lru_cache(2)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def normalised(text: str | None) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def cuts(text: str, size: int) -> list[tuple[int, bool]]:
    """Ends of chunks, each with whether it lies before a space that follows another character."""
    found, start = [], 0
    while start + size < len(text):
        end = text.rfind(SPACE, start + 1, start + size + 1)
        while end > start and text[end - 1] == SPACE:
            end -= 1
        found.append((end, True) if end > start else (start + size, False))
        start = found[-1][0]
    return found + [(len(text), True)]


def crossing(text: str, at: int, known: Pieces) -> list[tuple[int, int]]:
    """Start and end of each piece that begins before ``at`` and ends there or later."""
    return [(s, e) for s in range(max(0, at - known.longest), at)
            for e in range(at, min(len(text), s + known.longest) + 1) if e == s + 1 or text[s:e] in known.score]


class Chunk:
    """A stretch of text, and the valid paths of pieces that begin in it.

    ``text`` has ``known.longest`` characters of context at either end, where
    there are any; the chunk is ``text[start:end]``.
    """

    def __init__(self, text: str, start: int, end: int, clean_start: bool, clean_end: bool, known: Pieces):
        self.text, self.start, self.end, self.known = text, start, end, known
        self.clean_end = clean_end
        self.entries = [(start, start)] if clean_start else crossing(text, start, known)
        self.exits = [(end, end)] if clean_end else crossing(text, end, known)

    def _paths(self, entries: list[tuple[int, int]]) -> dict[int, dict[int, int]]:
        """For each position, the pieces that end there by start, with a bit for each entry they follow from."""
        text, known, reached = self.text, self.known, {}
        for i, (s, e) in enumerate(entries):
            reached.setdefault(e, {})[s] = reached.get(e, {}).get(s, 0) | 1 << i
        last = self.end if self.clean_end else len(text)
        for at in range(self.start, self.end):
            for end in range(at + 1, min(last, at + known.longest) + 1) if at in reached else ():
                piece = text[at:end]
                if end > at + 1 and piece not in known.score:
                    continue
                bits = 0
                for before, own in reached[at].items():
                    if before == at or known.fits(text[before:at], piece):
                        bits |= own
                if bits:
                    reached.setdefault(end, {})[at] = bits
        return reached

    def matrix(self) -> np.ndarray:
        """True where an exit follows from an entry; minus infinity elsewhere, as it were."""
        reached = self._paths(self.entries)
        rows = [[any(bits >> i & 1 for s, bits in reached.get(e, {}).items() if self.clean_end or s == start)
                 for start, e in self.exits] for i in range(len(self.entries))]
        return np.array(rows, bool)

    def trace(self, entry: int, leaving: int) -> list[int]:
        """Identifiers of the pieces between an entry and an exit, without the entry's own."""
        first, (start, at) = self.entries[entry], self.exits[leaving]
        reached, found = self._paths([first]), []
        if self.clean_end:
            start = next(iter(reached[at]))
        while (start, at) != first:
            found.append(self.text[start:at])
            at = start
            start = next(s for s in reached[at] if s == at or self.known.fits(self.text[s:at], found[-1]))
        return [i for piece in reversed(found) for i in self.known.id_list(piece)]


def encode_clean(text: str, known: Pieces) -> list[int]:
    """Identifiers of normalised text that begins with a space and ends before one."""
    # The library puts a space in front of every text.
    return known.library.encode(text[1:]) if len(text) > 1 else known.id_list(text) if text else []


def _split(batches: Iterator[pd.DataFrame], model: bytes, size: int) -> Iterator[pd.DataFrame]:
    margin = pieces_of(model).longest
    names = ["key", "number", "text", "start", "end", "clean_start", "clean_end"]
    found: list[tuple] = []
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            text, start, clean = normalised(text), 0, True
            for number, (end, clean_end) in enumerate(cuts(text, size)):
                low = max(0, start - margin)
                found.append((key, number, text[low:end + margin], start - low, end - low, clean, clean_end))
                start, clean = end, clean_end
                if len(found) == HELD:
                    yield pd.DataFrame(found, columns=names)
                    found = []
    if found:
        yield pd.DataFrame(found, columns=names)


def _matrices(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [Chunk(row.text, row.start, row.end, row.clean_start, row.clean_end, pieces_of(model)).matrix()
                 for row in batch.itertuples()]
        yield pd.DataFrame({"key": batch["key"], "number": batch["number"], "entries": [len(m) for m in found],
                            "matrix": [np.packbits(m).tobytes() for m in found],
                            "exits": [m.shape[1] for m in found]})


def cut_states(steps: list[np.ndarray]) -> list[int]:
    """States at the ends of all steps, where the first entry and the last exit have one state.

    Neighbouring matrices are multiplied pairwise until one is left.  On the way
    back, the states at a product's two ends fix the one in its middle.
    """
    levels = [steps]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([a @ b for a, b in zip(last[::2], last[1::2])] + last[len(last) // 2 * 2:])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        finer = states[:1]
        for i, leaving in enumerate(states[1:]):
            if 2 * i + 1 < len(level):
                finer.append(int(np.argmax(level[2 * i][finer[-1]] & level[2 * i + 1][:, leaving])))
            finer.append(leaving)
        states = finer
    return states


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """States at each cut of one document."""
    rows = rows.sort_values("number")
    states = cut_states([np.unpackbits(np.frombuffer(m, np.uint8), count=a * b).reshape(a, b).astype(bool)
                         for m, a, b in zip(rows["matrix"], rows["entries"], rows["exits"])])
    return pd.DataFrame({"key": rows["key"], "number": rows["number"], "entry": states[:-1], "leaving": states[1:]})


def traced(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    """Identifiers of each chunk, handed over before those of many chunks pile up."""
    known = pieces_of(model)
    for batch in batches:
        for low in range(0, len(batch), HELD):
            part, found = batch.iloc[low:low + HELD], []
            for row in part.itertuples():
                if row.clean_start and row.clean_end:
                    ids = encode_clean(row.text[row.start:row.end], known)
                else:
                    ids = Chunk(row.text, row.start, row.end, row.clean_start, row.clean_end,
                                known).trace(row.entry, row.leaving)
                found.append(np.array(ids, np.int32))
            yield pd.DataFrame({"key": part["key"], "number": part["number"], "ids": found})


def encode(docs: DataFrame, model: bytes, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with its ``token_ids``.

    Null and empty texts have no tokens.  Characters outside the vocabulary
    become the model's byte pieces.  Repeated rows are encoded each.
    """
    small_batches()

    @F.pandas_udf("array<int>")
    def short(texts: pd.Series) -> pd.Series:
        known = pieces_of(model)
        return pd.Series([np.array(encode_clean(normalised(t), known), np.int32) for t in texts], dtype=object)

    # Spark would encode again for each further expression on the identifiers.
    short = short.asNondeterministic()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    giant = F.coalesce(F.length(text) >= chunk, F.lit(False))
    giants = saved(rows.where(giant).withColumn("key", F.monotonically_increasing_id()), "giant-documents")
    parts = saved(giants.select("key", text.alias("text")).mapInPandas(
        lambda batches: _split(batches, model, chunk), "key long, number int, text string, start int, end int, "
        "clean_start boolean, clean_end boolean"), "giant-chunks")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only chunks inside giant words depend on others; the rest need no shuffle.
    alone = F.col("clean_start") & F.col("clean_end")
    open_parts = parts.where(~alone).repartition(tasks, "key", "number")
    states = (open_parts.mapInPandas(lambda batches: _matrices(batches, model),
                                     "key long, number int, entries int, matrix binary, exits int")
              .groupBy("key").applyInPandas(_joined, "key long, number int, entry int, leaving int"))
    traced_row = "key long, number int, ids array<int>"
    ids = (parts.where(alone).mapInPandas(lambda batches: traced(batches, model), traced_row)
           .union(open_parts.join(states, ["key", "number"])
                  .mapInPandas(lambda batches: traced(batches, model), traced_row))
           .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("c"))
           .select("key", F.flatten("c.ids").alias("token_ids")))
    return rows.where(~giant).withColumn("token_ids", short(text)).union(
        giants.join(ids, "key").select("row", "token_ids"))


def decode(token_ids: Column, model: bytes) -> Column:
    """Text of a list of identifiers; the exact text unless it holds the model's space mark itself."""
    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        library = pieces_of(model).library
        return pd.Series([None if ids is None else library.decode(ids.tolist()) for ids in lists], dtype=object)
    return text(token_ids)
