"""Fill-in-middle training texts, cut from documents that are kept as compressed frames.

A text is stored as independent zstandard frames.  Each knows how many units (a word
with the white space before it) and characters the text has up to its end, so a cut
decompresses one frame at most.  The parts of a text are put into their new order as
frames; those that hold no cut move as they are.  The frames of a result, joined, are
a zstandard file of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text from which a frame ends at the next unit.
FRAME_BYTES = 65_536
#: Of a hundred texts, how many are rearranged, and how many of those put the suffix first.
CHANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of markers and parts in each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

STORED = "doc_id {}, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"


class Frame(NamedTuple):
    """Part of a text; ``units`` and ``chars`` count the text up to the end of this frame."""

    units: int
    chars: int
    data: bytes


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def packed(data: bytes) -> bytes:
    return _codec()[0].compress(data)


def unpacked(data: bytes) -> bytes:
    return _codec()[1].decompress(data)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: after a run of other bytes than white space, or with the text."""
    codes = np.frombuffer(text, dtype=np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def frames_of(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
    """The text's frames; an empty text has none."""
    ends = unit_ends(text)
    frames, start, chars, units = [], 0, 0, 0
    while start < len(text):
        units = min(int(np.searchsorted(ends, start + frame_bytes)) + 1, len(ends))
        part = text[start : ends[units - 1]]
        chars += characters(part)
        frames.append(Frame(units, chars, packed(part)))
        start += len(part)
    return frames


def cut(frames: list[Frame], units: int) -> tuple[list[Frame], list[Frame]]:
    """The frames up to the end of the given unit, and those after it."""
    at = bisect_left(frames, units, key=lambda f: f.units)
    before = frames[at - 1] if at else Frame(0, 0, b"")
    if before.units == units or at == len(frames):
        return frames[:at], frames[at:]
    if frames[at].units == units:
        return frames[: at + 1], frames[at + 1 :]
    text = unpacked(frames[at].data)
    end = int(unit_ends(text)[units - before.units - 1])
    head = Frame(units, before.chars + characters(text[:end]), packed(text[:end]))
    return [*frames[:at], head], [frames[at]._replace(data=packed(text[end:])), *frames[at + 1 :]]


class Arranged(NamedTuple):
    """A training text as compressed frames in order, and how it came about."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    frames: list[bytes]


def arrange(key: object, frames: list[Frame], marked: bool, seed: int = 42) -> Arranged:
    """The text's form and cuts, drawn from ``seed`` and ``key``; texts with markers of their own stay plain."""
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = frames[-1].units if frames else 0
    if not frames or marked or draws[2] % 100 >= CHANGED:
        return Arranged(units, "plain", None, None, [f.data for f in frames])
    first, second = sorted(d % (units + 1) for d in draws[:2])
    rest, suffix = cut(frames, second)
    prefix, middle = cut(rest, first)
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST else "psm"
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    ordered = [data for mark in ORDERS[form] for data in (packed(mark), *(f.data for f in parts[mark]))]
    prefix_chars = prefix[-1].chars if prefix else 0
    return Arranged(units, form, prefix_chars, (middle[-1].chars if middle else prefix_chars) - prefix_chars, ordered)


def restored(frames: list[bytes], form: str) -> list[bytes]:
    """The frames of the text from which ``frames`` were arranged: parts in their first order, without markers."""
    if form == "plain":
        return frames
    starts = [frames.index(packed(mark)) for mark in ORDERS[form]]
    parts = {mark: frames[a + 1 : b] for mark, a, b in zip(ORDERS[form], starts, [*starts[1:], len(frames)], strict=True)}
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def digest_of(frames: Iterable[bytes]) -> str:
    """SHA-256 of a text, one frame in memory at a time."""
    whole = sha256()
    for data in frames:
        whole.update(unpacked(data))
    return whole.hexdigest()


def stored_frames(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, marked (holds a marker) and frames, to be written and reused.

    A null text is stored like an empty one, without frames.  Other columns are left out.
    """
    kind = documents.schema["doc_id"].dataType

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for start in range(0, len(texts), 256):
                ids = batch.column("doc_id").slice(start, 256)
                part = [t.as_py() or b"" for t in texts.slice(start, 256)]
                marked = [any(m in t for m in (PREFIX, SUFFIX, MIDDLE)) for t in part]
                frames = [[f._asdict() for f in frames_of(t)] for t in part]
                frame = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
                yield pa.RecordBatch.from_arrays([ids, pa.array(marked), pa.array(frames, pa.list_(frame))], ["doc_id", "marked", "frames"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(store, STORED.format(kind.simpleString()))


def _arranged(stored: DataFrame, seed: int, columns: dict[str, tuple[str, object]]) -> DataFrame:
    """doc_id, n, form and the two lengths of every stored text, and ``columns``: name to (type, function of Arranged)."""
    kind = stored.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long"
    schema += "".join(f", {name} {of}" for name, (of, _) in columns.items())
    makers = {name: make for name, (_, make) in columns.items()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                done = [arrange(r["doc_id"], [Frame(**f) for f in r["frames"]], r["marked"], seed) for r in part.to_pylist()]
                ints = [pa.array([d[i] for d in done], pa.int64()) for i in (0, 2, 3)]
                made = [pa.array([make(d) for d in done]) for make in makers.values()]
                arrays = [part.column("doc_id"), ints[0], pa.array([d.form for d in done]), *ints[1:], *made]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "form", "prefix_chars", "middle_chars", *makers])

    return stored.mapInArrow(build, schema)


def training_texts(stored: DataFrame, seed: int = 42) -> DataFrame:
    """Every stored text in its drawn form: doc_id, n (units), form, prefix_chars, middle_chars and text.

    Another ``seed`` draws other cuts from the same stored frames, as for another epoch.
    Rows are treated alone, so repeated ones give equal results; a null doc_id draws like an empty one.
    """
    return _arranged(stored, seed, {"text": ("string", lambda a: b"".join(map(unpacked, a.frames)).decode())})


def training_digests(stored: DataFrame, seed: int = 42) -> DataFrame:
    """Like ``training_texts``, with digests of the text and of the document rebuilt from it in the text's place."""
    return _arranged(
        stored,
        seed,
        {
            "output_sha256": ("string", lambda a: digest_of(a.frames)),
            "restored_sha256": ("string", lambda a: digest_of(restored(a.frames, a.form))),
        },
    )
