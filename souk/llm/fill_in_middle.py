"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts fall between units (lines or characters) and are wanted both as places in
the bytes, to move the parts, and as numbers of characters, to report them.
Nearly all bytes are characters of their own, so only the exceptions are
indexed: where a longer character stands and how many bytes more than one all
such characters up to there have. A search in this short list converts a place
from characters to bytes or back, and between exceptions the two run in step.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.shingles import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("line", "character")


@dataclass(frozen=True)
class WideCharacters:
    """The characters of more than one byte: their places in bytes and the excess bytes before each, and in all."""

    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "WideCharacters":
        places = np.flatnonzero(data >= 0xC0)
        lead = data[places]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(places, np.concatenate([[0], np.cumsum(more)]))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters before places in bytes, each the start of a character or the end."""
        return at - self.excess[np.searchsorted(self.places, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before places in characters."""
        return at + self.excess[np.searchsorted(self.places - self.excess[:-1], at)]


def _cut(texts: pa.Array, low: np.ndarray, high: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray, unit: str, marks: list[bytes]) -> pa.Array:
    """The rows' structs of form, output, units, prefix_chars and middle_chars."""
    data, offsets = text_bytes(texts)
    starts, stops = offsets[:-1], offsets[1:]
    wide = WideCharacters.of(data)
    if unit == "line":
        # places after line breaks, and the number of them up to each row's start and end
        breaks = np.flatnonzero(data == 0x0A) + 1
        passed = np.searchsorted(breaks, offsets, "right")
        own = np.diff(passed)
        last = np.append(breaks, 0)[passed[1:] - 1]
        # what follows the last break is a line too
        units = own + (np.where(own > 0, last, starts) < stops)

        def place(n: np.ndarray) -> np.ndarray:
            after = np.append(breaks, 0)[np.where((n > 0) & (n <= own), passed[:-1] + n - 1, -1)]
            return np.where(n == 0, starts, np.where(n > own, stops, after))
    else:
        first = wide.characters(offsets)
        units = np.diff(first)

        def place(n: np.ndarray) -> np.ndarray:
            return wide.bytes(first[:-1] + n)

    low, high = low % (units + 1), high % (units + 1)
    one, two = place(np.minimum(low, high)), place(np.maximum(low, high))
    plain = plain | (starts == stops)
    chars = wide.characters(np.stack([starts, one, two]))

    whole, pieces, sizes = memoryview(data), [], np.diff(offsets) + np.where(plain, 0, sum(map(len, marks)))
    p, s, m = marks
    for a, b, c, d, as_is, turned in zip(starts.tolist(), one.tolist(), two.tolist(), stops.tolist(), plain.tolist(), suffix_first.tolist()):
        if as_is:
            pieces.append(whole[a:d])
        elif turned:
            pieces += (s, whole[c:d], p, whole[a:b], m, whole[b:c])
        else:
            pieces += (p, whole[a:b], s, whole[c:d], m, whole[b:c])
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    output = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(b"".join(pieces)))
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return pa.StructArray.from_arrays(
        [pa.array(form.tolist(), pa.string()), output.cast(pa.string()), pa.array(units), pa.array(chars[1] - chars[0], mask=plain), pa.array(chars[2] - chars[1], mask=plain)],
        names=["form", "output", "units", "prefix_chars", "middle_chars"],
    )


def _draw(n: int, seed: int, key: Column) -> Column:
    """The nth 8-digit group of the SHA-256 of seed and key, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "line", rate: int = 100, suffix_first: int = 50,
    seed: int = 7, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE), into: str = "fim",
) -> DataFrame:
    """`docs` with the struct column `into`: form, output, units, prefix_chars and middle_chars.

    Of 100 texts about `rate` are cut, and `suffix_first` of 100 of those start
    with their suffix (form spm, else psm). The cuts are drawn from seed and key,
    so reruns agree. Texts that are null, empty or hold one of the `marks` stay
    as they are (form plain, null as empty text), so every output can be read
    back by `restored`. A null key is drawn as empty; rows that share a key are
    cut at the same draws. A column that is already named `into` is replaced.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    if any(a.endswith(b[:n]) for a in marks for b in marks for n in range(1, len(b))) or any(a in b for a, b in permutations(marks, 2)):
        raise ValueError("marks must not overlap each other")
    own = [m.encode() for m in marks]

    @F.arrow_udf("struct<form:string,output:string,units:long,prefix_chars:long,middle_chars:long>")
    def rearranged(texts: pa.Array, low: pa.Array, high: pa.Array, plain: pa.Array, turned: pa.Array) -> pa.Array:
        flags = [c.to_numpy(zero_copy_only=False) for c in (low, high, plain, turned)]
        return _cut(texts, *flags, unit, own)

    whole, of = F.coalesce(F.col(f"`{text}`"), F.lit("")), F.col(f"`{key}`")
    marked = F.lit(False)
    for m in marks:
        marked = marked | F.contains(whole, F.lit(m))
    plain = marked | (_draw(2, seed, of) % 100 >= rate)
    return docs.withColumn(into, rearranged(whole, _draw(0, seed, of), _draw(1, seed, of), plain, _draw(3, seed, of) % 100 < suffix_first))


def restored(fim: Column, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that an output of `fill_in_middle` was made of, from its form and output alone."""
    part = F.split(fim["output"], "|".join(rf"\Q{m}\E" for m in marks), 4)
    return (
        F.when(fim["form"] == "psm", F.concat(part[1], part[3], part[2]))
        .when(fim["form"] == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(fim["output"])
    )
