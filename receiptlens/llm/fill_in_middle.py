"""Turn texts into fill-in-the-middle examples, from which they can be rebuilt.

A text is a row of units: code points, words or whatever one pattern matches.
One ``fullmatch`` of the repeated pattern keeps where every unit ends, which
gives their number and both cuts. The text is then written as prefix, suffix
and middle (``psm``) or suffix, prefix and middle (``spm``), each after a mark
of its own. Some texts stay as they are (``plain``).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.tables import map_rows

# Units of one match; the library keeps every one of them in memory.
MATCH_UNITS = 1_000_000


class Marks(NamedTuple):
    """What stands before each part. No mark may begin inside another, or a text could not be rebuilt."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def checked(self) -> Marks:
        if any(not mark or other[i:].startswith(mark[: len(other) - i]) for mark in self for other in self for i in range(mark == other, len(other))):
            raise ValueError(f"marks begin inside one another: {tuple(self)}")
        return self


class Units:
    """Splits texts into units, left to right."""

    def __init__(self, unit: str, most: int = MATCH_UNITS):
        self.most = most
        self.whole = regex.compile(f"(?s:({unit}))*")
        self.part = regex.compile(f"(?s:({unit})){{1,{most}}}")

    def ends(self, text: str) -> list[int]:
        """Where each unit of ``text`` ends. A longer text than one match may hold is matched part by part."""
        if len(text) <= self.most:
            match = self.whole.fullmatch(text)
            if match:
                return match.ends(1)
        ends: list[int] = []
        while (ends[-1] if ends else 0) < len(text):
            match = self.part.match(text, ends[-1] if ends else 0)
            if not match or match.end() == match.start():
                raise ValueError(f"no unit begins at character {ends[-1] if ends else 0}")
            ends += match.ends(1)
        return ends


def fill_in_middle(
    docs: DataFrame, unit: str = ".", marks: Marks = Marks(), plain_percent: int = 10, spm_percent: int = 20, seed: str = "1"
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every row.

    ``n`` counts the units that ``unit``, a pattern without groups, finds. Two
    numbers hashed from ``seed`` and the document's id place the cuts, anywhere
    from before the first unit to after the last; a third and a fourth choose
    the form, so the same rows give the same examples. Texts that are empty or
    contain a mark stay plain, with null for both lengths. A null text is
    empty, a null id hashes like an empty one, and repeated rows give repeated
    examples. A text of any length is cut as a whole.
    """
    marks = Marks(*marks).checked()

    def transform(rows: Iterator[dict]) -> Iterator[dict]:
        units = Units(unit)
        for row in rows:
            text, doc_id = row["text"] or "", row["doc_id"]
            digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            first, second, plain, spm = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            ends = units.ends(text)
            n = len(ends)
            example = {"doc_id": doc_id, "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
            if n and plain % 100 < 100 - plain_percent and not any(mark in text for mark in marks):
                start, end = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
                prefix, suffix = marks.prefix + text[:start], marks.suffix + text[end:]
                form = "spm" if spm % 100 < spm_percent else "psm"
                parts = suffix + prefix if form == "spm" else prefix + suffix
                example |= {
                    "form": form,
                    "prefix_chars": start,
                    "middle_chars": end - start,
                    "output": parts + marks.middle + text[start:end],
                }
            yield example

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_rows(docs.select("doc_id", "text"), transform, schema, batch=256)


def restored_text(output: str = "output", form: str = "form", marks: Marks = Marks()) -> Column:
    """The text that an example was made from."""

    def between(before: str, after: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(before), F.lit(2)), F.lit(after), F.lit(1))

    middle = F.split_part(output, F.lit(marks.middle), F.lit(2))
    psm = F.concat(between(marks.prefix, marks.suffix), middle, between(marks.suffix, marks.middle))
    spm = F.concat(between(marks.prefix, marks.middle), middle, between(marks.suffix, marks.prefix))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
