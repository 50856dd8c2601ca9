"""Fill-in-middle training texts.

A text is cut into a prefix, a middle and a suffix at the borders of units
(words with the white space before them), and the parts are put in an order in
which a model learns to write the middle last. One match of ``(unit)*`` against
the whole text keeps the end of every repetition: their number says where a text
may be cut, and they hold both places.

What becomes of a text depends only on the seed and its id. Nulls count as empty
texts and null ids as empty ids; repeated rows come out alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import slices

BLANK = r"\x20\x09-\x0D"
UNITS = regex.compile(rf"([{BLANK}]*[^{BLANK}]+|[{BLANK}]+)*")
BORDER = regex.compile(rf"(?<=[^{BLANK}])(?=[{BLANK}])")
#: One match keeps some hundred bytes per unit, so a longer text is matched in parts of about this many characters.
PART_CHARS = 1 << 20


@dataclass(frozen=True)
class Marks:
    """What stands before the prefix, the suffix and the middle; none may hold the start of another inside."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def unit_ends(text: str) -> list[int]:
    """Where each unit of the text ends."""
    ends, start = [], 0
    while start < len(text):
        border = BORDER.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
        stop = border.start() if border else len(text)
        ends += UNITS.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def _cuts(text: Column, one: Column, other: Column) -> Column:
    """The number of units, and the characters before the cuts that two random numbers choose among the unit borders."""

    @F.arrow_udf("struct<n long, first long, second long>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts, ones, others in slices(*batch):
                found = {"n": [], "first": [], "second": []}
                for text, one, other in zip(texts.to_pylist(), ones.to_pylist(), others.to_pylist()):
                    ends = [0, *unit_ends(text)]
                    first, second = sorted((one % len(ends), other % len(ends)))
                    for values, value in zip(found.values(), (len(ends) - 1, ends[first], ends[second])):
                        values.append(value)
                yield pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in found.values()], list(found))

    return cuts(text, one, other)


def infill_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42,
    percent: int = 50, suffix_first: int = 80, marks: Marks = Marks(), out: str = "infill",
) -> DataFrame:
    """``docs`` with the training text ``out``, its ``form``, the number of ``units`` and the characters of prefix and middle.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of them
    as suffix, prefix, middle (``spm``) and the rest as prefix, suffix, middle
    (``psm``). The others, empty texts and those that hold a mark themselves stay
    as they are (``plain``), with null ``prefix_chars`` and ``middle_chars``. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for mark in (marks.prefix, marks.suffix, marks.middle):
        marked = marked | whole.contains(mark)
    form = F.when((whole == "") | marked | (number(2) % 100 >= percent), "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    first, second, plain = F.col("_cut.first"), F.col("_cut.second"), F.col("form") == "plain"
    prefix = F.concat(F.lit(marks.prefix), F.substr(whole, F.lit(1), first))
    middle = F.concat(F.lit(marks.middle), F.substr(whole, first + 1, second - first))
    suffix = F.concat(F.lit(marks.suffix), F.substr(whole, second + 1))
    cut = docs.withColumn("_cut", _cuts(whole, number(0), number(1))).withColumn("form", form)
    return cut.withColumns({
        out: F.when(plain, whole).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle)),
        "units": F.col("_cut.n"), "prefix_chars": F.when(~plain, first), "middle_chars": F.when(~plain, second - first),
    }).drop("_cut")


def restored_text(infill: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`infill_texts` was given; empty for a null one."""
    rearranged, middle = (F.substring_index(infill, marks.middle, n) for n in (1, -1))
    after = lambda part, mark: F.substr(part, F.lit(len(mark) + 1))
    psm = F.concat(after(F.substring_index(rearranged, marks.suffix, 1), marks.prefix), middle, F.substring_index(rearranged, marks.suffix, -1))
    spm = F.concat(F.substring_index(rearranged, marks.prefix, -1), middle, after(F.substring_index(rearranged, marks.prefix, 1), marks.suffix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(infill)
