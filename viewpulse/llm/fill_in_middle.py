"""Fill-in-the-middle training texts: a text is cut at two places and its parts change order, so that
a model learns to write what stands between a given beginning and end.

Texts are cut between units: runs of ASCII letters, and every other character by itself. One match of
the whole text keeps the end of every unit, which gives their number and both cuts at once; it takes
about 60 bytes of memory for each unit of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewpulse.llm.texts import text_slices

UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
EXAMPLE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def example(text: str, draws: list[int], plain_percent: int, spm_percent: int) -> tuple:
    """(units, form, characters before the first cut, characters between the cuts, output)."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    first, second = (ends[k - 1] if k else 0 for k in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < spm_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(text: Column, key: Column, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """The training form of ``text``: a struct of n (units), form, prefix_chars, middle_chars and output.

    ``form`` is 'psm' (beginning, end, middle), 'spm' (end, beginning, middle) for ``spm_percent`` of the
    rearranged texts, or 'plain': unchanged, for ``plain_percent`` of all texts and for those that are
    empty or contain a mark; both lengths are then null. Chance depends on ``seed`` and ``key`` alone, so
    a repeated run gives the same examples. A null text is empty, and a null key counts as an empty string.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def examples(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in columns:
            draws = ([int(d[k : k + 8], 16) for k in (0, 8, 16, 24)] for d in digests.to_pylist())
            for part in text_slices(texts):
                yield pa.array([example(t or "", next(draws), plain_percent, spm_percent) for t in part], EXAMPLE)

    return examples(text, digest)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an example, put together from its parts. Each mark occurs once in a
    rearranged text, and a part ends at the next mark."""

    def part(mark: str) -> Column:
        rest = F.substring_index(output, mark, -1)
        for other in MARKS:
            rest = F.substring_index(rest, other, 1) if other != mark else rest
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
