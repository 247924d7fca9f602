"""Fill-in-the-middle training texts, in built-in expressions only.

A text of n characters (Unicode code points) is cut at two hashed places and
written with its middle last, so that a model learns to fill gaps. A counting
expression gives n, and a pattern made for each row takes exactly so many
characters for the prefix and the middle: one match captures all three parts,
and its replacement writes them in the new order. Possessive quantifiers leave
the match nothing to go back to, so it takes one pass over a text of any length.

Which texts are cut, where, and in which order depends on the id and the seed
alone: reruns and other partitionings give the same result.

Defined cases: NULL and empty texts stay an empty plain text; so does, unchanged,
any text that holds a marker; a NULL id hashes like an empty one; repeated rows
are cut alike; an empty table gives no rows. Input columns are kept, except
those named like an added column, which are replaced.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters are counted in blocks, so that a long text makes few matches.
BLOCK = 4096

ADDED = ["n", "form", "prefix_chars", "middle_chars", "infilling"]


@dataclass(frozen=True)
class Markers:
    """What begins the prefix, the suffix and the middle in the written text.

    No marker may begin with a character that another one holds further on:
    then none can arise where a part and a marker meet.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def count_characters(text: Column) -> Column:
    """Number of code points of a text that is not NULL."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+"))
    rest = F.substring(text, blocks * BLOCK + 1, F.lit(BLOCK))
    return (blocks * BLOCK + F.regexp_count(rest, F.lit("(?s)."))).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20,
                   markers: Markers = Markers()) -> DataFrame:
    """Add ``n, form, prefix_chars, middle_chars, infilling`` to every document.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or
    "plain" (``infilling`` is the text itself and both lengths are NULL).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"),
                             F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text.alias("text"),
                       count_characters(text).alias("n"), F.array(*draws).alias("draws"))

    draw, places = F.col("draws"), F.col("n") + 1
    marked = F.greatest(*[F.contains("text", F.lit(m)) for m in astuple(markers)])
    form = (F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.least(draw[0] % places, draw[1] % places), F.greatest(draw[0] % places, draw[1] % places)
    rows = rows.select("doc", "text", "n", form.alias("form"), first.alias("first"),
                       (second - first).alias("between"))

    cut = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)", "first", "between")
    p, s, m = (re.sub(r"([\\$])", r"\\\1", marker) for marker in astuple(markers))
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    is_cut = F.col("form") != "plain"
    return rows.select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ADDED], "n", "form",
        F.when(is_cut, F.col("first")).alias("prefix_chars"),
        F.when(is_cut, F.col("between")).alias("middle_chars"),
        F.when(is_cut, F.regexp_replace("text", cut, order)).otherwise(F.col("text")).alias("infilling"))


def restore_text(infilling: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` wrote in this form."""
    p, s, m = map(re.escape, astuple(markers))
    return (F.when(form == "psm", F.regexp_replace(infilling, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(infilling, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)", "$2$3$1"))
            .otherwise(infilling))
