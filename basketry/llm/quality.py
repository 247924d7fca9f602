"""Quality rules as a short-circuit cascade, in built-in expressions only.

``text_statistics`` counts words, symbols, repeated lines and repeated phrases of
whole texts. ``cascade`` runs rejection rules one after another, so that a
document rejected early costs no further rule; the order comes from a sample on
which each rule's running time and share of rejections are measured, most
rejections per cost first. The order never changes a verdict.

Defined cases: a NULL or empty text has no words and all counts 0; repeated rows
are judged each; an empty table gives no rows and runs the rules as given.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import staged
from basketry.llm.words import GAP_PATTERN

# A position in the low 31 bits, the start of a phrase's hash above.
PLACE_BITS = 31
# Tasks that compute the statistics of the sample for ordering rules.
SAMPLE_TASKS = 16


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts the words inside 3-word phrases that the text
    holds at least twice. Phrases are found by sorting (hash, position) values,
    so a text of n words takes n log n steps; phrases whose short hashes meet
    are then compared word by word.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = docs.select(
        *[docs[c] for c in docs.columns if c not in added],
        text.alias("_text"), F.array_remove(F.split(text, GAP_PATTERN), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    step = step.withColumn("_packed", F.expr(f"""
        sort_array(transform(
          if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
          i -> (xxhash64(_words[i], _words[i + 1], _words[i + 2]) & {-1 << PLACE_BITS}) | i))"""))
    step = step.withColumn("_met", F.expr(f"""
        transform(filter(_packed, (x, k) ->
            coalesce(shiftright(get(_packed, k - 1), {PLACE_BITS}) = shiftright(x, {PLACE_BITS}), false)
            or coalesce(shiftright(get(_packed, k + 1), {PLACE_BITS}) = shiftright(x, {PLACE_BITS}), false)),
          x -> cast(x & {(1 << PLACE_BITS) - 1} as int))"""))
    step = step.withColumn("_phrases", F.expr("""
        sort_array(transform(_met, i -> struct(
          _words[i] as a, _words[i + 1] as b, _words[i + 2] as c, i as at)))"""))
    same = "(get(_phrases, k {0} 1).a = x.a and get(_phrases, k {0} 1).b = x.b " \
           "and get(_phrases, k {0} 1).c = x.c)"
    step = step.withColumn("_repeats", F.expr(f"""
        sort_array(transform(filter(_phrases, (x, k) ->
          coalesce({same.format('-')}, false) or coalesce({same.format('+')}, false)), x -> x.at))"""))
    covered = F.expr("""aggregate(
        transform(_repeats, (at, k) -> least(3, coalesce(get(_repeats, k + 1) - at, 3))),
        0L, (sum, n) -> sum + n)""")
    return step.select(
        *[c for c in docs.columns if c not in added],
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(r"[\x20\x09-\x0D]"))).cast("long")
        .alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


@dataclass(frozen=True)
class Rule:
    """Rejects the rows for which ``rejects``, an SQL condition, is true."""

    name: str
    rejects: str


# Prose passes these by a wide margin.
TEXT_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * (1 + regexp_count(text, '\\n'))"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("shouting", "regexp_count(text, '[A-Z]') > 0.5 * word_chars"),
    Rule("exclamations", "regexp_count(text, '[!?]') > 0.5 * n_words"),
    # Words without any letter: tables, listings, broken encodings.
    Rule("letterless", r"regexp_count(text, '\\p{L}[^\\x20\\x09-\\x0D]*') < 0.6 * n_words"),
    # Menus and teasers: nearly every line is an item, or many lines break off.
    Rule("bullets", r"regexp_count(text, '(?m)^[ \\t]*[-*\u2022]') > 0.9 * (1 + regexp_count(text, '\\n'))"),
    Rule("broken_off", r"regexp_count(text, '(?m)(\\.\\.\\.|\u2026)[ \\t]*$') > 0.3 * (1 + regexp_count(text, '\\n'))"),
)


def _seconds_per_pass(sample: DataFrame, condition: str, enough: float = 0.3) -> float:
    """How long it takes to judge the sample once, without the time that a job takes anyway.

    The rows are judged over and over in one job, ever more often, until this takes
    ``enough`` seconds longer than judging them once.
    """
    def spent(times: int) -> float:
        begun = time.perf_counter()
        repeated = sample.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(times))))
        repeated.agg(F.expr(f"count_if({condition})")).collect()
        return time.perf_counter() - begun

    spent(1)  # compiles the condition
    once, times, more = spent(1), 1, 0.0
    while more < enough and times < 4096:
        times *= 8
        more = spent(times) - once
    return max(more, 1e-3) / (times - 1)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 2000) -> list[Rule]:
    """Rules by rejected rows per second on a sample of at most ``sample_rows`` documents.

    Only the sample's statistics are computed. Rules that reject nothing come last.
    """
    sample = staged(text_statistics(docs.limit(sample_rows).repartition(SAMPLE_TASKS)), "rule-sample")
    rejected = sample.agg(*[F.expr(f"count_if({rule.rejects})").alias(rule.name) for rule in rules]).first()
    gains = {rule.name: rejected[rule.name] and rejected[rule.name] / _seconds_per_pass(sample, rule.rejects)
             for rule in rules}
    return sorted(rules, key=lambda rule: (-gains[rule.name], rule.name))


def cascade(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, NULL if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), rule.name).otherwise(verdict)
    return verdict
