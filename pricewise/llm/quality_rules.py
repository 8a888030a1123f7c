"""Quality rules as a ledger: every rule is evaluated once per document, policies read the bits.

``ledger`` adds the measurements and one long, ``failure_bits``, in which bit i is set if rule i
fails.  A policy is a named, versioned set of rules; applying it, or asking what each of its rules
costs (``ablation``), only needs bitwise operations on the ledger, never the text again.

Defined results for odd input: a null text counts as empty (no words, no lines); repeated rows are
judged alike; other columns pass through, and a column named like a ledger column is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Each rule fails a document for which its condition holds.  New rules go to the end: a rule's
#: place is its bit in stored ledgers.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
}

#: (policy, version): the rules that it applies.
POLICIES = {
    ("base", 1): ("too_few_words", "repeated_phrases"),
    ("web", 1): tuple(RULES),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """Number of words that lie in a window of three words found at least twice in the text.

    Each window is one long: a hash above, its position below, so that one sort of longs brings
    equal windows together (a text of n words leaves 64 - log2(n) bits for the hash).
    """
    call = F.call_function

    def covered(bits: Column) -> Column:
        packed = F.transform(
            F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)),
            lambda x, i: call("shiftleft", F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]), bits)
            .bitwiseOR(i.cast("long")))

        def repeated(in_order: Column) -> Column:
            same = lambda x, i: call("shiftrightunsigned", x.bitwiseXOR(F.get(in_order, i)), bits) == 0
            return F.filter(in_order, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False))
                            | F.coalesce(same(x, i + 1), F.lit(False)))

        low = call("shiftleft", F.lit(1).cast("long"), bits) - 1
        starts = _let(low, lambda mask: F.transform(_let(F.sort_array(packed), repeated), lambda x: x.bitwiseAND(mask)))
        none = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(F.sort_array(starts), none, lambda acc, x: F.struct(
            (acc["covered"] + x + WINDOW - F.greatest(x, acc["end"])).alias("covered"),
            (x + WINDOW).alias("end")))["covered"]

    return F.when(F.size(hashes) >= WINDOW, _let(F.length(F.bin(F.size(hashes))), covered)).otherwise(0)


def _word_measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, SPACES), "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), _covered_words).cast("long").alias("n_repeat_words")))


def _line_measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measurements and ``failure_bits``."""
    value = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c != text and c not in (*MEASURES, "failure_bits")]
    measured = docs.select(
        *[F.col(f"`{c}`") for c in others],
        _word_measures(value).alias("__words"), _line_measures(value).alias("__lines"),
        F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    flat = measured.select(*[F.col(f"`{c}`") for c in others], "__words.*", "__lines.*", "n_symbols", "n_capitals")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return flat.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))


def policy_mask(policy: str, version: int) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy, version])


def passes(policy: str, version: int) -> Column:
    """Whether no rule of the policy failed."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy, version))) == 0


def ablation(scored: DataFrame, policy: str, version: int) -> DataFrame:
    """For each rule of a policy: documents that it fails, and those it alone keeps out.

    The ledger is first counted by its distinct bit patterns, so the rest is a few rows.
    """
    mask = policy_mask(policy, version)
    patterns = (scored.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count("*").alias("docs")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy, version]])
    return (patterns.select("bits", "docs", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("docs")).otherwise(0)).alias("failed_alone")))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and say which ones the base rules and the web policy keep."""
    scored = ledger(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base", 1)).alias("base_failed"), passes("web", 1).alias("kept"),
                         "failure_bits", "n_lines", "n_capitals")
