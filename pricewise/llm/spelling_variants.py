"""Group the spellings of a word by exact signatures of its letters (PartEnum).

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Their letters,
as multisets, then differ in at most two places.  The alphabet is cut into four parts; two differences touch
at most two of them, so near words agree in all letters of at least two parts.  Every pair of parts
gives one signature, and words are joined on equal signatures.  One edit also leaves the word's first or second
half unchanged, so that half is part of the join key.  An exact comparison of the joined words follows.

A word's form is its near word that occurs most often, if it occurs at least twice as often as the word.
Following forms from word to word ends at the root of the group.

Defined results for odd input: a null or empty text has no words; repeated rows count each time; an empty table
gives an empty result; a text of any length is read in pieces; columns other than the text are not used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: Letters of Latin-1, as a character class.
LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4
TOUCHED = 2
#: Long texts are read in pieces of about so many characters, cut between words.
PIECE = 1 << 20
#: Distinct words that a task counts before it hands them on.
HELD = 1 << 19


def pieces(text: str) -> Iterator[str]:
    """The text in pieces that cut no word."""
    between, at = re.compile(f"[^{LETTERS}]"), 0
    while at < len(text):
        gap = between.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 5) -> DataFrame:
    """(word, n): runs of letters over all texts, A-Z in lower case, with how often they occur."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        lowered = [word.encode().lower() for word in seen]  # bytes: only A-Z change
        return pa.RecordBatch.from_arrays([pa.array(lowered, pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for piece in pieces(value.as_py() or ""):
                    seen.update(run.findall(piece))
                    if len(seen) > HELD:
                        yield rows(seen)
                        seen.clear()
        yield rows(seen)

    return docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signed_words(words: DataFrame) -> DataFrame:
    """(signature, longer, word, n): every signature of every word of (word, n).

    A word is signed once as the shorter (or equally long) one of a pair, and once as the longer one, whose
    half is measured on the other's length.
    """
    def letters_of(part: int) -> Column:
        return F.array_join(F.filter("letters", lambda c: F.ascii(c) % PARTS == part), "").alias(f"part{part}")

    rows = (words.select("word", "n", F.char_length("word").alias("length"), F.array_sort(F.split("word", "")).alias("letters"))
            .select("word", "n", "length", *map(letters_of, range(PARTS))))
    signatures = []
    for longer in (0, 1):
        shorter_length = F.col("length") - longer
        half = F.floor(shorter_length / 2).cast("int")
        sides = (F.left("word", half), F.right("word", shorter_length - half))
        for side, unchanged in enumerate(sides):
            for kept in combinations(range(PARTS), PARTS - TOUCHED):
                key = F.xxhash64(F.lit(f"{side}{kept}"), shorter_length, unchanged, *(f"part{part}" for part in kept))
                signatures.append(F.struct(key.alias("signature"), F.lit(longer == 1).alias("longer")))
    return rows.select(F.inline(F.array(*signatures)), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): each word of (word, n) that has near words, with all of them as structs of n and word."""
    signed = signed_words(words)
    a = signed.where("NOT longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = a.join(b, "signature").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    way = lambda word, near: F.struct(F.col(word).alias("word"), F.struct(F.col(f"{near}_n").alias("n"), F.col(near).alias("word")).alias("near"))
    # A word of k letters has at most about 130 near words for each letter, so the sets stay small.
    return pairs.select(F.inline(F.array(way("a", "b"), way("b", "a")))).groupBy("word").agg(F.collect_set("near").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): where following forms ends.

    Each round doubles the steps taken.  Forms must lead to ever more frequent words, so there are no circles.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Every word of the texts that is long and frequent enough, with its form and root.

    Columns: word, form (null if none), root (the word itself if it has no form), n, n_near and form_n.
    """
    words = stored(word_counts(docs, text, least_length).where(F.col("n") >= least_count), "words")
    best = F.reduce("near", F.lit(None).cast("struct<n:bigint,word:string>"), lambda best, x: F.when(
        best.isNull() | (x["n"] > best["n"]) | ((x["n"] == best["n"]) & (x["word"] < best["word"])), x).otherwise(best))
    near = near_words(words).select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("best", F.when(F.col("best.n") >= 2 * F.col("n"), F.col("best")))
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.col("best.word").alias("form"), F.col("best.n").alias("form_n")), "forms")
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
