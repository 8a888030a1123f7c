"""Quality classifier: perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each character (UTF-8 byte) from the four before it.  Its counts come from
one half of all trusted documents, drawn by id; discounts, context totals and interpolated probabilities are
count tables joined by Spark, sharded by sequence.  All documents are then scored.  A document is
kept if its perplexity lies in the range of trusted documents of its language.  Texts that the model was
fitted on look better to it than equally good new ones, so they set the lower limit, which their copies
must pass, and the other half of the trusted documents, which it has not seen, sets the upper one.

Defined results for odd input: a text without characters, or null, has no perplexity and is not
kept; documents without a language share one range, and a language without trusted documents to set a limit uses
that of all; with nothing trusted, or only a single document, nothing is kept; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .characters import SPACE, BackoffTables, mean_by_text, sequence_codes
from .stored import stored
from .textblocks import WHITESPACE, Block, blocks

ORDER = 5
#: The range kept: between these quantiles of trusted documents of a language.
QUANTILES = (0.02, 0.98)

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[list(WHITESPACE)] = SPACE


def _codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return sequence_codes(_SPACED[block.data], block.offsets, ORDER)


def sequence_counts(texts: DataFrame) -> DataFrame:
    """(code, n): how often each character sequence occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            codes, counts = _codes(block)
            found, n = np.unique(codes[counts], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["code", "n"])

    return texts.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more."""
    ones, twos, threes, fours = (max(1, x or 0) for x in counts.agg(
        *[F.sum((F.col("n") == i).cast("long")) for i in (1, 2, 3, 4)]).first())
    y = ones / (ones + 2 * twos)
    return [min(max(x, 0.1), top) for x, top in ((1 - 2 * y * twos / ones, 0.9), (2 - 3 * y * threes / twos, 1.9), (3 - 4 * y * fours / threes, 2.9))]


def fit(texts: DataFrame) -> BackoffTables | None:
    """The model of (text,), or None without any characters."""
    levels = [stored(sequence_counts(texts), "sequence-counts")]
    if levels[0].isEmpty():
        return None
    for n in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("code")).agg(F.count("*").alias("n")))
    lower, sequences, contexts = None, [], []
    for n, counts in enumerate(reversed(levels), 1):
        d1, d2, d3 = _discounts(counts)
        taken = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        counts = counts.withColumn("context", F.shiftright("code", 8)).withColumn("taken", taken)
        totals = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("weight"))
        joined = counts.join(totals, "context").withColumn("shorter", F.col("code").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)))
        if lower is None:
            joined = joined.withColumn("below", F.lit(1 / 256))
        else:
            joined = joined.join(lower.select(F.col("code").alias("shorter"), F.col("p").alias("below")), "shorter")
        lower = stored(joined.select("code", "context", "weight", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("weight") * F.col("below")).alias("p")),
                       "sequence-model")
        rows = lower.select("code", F.log("p").alias("value")).toArrow()
        weights = lower.select(F.col("context").alias("code"), F.log("weight").alias("value")).distinct().toArrow()
        for kept, found in ((sequences, rows), (contexts, weights)):
            order = np.argsort(found["code"].to_numpy())
            kept.append((found["code"].to_numpy()[order], found["value"].to_numpy()[order].astype(np.float32)[:, None]))
    return BackoffTables(sequences, contexts)


def perplexities(docs: DataFrame, model: BackoffTables) -> DataFrame:
    """Replace ``text`` by ``perplexity`` per character; null for a text without any."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            codes, counts = _codes(block)
            mean = mean_by_text(shared.value.log_probabilities(codes[counts]), counts, block.offsets)[:, 0]
            out.append(np.where(mean < 0, np.exp(-mean), np.nan))
        return pa.array(np.concatenate(out), from_pandas=True)

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "perplexity")], score("text").alias("perplexity"))


def _limits() -> Column:
    """Least and greatest perplexity kept, from trusted documents (fitted, perplexity).

    Quantiles of few documents are uncertain, so a limit lies outside its quantile by the range's width over
    the root of the number of documents.
    """
    def edges(of: Column) -> tuple[Column, Column, Column]:
        perplexity = F.when(of, F.col("perplexity"))
        found = F.percentile_approx(perplexity, list(QUANTILES), 10_000)
        return found[0], found[1], (found[1] - found[0]) / F.sqrt(F.greatest(F.count(perplexity), F.lit(1)))

    (least, _, below), (_, most, above) = edges(F.col("fitted")), edges(~F.col("fitted"))
    return F.struct((least - below).alias("least"), (most + above).alias("most"))


def classify(docs: DataFrame, trusted: DataFrame, sample_rows: int | None = None) -> DataFrame:
    """(doc_id, lang, perplexity, least, most, kept) of each row of (doc_id, text, lang).

    ``trusted`` has the ``doc_id`` of documents known to be good.  Half of them are drawn to fit the model; the others
    show how it sees new texts.  With ``sample_rows`` the model is fitted on about so many only, if that is less than half.
    """
    trusted = trusted.select("doc_id").distinct()
    share = 0.5 if sample_rows is None else min(0.5, sample_rows / max(1, trusted.count()))
    drawn = F.pmod(F.xxhash64(F.lit("trusted"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    model = fit(docs.join(F.broadcast(trusted.where(drawn)), "doc_id", "left_semi"))
    if model is None:
        return docs.select("doc_id", "lang", *[F.lit(None).cast("double").alias(c) for c in ("perplexity", "least", "most")], F.lit(False).alias("kept"))
    scored = stored(perplexities(docs.select("doc_id", "lang", "text"), model), "perplexities")
    good = scored.join(trusted.withColumn("fitted", drawn), "doc_id")
    ranges = good.groupBy(F.col("lang").alias("of")).agg(_limits().alias("own"))
    overall = good.agg(_limits().alias("limits")).first().limits
    joined = scored.join(ranges, F.col("lang").eqNullSafe(F.col("of")), "left")
    return (joined.select("doc_id", "lang", "perplexity", *[F.coalesce(f"own.{c}", F.lit(overall[c]).cast("double")).alias(c) for c in ("least", "most")])
            .withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("least"), F.col("most")), F.lit(False))))


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under text labelled good, and whether it is kept."""
    labels = table(spark, sf_dir, "labels")
    return classify(table(spark, sf_dir, "documents").select("doc_id", "text", "lang"), labels.where("quality = 1"))
