"""Language identification with one Kneser-Ney character model per language.

Each language gets an interpolated Kneser-Ney model of character sequences (four UTF-8 bytes),
learned from a bounded sample of labelled rows and kept in sorted arrays.  A text gets the language
whose model gives it the lowest cross-entropy per character.  A fifth of the sample is kept out of
the models and calibrates the score and the cross-entropy beyond which a text is rejected.

Defined results for odd input: a null text, or one without a letter, is ``und`` with score 0 and
rejected; ties go to the language first in code-point order; repeated rows are judged alike; rows
without a language are never learned from; with nothing to learn from every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .characters import SPACE, BackoffTables, find, mean_by_text, sequence_codes
from .textblocks import Block, blocks

ORDER = 4
#: A letter of any script; the models' own table of letters sees single bytes only.
LETTER = r"\p{L}"
UNKNOWN = "und"
#: Labelled rows used for each language, about.
SAMPLE_ROWS = 500
#: A text is rejected beyond this many times the worst cross-entropy of the calibration rows.
SLACK = 1.3

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0x80:] = True


def _codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of lower-case letters; everything else reads as a space."""
    return sequence_codes(np.where(_LETTER[block.data], block.lowered().data, SPACE), block.offsets, ORDER)


class LanguageModels:
    """Models of all languages side by side: sorted character sequences with one column of
    log-probabilities (and of back-off weights) for each language."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.scale, self.limits = 1.0, np.full(len(languages), np.inf)
        models = [self._fit(*c) for c in counts]
        sequences, contexts = [], []
        for n in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([m[n - 1][0] for m in models]))
            before = np.unique(keys >> 8)
            sequences.append((keys, np.log(np.stack([self._prob(m, keys, n) for m in models], 1)).astype(np.float32)))
            contexts.append((before, np.log(np.stack([self._weight(m, before, n) for m in models], 1)).astype(np.float32)))
        self.tables = BackoffTables(sequences, contexts)

    @staticmethod
    def _fit(codes: np.ndarray, counts: np.ndarray) -> list:
        """For each length: sequences, discounted shares, contexts and what they leave to shorter ones."""
        out = []
        for n in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            contexts, at = np.unique(codes >> 8, return_inverse=True)
            total = np.bincount(at, counts)
            out.append((codes, (counts - discount) / total[at], contexts, discount * np.bincount(at) / total))
            codes, counts = np.unique(codes & ((1 << 8 * (n - 1)) - 1), return_counts=True)
        return out[::-1]

    def _weight(self, model: list, contexts: np.ndarray, n: int) -> np.ndarray:
        at, known = find(model[n - 1][2], contexts)
        return np.where(known, model[n - 1][3][at], 1.0)

    def _prob(self, model: list, keys: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full(len(keys), 1 / 256)
        at, known = find(model[n - 1][0], keys)
        lower = self._prob(model, keys & ((1 << 8 * (n - 1)) - 1), n - 1)
        return np.where(known, model[n - 1][1][at], 0.0) + self._weight(model, keys >> 8, n) * lower

    def cross_entropies(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each model; whether a text has letters."""
        codes, counts = _codes(block)
        letters = np.diff(np.concatenate([[0], np.cumsum(_LETTER[block.data])])[block.offsets]) > 0
        return -mean_by_text(self.tables.log_probabilities(codes[counts]), counts, block.offsets), letters

    def calibrate(self, entropies: np.ndarray, truth: np.ndarray) -> None:
        """Fix the score's scale and each language's limit from rows that no model has seen."""
        own = entropies[np.arange(len(truth)), truth]
        for i in range(len(self.languages)):
            if (truth == i).any():
                self.limits[i] = SLACK * own[truth == i].max()
        scales = 2.0 ** np.arange(0, 8)
        self.scale = max(scales, key=lambda s: np.log(self._shares(entropies, s)[np.arange(len(truth)), truth] + 1e-12).sum())

    @staticmethod
    def _shares(entropies: np.ndarray, scale: float) -> np.ndarray:
        x = np.exp(-scale * (entropies - entropies.min(axis=1, keepdims=True)))
        return x / x.sum(axis=1, keepdims=True)

    def judge(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1 without a letter), score and rejection of each text."""
        entropies, letters = self.cross_entropies(block)
        best = entropies.argmin(axis=1)
        score = self._shares(entropies, self.scale).max(axis=1)
        rejected = ~letters | (entropies.min(axis=1) > self.limits[best])
        return np.where(letters, best, -1), np.where(letters, score, 0.0), rejected


def train(labelled: DataFrame, key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModels | None:
    """Models from (key, text, lang), or None if there is nothing to learn from.

    About ``sample_rows`` rows of each language are drawn by a hash of the key, so the counts and
    models that reach the Spark driver do not grow with the table.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return None
    languages = sorted(rows, key=lambda x: x.encode())
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, sample_rows / rows[lang])))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).where(F.col("text").rlike(LETTER))
    number = F.create_map(*[x for i, lang in enumerate(languages) for x in (F.lit(lang), F.lit(i))])
    sample = sample.select("text", number[F.col("lang")].alias("lang"),
                           (F.pmod(F.xxhash64(F.lit("calibrate"), key), F.lit(5)) == 0).alias("spared"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            codes, counts = _codes(block)
            lang = np.repeat(block.rows.column("lang").to_numpy(zero_copy_only=False), np.diff(block.offsets))
            found, n = np.unique((lang[counts].astype(np.int64) << 32) | codes[counts], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["code", "n"])

    grams = (sample.where(~F.col("spared")).mapInArrow(count, "code bigint, n bigint")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    codes, n = grams.column("code").to_numpy(), grams.column("n").to_numpy()
    order = np.argsort(codes)
    codes, n = codes[order], n[order]
    cut = np.searchsorted(codes, np.arange(len(languages) + 1) << 32)
    kept = [i for i in range(len(languages)) if cut[i + 1] > cut[i]]
    if not kept:
        return None
    models = LanguageModels([languages[i] for i in kept],
                            [(codes[cut[i]:cut[i + 1]] & 0xFFFFFFFF, n[cut[i]:cut[i + 1]]) for i in kept])
    shared = sample.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            entropies, letters = shared.value.cross_entropies(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("lang").filter(pa.array(letters)), pa.array(list(entropies[letters]), pa.list_(pa.float64()))],
                ["lang", "entropies"])

    seen = sample.where("spared").mapInArrow(measure, "lang int, entropies array<double>").toArrow()
    truth = np.array([kept.index(i) if i in kept else -1 for i in seen.column("lang").to_pylist()], np.int64)
    if (truth >= 0).any():
        entropies = np.array(seen.column("entropies").to_pylist())
        models.calibrate(entropies[truth >= 0], truth[truth >= 0])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` (replacing columns of these names)."""
    added = ["lang_pred", "lang_score", "lang_rejected"]
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def judged(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = pa.array([*(model.languages if model else []), UNKNOWN])
        if model is None or not len(texts):
            columns = [names.take(pa.array([0] * len(texts), pa.int64())), pa.array(np.zeros(len(texts))), pa.array(np.ones(len(texts), bool))]
        else:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            parts = [model.judge(block) for block in blocks([batch], "text", (1 << 22) // max(4, len(model.languages)))]
            best, score, rejected = (np.concatenate(x) for x in zip(*parts))
            columns = [names.take(pa.array(best % len(names))), pa.array(score), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, added)

    lettered = F.when(F.col(text).rlike(LETTER), F.col(text))
    return rows.withColumn("__judged", judged(lettered)).select(*[F.col(f"`{c}`") for c in rows.columns], "__judged.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))
