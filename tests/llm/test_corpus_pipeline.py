"""The whole pipeline on a small made-up corpus, and the mix that it writes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewise.llm import mixing
from pricewise.session import work_root
from pricewise.sources.files import child_folders


@pytest.fixture(scope="module")
def corpus(spark, prose, tmp_path_factory):
    """Made-up documents in two languages and three sources, with copies, junk and a benchmark passage."""
    root, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    other = ["schu", "ween", "zich", "brund", "achte", "unger", "kopf", "vier"]
    rows = [(i, prose(i, 120) if i % 2 else " ".join(draw.choice(other) + draw.choice(["", "en", "t"]) for _ in range(120)),
             "xx" if i % 2 else "yy", "abc"[i % 3]) for i in range(360)]
    passage = prose(9000, 30)
    rows += [(400, rows[1][1], "xx", "a"), (401, rows[1][1] + " end", "xx", "b"), (402, prose(7, 40) + " " + passage, "xx", "a"), (403, None, None, "a")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_drops_what_it_should_and_keeps_the_mixed_order(spark, corpus):
    folders = lambda: {(purpose, name) for purpose in child_folders(spark, work_root(spark)) for name in child_folders(spark, f"{work_root(spark)}/{purpose}")}
    before = folders()
    rows = sorted(corpus_pipeline.run(spark, corpus).collect(), key=lambda r: r.mix_place)
    left, = folders() - before  # of all that the run stored, only the corpus stays
    assert left[0] == "corpus"
    ids = {r.doc_id for r in rows}
    assert not ids & {400, 401, 402, 403} and len({r.mix_place for r in rows}) == len(rows)
    assert len(ids) >= 290 and {r.shard for r in rows} == set(range(corpus_pipeline.SHARDS))
    for part in (rows[:len(rows) // 10], rows):  # sources weigh 1, 2 and 3 from the first tenth on
        words = Counter()
        for r in part:
            words[r.source] += len(r.text.split())
        for source, weight in zip("abc", (1, 2, 3)):
            assert words[source] / sum(words.values()) == pytest.approx(weight / 6, abs=0.05)


def test_words_taken_come_near_every_target(spark, corpus):
    rows = mixing.mix_documents(spark, corpus).collect()
    assert len(rows) == 364
    for source in "abc":
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=120) and sum(r.size for r in mine) == mine[0].source_size


def test_a_mix_keeps_columns_whatever_their_names(documents, prose):
    docs = documents([(i, prose(i, 20), "xx", "ab"[i % 2]) for i in range(40)])
    named = docs.select("*", *[F.lit(name).alias(name) for name in ("target", "source_size", "finish_times", "row", "doc", "time", "size", "key0", "__order")])
    mixed = mixing.mix(named, ["doc_id"])
    assert mixed.columns == named.columns
    assert all(r.target == "target" and r.row == "row" and r["__order"] == "__order" for r in mixed.collect())
