"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pricewise.llm import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] for i in range(len(b)) if a[:i] == b[:i])


def expected(texts, least_count=3):
    counts = Counter(w for t in texts for w in (x.encode().lower().decode() for x in RUN.findall(t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def slipped(draw, word):
    """The word with one letter changed, dropped, doubled or swapped."""
    i = draw.randrange(len(word))
    return draw.choice([word[:i] + draw.choice("aeéxÿ") + word[i + 1:], word[:i] + word[i + 1:], word[:i] + word[i] + word[i:],
                        word[:i] + word[i:i + 2][::-1] + word[i + 2:]])


def test_forms_and_roots_equal_a_comparison_of_all_words(spark):
    draw = random.Random(7)
    # Made-up words, some of them misspelt on purpose.
    stems = ["".join(draw.choice("aeiorstlné") for _ in range(draw.randint(4, 9))) for _ in range(60)]
    spellings = [w for s in stems for w in [s] * 9 + [slipped(draw, s)] * 4 + [slipped(draw, slipped(draw, s))]]
    texts = [" ".join(draw.choice(spellings) for _ in range(300)) for _ in range(25)]
    texts += ["garden " * 40 + "gardan " * 12 + "gerdan " * 4, None, "", "12 -- 34", "ABCDE abcde Abcde ÀBCDE", "a" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    found = spelling_variants.group_variants(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(texts)
    assert any(r.form != r.root for r in found if r.form)
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces_that_cut_no_word(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 10)
    text = "letters, Letters; and numbers 1234567890 numbers " * 4
    assert "".join(spelling_variants.pieces(text)) == text
    assert all(len(p) < 25 for p in spelling_variants.pieces(text))
    words = spelling_variants.word_counts(spark.createDataFrame([(text,)], "text string"))
    assert {tuple(r) for r in words.collect()} == {("letters", 8), ("numbers", 8)}


def test_near_words_share_a_signature(spark):
    pairs = [("letter", "lettre"), ("letter", "leter"), ("letter", "lettér"), ("letter", "xletter"), ("letter", "letters")]
    words = spark.createDataFrame([(w, 1) for w in {x for p in pairs for x in p}], "word string, n bigint")
    near = {r.word: {x.word for x in r.near} for r in spelling_variants.near_words(words).select("word", F.col("near")).collect()}
    assert near["letter"] == {"leter", "lettér", "xletter", "letters"}
    assert "lettre" not in near or "letter" not in near["lettre"]
