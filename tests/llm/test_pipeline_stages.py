"""Repeated passages and near duplicates, one after the other, on made-up texts."""

import random

from piiveil.llm.groups import stored
from piiveil.llm.line_dedup import drop_repeated_lines
from piiveil.llm.shingle_dedup import keep_one_of_each_group


def test_one_whole_document_of_each_edited_pair_stays(spark):
    dice = random.Random(11)
    word = lambda: "".join(dice.choices("abcdefgh", k=6))
    passage = [word() for _ in range(60)]
    originals, rows = [], []
    for i in range(150):
        words = [word() for _ in range(dice.randint(60, 400))]
        edited = list(words)
        # One word in 60 differs, so few long stretches agree.
        first = dice.randrange(60)
        for k in range(len(words) // 60):
            edited[first + 60 * k] = word()
        if i % 10 == 0:
            words, edited = words + passage, edited + passage
        originals.append(words)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    kept = keep_one_of_each_group(spark, stored(drop_repeated_lines(spark, docs, "")), "").collect()
    texts = {r.doc_id: r.text.split() for r in kept}
    assert sorted(texts) == [2 * i for i in range(150)]
    for i, words in enumerate(originals):
        # The shared passage stays in the first pair alone.
        assert texts[2 * i] == (words[:-60] if i and i % 10 == 0 else words)
