"""Repeated passages in small made-up texts."""

import random

from piiveil.llm.line_dedup import drop_repeated_lines, remove_repeated_lines

SCHEMA = "doc_id long, text string, start int, _text string"


def made_up_line(rng: random.Random) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(5)) for _ in range(rng.randint(4, 9))) + "."


def run(spark, texts):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    found = remove_repeated_lines(table).collect()
    assert [f for f in found[0].asDict()] == ["doc_id", "text", "start", "_text", "_removed"]
    return {r.doc_id: r for r in found}


def stage(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return [r.text for r in sorted(drop_repeated_lines(spark, table, "").collect())]


def test_passages_go_and_all_other_lines_stay(spark):
    rng = random.Random(5)
    passage = [made_up_line(rng) for _ in range(14)]
    own = [[made_up_line(rng) for _ in range(20)] for _ in range(12)]
    texts = ["\n".join(lines[:k] + passage + lines[k:]) for k, lines in enumerate(own)]
    found = run(spark, texts)
    assert found[0].text == texts[0]
    for i in range(1, 12):
        assert all(line in found[i].text for line in own[i])
        assert not any(line in found[i].text for line in passage)
        cut = texts[i].encode()
        for s in reversed(found[i]["_removed"]):
            cut = cut[:s["start"]] + cut[s["end"]:]
        assert cut.decode() == found[i].text


def test_passages_of_fifty_words_go_with_and_without_line_ends(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(made_up_line(rng).split()[0] for _ in range(n))
    passages = [words(50) for _ in range(40)]
    texts = [f"{words(30)} {p} {words(30)}" for p in passages]
    own = [(words(rng.randint(0, 60)), words(rng.randint(0, 60))) for _ in passages]
    again = [f"{a}\n{p} {b}" for p, (a, b) in zip(passages, own)]
    found = run(spark, texts + again)
    assert [found[i].text for i in range(40)] == texts
    assert [found[40 + i].text.split() for i in range(40)] == [f"{a} {b}".split() for a, b in own]


def test_no_passage_of_fifty_words_stands_twice(spark):
    rng = random.Random(12)
    pool = [made_up_line(rng) for _ in range(400)]
    texts = []
    for _ in range(120):
        lines = []
        while len(lines) < 40:
            # Stretches of all lengths from a common pool, between lines of the text's own.
            k = rng.randrange(len(pool))
            lines += pool[k:k + rng.randint(1, 25)] + [made_up_line(rng) for _ in range(rng.randint(1, 4))]
        texts.append("".join(line + rng.choice(" \n") for line in lines[:-1]) + lines[-1])
    found = run(spark, [t.replace("\n", " ") if i % 3 else t for i, t in enumerate(texts)])
    seen = set()
    for i in range(len(texts)):
        old, kept, at = found[i]["_removed"], [], 0
        whole = (texts[i].replace("\n", " ") if i % 3 else texts[i]).encode()
        for span in [*old, {"start": len(whole), "end": len(whole)}]:
            kept.append(whole[at:span["start"]])
            at = span["end"]
        mine = set()
        for part in kept:
            words = part.decode().replace("\n", "\n ").split(" ")
            mine |= {" ".join(words[k:k + 50]) for k in range(len(words) - 49)}
        assert not mine & seen
        seen |= mine


def test_copies_short_repeats_and_odd_texts(spark):
    rng = random.Random(6)
    long = "\n".join(made_up_line(rng) for _ in range(30))
    texts = [long, long, "Yes. No.", "Yes. No.", None, None, "", "one line", "one line"]
    found = run(spark, texts)
    assert (found[0].text, found[1].text) == (long, "")
    assert [found[i].text for i in range(2, 9)] == texts[2:]
    assert stage(spark, texts) == texts


def test_only_near_duplicates_stay_whole_in_the_pipeline(spark):
    rng = random.Random(8)
    a, b, c = ("\n".join(made_up_line(rng) for _ in range(30)) for _ in range(3))
    part = "\n".join(a.split("\n")[5:15])
    edited = a.replace(a.split("\n")[12], made_up_line(rng))
    assert stage(spark, [a, b, c, part, b + "\n" + c, edited]) == [a, b, c, "", "", edited]


def test_rows_with_one_id_or_none_keep_the_first_copy(spark):
    rng = random.Random(9)
    a, b = ("\n".join(made_up_line(rng) for _ in range(20)) for _ in range(2))
    rows = [(1, a, 1, "x"), (1, a, 1, "x"), (None, b, 1, "x"), (None, b, 1, "x")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(1, a), (1, ""), (0, b), (0, "")])


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
