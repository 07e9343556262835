"""Repeated lines, collocations and the filter audit against brute-force versions, on small made-up texts with odd rows."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from bankmart.llm import collocations, filter_audit, repeated_lines

SCHEMA = "doc_id bigint, text string, lang string, source string, line int, n bigint, part string, version string"
LINES = ["The same line in many places", "  the same LINE in many places\t", "short", "ten chars!", "TEN CHARS!\r", "nine char",
         "äöüäöüäöüä", "", "   ", "only here, once", "Ärger über Ärger"]


def rows(texts):
    return [(i, text, ("en", "de", None)[i % 3], ("web", None, "", "books")[i % 4], 1, 2, "x", "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    some = ["\n".join(random.choice(LINES, 6)) for _ in range(60)]
    return [None, "", "\n\n", "own line of this text\nown line of this text\n", "x" * 70_000 + "\n" + LINES[0], *some, some[3], some[3]]


def lines_left(documents):
    """``doc_id``, lines, dropped lines and what is left, one line at a time."""
    def key(line):
        return re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or i == min(holders[key(line)])]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("bits", [28, 16])  # the small filter is full, so nearly every line is compared
def test_repeated_lines_stay_in_the_first_document(spark, texts, none, bits):
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(5)
    found = repeated_lines.without_repeated_lines(docs, bits=bits)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, found.collect())) == sorted(lines_left(list(enumerate(texts))))
    assert repeated_lines.without_repeated_lines(none, bits=bits).count() == 0


def test_lines_of_repeated_rows_and_of_rows_without_an_id(spark):
    line = "a line of some length"
    data = [(4, line), (4, line), (4, "other\n" + line), (7, line), (None, line), (None, line + "\nonly without an id")]
    found = repeated_lines.without_repeated_lines(spark.createDataFrame(data, "doc_id bigint, text string"), bits=20)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(4, line), (4, line), (4, "other\n" + line), (7, ""), (None, ""), (None, "only without an id")])


def test_a_very_common_line_is_found_in_every_document(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('the line of all\nand number ', id, ' alone') AS text")
    found = repeated_lines.without_repeated_lines(docs, bits=24)
    assert found.where("n_dropped = 1 AND text = concat('and number ', doc_id, ' alone')").count() == 29_999


def best_phrases(documents, top, least, inside):
    """The same by counting every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in documents:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        scores = {}
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least:
                cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scores[phrase] = (score, a, found[phrase[:k]], found[phrase[k:]])
        dropped = {phrase[i:j] for phrase in scores for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                   if j - i < len(phrase) and phrase[i:j] in scores and 100 * found[phrase] >= inside * found[phrase[i:j]]}
        left = sorted((-s[0], -s[1], " ".join(p).encode(), s) for p, s in scores.items() if p not in dropped)
        for rank, (_, _, phrase, (score, a, l, r)) in enumerate(left[:top], 1):
            yield lang, rank, phrase.decode(), a, l, r, totals[lang], score


@pytest.mark.parametrize("top", [1, 12, 40, 5000])
def test_collocations_equal_those_of_counting_everything(spark, none, top):
    random = np.random.default_rng(7)
    words = np.array("The river of a Stone bridge, und; der ÉTÉ fluss\t \x1cx über 12 the.".split(" "))
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(random.choice(words, 400, p=odds / odds.sum())) for _ in range(40)]
    texts += ["a fixed phrase of words " * 3 + "\n fixed phrase", None, "", "  ", "word " * 500, texts[0]] * 12
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(4)
    found = collocations.collocations(docs, top=top, least=20)
    want = sorted(best_phrases([(r[1], r[2]) for r in rows(texts)], top, 20, 80))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == want and len(want) > 2
    if top == 1:
        assert collocations.collocations(none).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    many = 2**61
    counts = spark.createDataFrame([("en", "a", many), ("en", "b", many + 1)], "lang string, phrase string, n bigint")
    pair = spark.createDataFrame([("en", "a b", many - 1)], "lang string, phrase string, n bigint")
    assert collocations.scored(pair, counts).first().score == 2000000 * (many - 1) // (2 * many + 1)


def interactions(documents, labels):
    """Every order applied to every document."""
    first = {}
    for i, text, _ in documents:
        first[text or ""] = min(i, first.get(text or "", i))
    totals = Counter()
    for i, text, part in documents:
        text, part = text or "", part or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < i}
        for order in permutations("ABCDE"):
            at = next((step for step, f in enumerate(order) if failed[f]), 5)
            for step, f in enumerate(order):
                key = part, "".join(order), step + 1
                good, toxic = labels.get(i, (0, 0))
                totals.update({(*key, "kept"): at > step, (*key, "removed"): at == step, (*key, "redundant"): failed[f] and at < step,
                               (*key, "unique_fails"): failed[f] and sum(failed.values()) == 1,
                               (*key, "good_lost"): at == step and good == 1, (*key, "toxic_lost"): at == step and toxic == 1})
            if at < 5:
                totals[part, order[at], "shapley"] += 1
    for part in {part or "" for _, _, part in documents}:
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                key = part, "".join(order), step
                yield (*key, *(int(totals[*key, m]) for m in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")),
                       totals[part, f, "shapley"])


def test_filter_steps_equal_those_of_applying_every_order(spark, none):
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", "", plain, plain, plain + " #", "Some Capital Words", plain + " A" * 60, "same " * 300, "same " * 300 + " |",
             "ä\x1cb " * 210, plain.upper(), plain + " x", plain + " x"]
    documents = [(i, text, (None, "web", "", "Web")[i % 4]) for i, text in enumerate(texts)]
    labels = {3: (1, 0), 4: (1, 1), 6: (0, 1), 8: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id bigint, text string, source string, n int, failed int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, marks)
    assert sorted(map(tuple, found.collect())) == sorted(interactions(documents, labels))
    assert filter_audit.filter_interactions(none, marks).count() == 0
