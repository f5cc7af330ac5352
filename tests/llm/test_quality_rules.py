"""Rule votes: measures against plain Python, and reliabilities that separate planted junk without labels."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

from pharmgraph.llm.quality_rules import RULES, estimate, judge, measures
from tests.llm.texts import SCHEMA, odd_documents, prose


def _measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_exclamations": text.count("!"),
        "n_capitals": sum(unicodedata.category(c) == "Lu" for c in text),
        "n_letters": sum(unicodedata.category(c)[0] in "LN" for c in text),
        "n_bare_words": sum(not any(unicodedata.category(c)[0] in "LN" for c in w) for w in words),
    }


def _texts(rng: random.Random) -> list[str]:
    """Texts with words, windows and lines that repeat, overlap and touch; all made up."""
    few = ["a b c d e f " * 3, "a a a a a a a", "x y z v w x y z v w q", "1 2 3 4 5\n1 2 3 4 5\n\n \n1 2 3 4 5 ", "a b c d e", "𝔘 # | ## !\x0b\x1f"]
    return few + [" ".join(rng.choice("abc") + rng.choice(["", "\n"]) for _ in range(rng.randrange(40))) for _ in range(60)]


def test_measures(spark):
    rows = odd_documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(_texts(random.Random(2)))]
    got = measures(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((doc_id, *_measures(text).items()) for doc_id, text, *_ in rows)
    assert Counter((r.doc_id, *((n, r[n]) for n in _measures(""))) for r in got) == want
    assert any(0 < r.n_repeat_words < r.n_words for r in got)


def test_junk_is_dropped_and_good_texts_stay(spark):
    rng = random.Random(4)
    rows = [(i, re.sub(r"\d+", "", prose(rng, 80)) + ".") for i in range(300)]
    rows += [(1000 + i, " ".join(w.upper() + "!!" for w in re.sub(r"\d+", "", prose(rng, 80)).split())) for i in range(20)]
    rows += [(2000 + i, " | ".join(prose(rng, 60).split())) for i in range(20)]
    rows += [(3000, "too short"), (3001, None), (3002, ""), (3003, "again and again we go " * 9), (None, rows[0][1]), rows[1]]
    got = judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {None, *range(300)}
    assert {r.doc_id for r in got if r.base_failed} == {3000, 3001, 3002, 3003}


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_rule_that_disagrees_with_the_others_loses_weight():
    n = len(RULES)
    good, bad = (1,) * n, (-1,) * 3 + (1,) * (n - 3)
    noisy = {good: 700, bad: 100, good[:-1] + (-1,): 200, bad[:-1] + (-1,): 25}
    found = estimate(noisy)
    assert found.log_odds(bad) < 0 < found.log_odds(good[:-1] + (-1,))
    useful, useless = (found.votes[r][-1][0] / found.votes[r][-1][1] for r in (0, n - 1))
    assert useful > 20 * useless
