"""Quality rules on made-up texts, against a plain version."""

import random
import re
from collections import Counter

from pitwall.llm import repetition

WORD = re.compile("[^ \t-\r]+")


def made_up_texts():
    choice = random.Random(13)
    vocabulary = ["a", "b", "é", "漢字", "#tag", "<p>", "x\x85y", "\x1c", "&", "long" * 9]
    gaps = [" ", "  ", "\n", "\t", "\n\n", "\r\n", "\v"]
    texts = ["".join(choice.choice(vocabulary[: choice.randint(2, 10)]) + choice.choice(gaps) for _ in range(choice.randint(0, 90))) for _ in range(300)]
    fresh = [" ".join(f"w{choice.randrange(10**6)}" for _ in range(n)) for n in (49, 50, 400)]
    twice = "\n".join([fresh[2], fresh[2]])
    one_line = "\n".join([*(" ".join(fresh[2].split()[k : k + 10]) for k in range(0, 400, 10)), " ".join(fresh[2].split()[:10])])
    return [None, "", " \n ", "one", "one two three four", *fresh, twice, one_line, "same words here " * 30_000, *texts]


def plain(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_equal_the_plain_version(docs):
    texts = made_up_texts()
    found = {r.doc_id: r for r in repetition.quality_rules(docs(list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        n_words, *rest, repeated = plain(text)
        assert tuple(found[k])[1:6] == (n_words, *rest, repeated)
        assert found[k].base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (found[k].kept and found[k].base_failed)
    # 49 words fail; 50 and 400 pass, and so does one repeated line in forty; a text said twice does not.
    assert [found[k].kept for k in range(5, 10)] == [False, True, True, False, True]


def test_characters_that_have_occurred_before(docs):
    fresh = [f"word{k:03d}" for k in range(100)]
    text = " ".join(fresh + fresh[:25])  # 25 of 125 words of equal length
    row = repetition.quality_rules(docs([(1, text), (None, text), (1, text)])).collect()[1]
    assert (round(row.run_share, 9), row.line_share, row.n_repeat_words) == (0.2, 0, 50)
    assert not row.base_failed and not row.kept


def test_no_documents(docs):
    assert repetition.quality_rules(docs([])).collect() == []
