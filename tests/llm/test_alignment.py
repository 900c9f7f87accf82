"""Tokens of two vocabularies over the same bytes, against a plain version."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import token_alignment

# Made-up pieces of text: runs of white space, special strings, characters that are several tokens, and one that the
# second vocabulary cannot give back.
PARTS = [" ", "  ", "\n", "\t", "\x85", "\x1c", "　", "a", "The", "ing", "é", "漢", "😀", "'s", ".", "%%", "12", "<s>", "</s>",
         "<|endoftext|>", "internationally", " rare▁mark "]
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts(n=400):
    choice = random.Random(11)
    texts = ["".join(choice.choice(PARTS) for _ in range(choice.randint(0, 14))) for _ in range(n)]
    return [None, "", " ", "a ", " a", "word " * 1_000, *texts]


def plain(texts):
    """Tokens of whole texts, compared pair by pair."""
    aligner = token_alignment.Aligner(*FILES)

    def spans(ids, table):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        return list(zip(ids, [0, *ends], ends, strict=False))

    rows, links = {}, {}
    for k, text in enumerate(texts):
        said = b" " + (text or "").encode()
        a = aligner.a.encode(said.decode(), add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        whole = text and all(b"".join(t[i] for i in ids) == said for ids, t in ((a, aligner.a_bytes), (b, aligner.b_bytes)))
        a, b = (spans(a, aligner.a_bytes), spans(b, aligner.b_bytes)) if whole else ([], [])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        sides = [[",".join(str(i) for i, s, e in side if low <= s < high) for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        # Both sequences are in order, so a link's second token lies near its first.
        links[k], low = [], 0
        for i, s, e in a:
            while low < len(b) and b[low][2] <= s:
                low += 1
            at = low
            while at < len(b) and b[at][1] < e:
                links[k].append((i, b[at][0]))
                at += 1
        rows[k] = [len(a), len(b), len(cuts), len(links[k]), ";".join("|".join(s) for s in sides)]
    counts = Counter(p for found in links.values() for p in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for k, found in links.items():
        rows[k] += [sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)]
    return rows


@pytest.mark.parametrize("block_bytes", [300, 2 << 20])
def test_alignment_equals_the_plain_version(docs, block_bytes):
    texts = made_up_texts()
    blocks = token_alignment.align(docs(list(enumerate(texts))).repartition(3), *FILES, block_bytes)
    found = token_alignment.document_links(blocks, token_alignment.pair_counts(blocks)).collect()
    assert {r.doc_id: list(r[1:]) for r in found} == plain(texts)


def test_repeated_rows_null_ids_and_no_rows(docs):
    def run(rows):
        blocks = token_alignment.align(docs(rows), *FILES)
        return token_alignment.document_links(blocks, token_alignment.pair_counts(blocks)).collect()

    found = run([(1, "one two"), (1, "one two"), (None, "one two"), (2, None)])
    assert len({tuple(r)[1:] for r in found if r.doc_id != 2}) == 1 and len(found) == 4
    assert [tuple(r)[1:] for r in found if r.doc_id == 2] == [(0, 0, 0, 0, "", 0, 0)]
    assert run([]) == []


def test_intervals_that_touch_stay_apart():
    starts, ends = np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 9, 2, 5, 9])
    assert token_alignment.coalesce(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]
    assert [v.tolist() for v in token_alignment.overlaps(starts[:3], ends[:3], starts[3:], ends[3:])] == [[0, 0, 1, 2], [0, 1, 1, 2]]
