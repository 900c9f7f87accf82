"""Duplicate and benchmark operators on small made-up documents."""

import random
import re

from pitwall.llm import components, decontamination, exact_dedup, simhash_dedup
from pitwall.llm.storage import stored


def words(n, seed):
    choice = random.Random(seed)
    return " ".join("".join(choice.choices("abcdefgh", k=6)) for _ in range(n))


def test_longest_then_smallest_id_stays(docs):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab\n\n"), (4, "c"), (5, None), (6, " "), (7, "a b"), (None, "c"), (None, "d")]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs(rows)).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (7, 2, 4, False), (4, 4, 2, True), (None, 4, 2, False),
         (5, 6, 2, False), (6, 6, 2, True), (None, None, 1, True)], key=str)


def test_exact_duplicates_over_many_partitions(docs):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(600)]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs(rows).repartition(20), salts=4).collect()}
    assert all(found[i].keep_id == (1 if i % 3 else i) for i in range(600))
    assert found[1].group_size == 400


def test_close_pairs_are_all_pairs_within_the_distance(spark):
    choice = random.Random(3)
    prints = {choice.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:60]:
        for bits in range(1, 7):
            prints.add(p ^ sum(1 << b for b in choice.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for most in (3, 4, 5):
        found = {(r.a, r.b) for r in simhash_dedup.close_pairs(df, most).collect()}
        assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= most}


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    prints = stored(spark.range(1000).selectExpr("xxhash64(id) fingerprint"), "prints")
    simhash_dedup.close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 131), 100)}


def test_near_duplicates_share_the_smallest_id(docs):
    text = words(400, 1)
    rows = [(9, text), (4, text.upper()), (7, text + " end"), (3, words(400, 2)), (8, None), (5, ""), (6, "one two")]
    found = {r.doc_id: (r.component_id, r.fingerprint) for r in simhash_dedup.near_duplicates(docs(rows)).collect()}
    assert {i: c for i, (c, _) in found.items()} == {9: 4, 4: 4, 7: 4, 3: 3, 8: 5, 5: 5, 6: 6}
    assert found[5][1] == "0" * 16


def test_near_duplicates_do_not_broadcast_the_documents(docs, capsys):
    simhash_dedup.near_duplicates(docs([(i, words(9, i)) for i in range(20)])).explain()
    joins = re.findall(r"\w+Join\b", capsys.readouterr().out)
    assert joins[0] == "SortMergeJoin"  # the outermost one


def test_empty_tables(spark, docs):
    assert exact_dedup.exact_duplicates(docs([])).count() == 0
    assert simhash_dedup.near_duplicates(docs([])).count() == 0
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contaminated_passages(docs([(1, words(50, 1))]), benchmark).count() == 0


def brute_force(docs, items):
    """Documents with an item-sized window whose weighted shingle similarity is high enough."""
    from collections import Counter

    found = set()
    for d, text in docs:
        for i, item in items:
            a, w = (text or "").lower().split(), item.lower().split()
            mine = Counter(zip(*(w[k:] for k in range(5)), strict=False))
            for s in range(max(1, len(a) - len(w) + 1)):
                part = a[s : s + len(w)]
                other = Counter(zip(*(part[k:] for k in range(5)), strict=False))
                if sum((mine & other).values()) >= 0.8 * sum((mine | other).values()) > 0:
                    found.add((d, i))
    return found


def test_benchmark_items_and_near_copies_are_found(spark, docs):
    items = [(i, words(20 + 5 * i, 50 + i)) for i in range(12)]
    rows = [(100, None), (101, ""), (102, words(300, 7))]
    for i, item in items:
        w = item.split()
        rows.append((i, f"{words(30, i)} {item.upper()} {words(9, 200 + i)}"))  # whole
        rows.append((20 + i, f"{words(13, i)} {' '.join(w[1:])} {words(9, 300 + i)}"))  # without its first word
        rows.append((40 + i, f"{words(13, i)} {' '.join(w[: len(w) // 2])} {words(30, 400 + i)}"))  # half: no leak
        w[len(w) // 2] = "changed"
        rows.append((60 + i, f"{words(8, i)} {' '.join(w)}"))
    benchmark = spark.createDataFrame([*items, (99, "too short"), (98, None)], "item_id bigint, text string")
    found = decontamination.contaminated_passages(docs(rows + rows[:5]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == brute_force(rows, items)
    assert len(found) >= 24 and all(r.similarity >= 0.8 for r in found)


def test_a_document_shorter_than_the_item_is_found(spark, docs):
    item = words(50, 72)
    start = " ".join(item.split()[:45])
    found = decontamination.contaminated_passages(
        docs([(1, start), (2, f'"{start}."'), (3, " ".join(item.split()[:30]))]), spark.createDataFrame([(7, item)], "item_id bigint, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, round(r.similarity, 2)) for r in found) == [(1, 7, 0, 0.89), (2, 7, 0, 0.89)]


def test_every_window_that_is_similar_enough_is_found(spark, docs):
    items = [(i, words(n, 70 + i)) for i, n in enumerate((5, 12, 30, 49, 49, 49, 49))]
    items.append((7, " ".join(["again and again we say"] * 6 + [words(20, 90)])))
    rows = []
    for i, item in items:
        w = item.split()
        rows += [" ".join(w[:n]) for n in range(4, len(w))]  # shorter than the item
        rows += [f"{words(7, i)} {' '.join([*w[:k], f'changed{k}', *w[k + 1 :]])} {words(70, k)}" for k in range(len(w))]
        rows += [f"{words(60, i)} {' '.join(w[k:] + w[:k])} {words(3, k)}" for k in range(0, len(w), 5)]  # parts swapped
    rows = list(enumerate(rows))
    found = decontamination.contaminated_passages(docs(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == brute_force(rows, items)
    assert max(r.differing_bits for r in found) > 15
