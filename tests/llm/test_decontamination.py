"""Leaked benchmark items against a search that looks at every window of every document."""

from collections import Counter

import numpy as np

from quarry.llm import decontamination


def shingles(words):
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def leaks(docs, items):
    """(doc, item) pairs where some window as long as the item has 0.8 of the weight of its shingles; no fingerprints."""
    count = Counter(s for words in items.values() for s in shingles(words))
    found = set()
    for doc, text in docs.items():
        for item, words in items.items():
            weight = {s: 1 / count[s] for s in shingles(words)}
            for at in range(max(1, len(text) - len(words) + 1)):
                have = shingles(text[at : at + len(words)])
                if sum(w for s, w in weight.items() if s in have) >= 0.8 * sum(weight.values()) - 1e-9:
                    found.add((doc, item))
                    break
    return found


def test_items_of_all_lengths_with_replaced_runs(spark):
    # Invented words and Chinese characters. Each item stands in a document, whole or with a run or scattered words replaced.
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7))
    signs = [chr(0x4E00 + i) for i in range(3000)]
    items, docs = {}, {}
    for n in range(160):
        length = 1 + n % 100
        items[n] = [rng.choice(signs) if n >= 140 else word() for _ in range(length)]
        copy, gone = list(items[n]), int(length * [0, 0.1, 0.17, 0.19][n % 4])
        places = range(length - gone, length) if n % 3 else rng.choice(length, gone, replace=False)
        for i in places:
            copy[i] = word()
        docs[n] = [word() for _ in range(n % 30)] + copy + [word() for _ in range(n % 17)]
    docs[1000] = [word() for _ in range(300)]
    spell = lambda words: "".join(w if len(w) == 1 and w > "z" else f" {w} " for w in words)
    frame = spark.createDataFrame([(i, spell(w)) for i, w in docs.items()], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, spell(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(frame, benchmark).collect()}
    want = leaks(docs, items)
    assert got <= want and len(got) >= 0.99 * len(want) and len(want) > 80
    assert {(n, n) for n in range(0, 160, 4)} <= got
