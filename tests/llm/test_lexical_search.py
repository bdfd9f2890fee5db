"""Ranked search against scores of all documents. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from rosterflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id BIGINT, text STRING, score STRING, terms INT", "item_id INT, text STRING, rank INT"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, size):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scored.append((-score, i is not None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:size], 1):
            yield item, rank, i, -score


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "The", "the", "x_y", "中文"]
    prose = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] + rng.choice(["", ".", "\n", "'s"]) for _ in range(n))
    docs = [(i, prose(rng.randint(1, 60))) for i in range(700)]
    docs += [(700 + i, docs[i % 5][1]) for i in range(60)] + [(800, None), (801, ""), (802, "..."), (803, prose(20000)), (None, docs[0][1]), (3, docs[3][1])]
    items = [(i, prose(rng.randint(1, 40))) for i in range(30)] + [(30, docs[0][1]), (31, None), (32, "unheard"), (33, "the the the The"), (34, prose(900))]
    frames = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    want = sorted(brute_force(docs, items, 10))
    assert sorted(tuple(r) for r in lexical_search.rank_documents(*frames).collect()) == want
    for name, value in (("ITEMS_CHARS", 4000), ("GROUP_TERMS", 40), ("BLOCK_DOCUMENTS", 3), ("SHARD_DOCUMENTS", 100)):
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(tuple(r) for r in lexical_search.rank_documents(*frames).collect()) == want
    assert lexical_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_blocks_below_the_ranking_are_skipped(monkeypatch):
    import numpy as np

    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 4)
    impacts = np.zeros((40, 3), np.int32)
    impacts[:20, 0], impacts[20:, 1], impacts[7, 2] = 10, 20, 30
    postings = lexical_search.BlockedPostings(impacts, np.arange(40))
    ranking, read = lexical_search.Ranking(2), []
    monkeypatch.setattr(postings, "block", lambda n, block=postings.block: read.append(n) or block(n))
    postings.search(np.arange(3), np.array([1, 5, 1]), ranking)
    assert (ranking.scores.tolist(), ranking.ids.tolist()) == ([100, 100], [20, 21])
    assert len(read) == 5 < len(postings.summaries)
