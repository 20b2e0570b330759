"""What the similarity join compares: only texts that may be alike, however common their phrases are."""

import random

import numpy as np

from campflow.llm import near_duplicates


def test_a_common_passage_gives_no_tokens_and_linked_sets_share_one():
    draw = random.Random(11)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"w{draw.randrange(10**9)}" for _ in range(60)) for _ in range(30)]
    texts += [t + " one more end" for t in texts]
    sets = near_duplicates.shingle_sets(texts, 3)
    found, times = np.unique(np.concatenate(sets), return_counts=True)
    common = found[times > 2], times[times > 2]
    tokens = [set(near_duplicates.rare_tokens(s, common, 80).tolist()) for s in sets]
    for a in range(60):
        for b in range(a):
            assert bool(tokens[a] & tokens[b]) == (a == b + 30)


def test_marks_never_differ_more_than_sets():
    draw = np.random.default_rng(4)
    for kept in (0, 50, 200, 390, 400):
        shingles = draw.integers(0, 1 << 63, 800 - kept, np.uint64)
        a, b = shingles[:400], shingles[400 - kept:]
        for numbers in (8, 32):
            differ = near_duplicates.parity_marks(a, numbers) ^ near_duplicates.parity_marks(b, numbers)
            assert np.bitwise_count(differ.view(np.uint64)).sum() <= len(np.setxor1d(a, b))
