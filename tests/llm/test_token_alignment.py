"""Token alignment against a plain version that compares the byte ranges of all tokens of a text."""

import hashlib
import os
import random
from collections import Counter

import pytest

from campflow.llm import token_alignment


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


@pytest.fixture(scope="module")
def made_up():
    chance = random.Random(4)
    parts = [" ", "  ", "\n", "\n  ", "\r\n", ";\r", "\t ", "é", "naïve", "the", "ing", "Größe", "漢字", "　", "\xa0 ", "🙂", "''s", "123", "<s>", "<|endoftext|>", "<0x41>"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "a", "x ▁y", texts[0], "word " * 30_000, "x" * 5000, "a" + " " * 1_200_000 + "b"]


def ranges(sizes):
    end = 0
    for size in sizes:
        yield end, end + size
        end += size


def plain_alignment(texts, folder):
    """Links, groups and ids of each text, from whole-text encodings by both libraries."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    first.decoder = decoders.ByteLevel()
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in texts:
        whole = f" {text or ''}".encode()
        b = second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != whole:
            yield [], [], [], ""
            continue
        a = first.encode(f" {text}", add_special_tokens=False).ids
        a_ranges, b_ranges = list(ranges(len(first.id_to_token(i)) for i in a)), list(ranges(map(len, pieces)))
        assert a_ranges[-1][1] == len(whole)
        links, at = [], 0
        for i, (start, end) in enumerate(a_ranges):
            while b_ranges[at][1] <= start:
                at += 1
            j = at
            while j < len(b) and b_ranges[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        ends = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
        groups, i, j = [], 0, 0
        for end in ends:
            own, other = [], []
            while i < len(a) and a_ranges[i][1] <= end:
                own.append(str(a[i]))
                i += 1
            while j < len(b) and b_ranges[j][1] <= end:
                other.append(str(b[j]))
                j += 1
            groups.append(f"{','.join(own)}|{','.join(other)}")
        yield a, b, links, ";".join(groups)


def test_equal_to_comparing_all_ranges(spark, folder, made_up):
    plain = list(plain_alignment(made_up, folder))
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(made_up)], "doc_id long, text string, block int").repartition(4)
    found = {r.doc_id: r for r in token_alignment.align_documents(docs, folder).collect()}
    assert len(found) == len(made_up)
    for i, (a, b, links, groups) in enumerate(plain):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), groups.count("|"))
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_repeated_rows_and_rows_without_an_id(spark, folder):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "some words"), ((1 << 60) + 1, "some")], "doc_id long, text string").coalesce(1)
    found = token_alignment.align_documents(docs, folder).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in found) == [(0, 7), (1, 7), (1, 7), ((1 << 60) + 1, 4)]
    assert token_alignment.align_documents(docs.where("doc_id = 7"), folder).count() == 0
