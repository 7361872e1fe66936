"""Aligned tokens, against comparing the byte ranges of all tokens one by one."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from contrail.llm import token_alignment as A


def byte_of(char: str) -> int:
    """The byte that a letter of the byte-level vocabulary stands for: itself if printable, else the next letter from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return ord(char) if ord(char) in shown else [b for b in range(256) if b not in shown][ord(char) - 256]


@pytest.fixture(scope="module")
def plain(tokenizers):
    """(a ids, b ids, a ends, b ends) of one text, from the tokenizers themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")

    def of(text: str | None):
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(map(byte_of, first.id_to_token(i))) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            return [], [], [], []
        return a, b, [len(b"".join(spelled_a[: i + 1])) for i in range(len(a))], [len(b"".join(spelled_b[: i + 1])) for i in range(len(b))]

    return of


def groups(a, b, ends_a, ends_b) -> str:
    out, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own = [[], []]
        while i < len(a) and ends_a[i] <= end:
            own[0].append(str(a[i]))
            i += 1
        while j < len(b) and ends_b[j] <= end:
            own[1].append(str(b[j]))
            j += 1
        out.append(",".join(own[0]) + "|" + ",".join(own[1]))
    return ";".join(out)


def test_alignment_of_whole_texts(spark, odd_rows, odd, plain, tokenizers):
    long = {i for i, text, _ in odd_rows if len(text or "") > 5_000}
    strange = ["<|endoftext|> and </s><s> <0x41>", " starts with a space", "two  spaces\n\nand\tlines ", "a▁b", "日本語 \U0001f600‍", "don't we'll", " ", "\x00\x7f"]
    texts = {i: text for i, text, _ in odd_rows if i not in long} | {1000 + i: text for i, text in enumerate(strange)}
    table = spark.createDataFrame([(i, text, "n") for i, text in texts.items()], "doc_id long, text string, n_a string").repartition(3)
    found = {i: plain(text) for i, text in texts.items()}
    links = {i: [(x, y) for x, end in zip(a, ends_a, strict=True) for y, other in zip(b, ends_b, strict=True) if end == other] for i, (a, b, ends_a, ends_b) in found.items()}
    count = Counter(pair for own in links.values() for pair in own)
    top = Counter()
    for (_, y), n in count.items():
        top[y] = max(top[y], n)
    want = {}
    for i, (a, b, ends_a, ends_b) in found.items():
        text = groups(a, b, ends_a, ends_b)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        want[i] = (len(a), len(b), len(set(ends_a) & set(ends_b)), len(links[i]), sum(count[p] == top[p[1]] for p in links[i]), sum(count[p] for p in links[i]), digest, text)
    vocabularies = A.Vocabularies(f"{tokenizers}/byte_bpe_50k.tiktoken", f"{tokenizers}/piece_bpe_32k.model")
    assert {r[0]: tuple(r)[1:] for r in A.aligned_tokens(table, vocabularies, with_groups=True).collect()} == want
    assert sum(not row[0] for row in want.values()) == 3  # null, empty, and the text with the mark that stands for a space
    assert A.aligned_tokens(odd.limit(0), vocabularies).count() == 0


def test_long_runs_and_long_texts(spark, odd_rows, tokenizers):
    """White space beyond what the fast encoder takes, and texts of hundreds of kilobytes, repeated and without an id."""
    vocabularies = A.Vocabularies(f"{tokenizers}/byte_bpe_50k.tiktoken", f"{tokenizers}/piece_bpe_32k.model")
    texts = ["a" + " " * 1_000_000 + "b", max((text or "" for _, text, _ in odd_rows), key=len)]
    rows = A.aligned_tokens(spark.createDataFrame([(None, text) for text in texts * 2], "doc_id long, text string"), vocabularies).collect()
    assert len(rows) == 4 and len(set(rows)) == 2 and all(r["n_links"] > 1_000 for r in rows)


def test_every_key_has_its_own_number():
    for n in (0, 1, 2, 50_000):
        keys = np.random.default_rng(n).permutation(np.arange(3 * n, dtype=np.uint64))
        pairs = A.PairHash.of(keys[:n])
        assert sorted(pairs.numbers(keys[:n])) == list(range(n))
        assert (pairs.numbers(keys[n:]) == -1).all()
