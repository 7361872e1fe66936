"""Which tokens of one vocabulary stand where those of another do.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, the two are
linked, and the text falls into groups of tokens that cover the same bytes. Of two linked tokens
the shorter one's bytes end the longer one's, so the pairs that can ever occur follow from the
vocabularies alone, however large the corpus is. A minimal perfect hash numbers these pairs. Tasks
count them in plain vectors, which are added up in steps, and a second pass looks the sums up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.frames import packed, stored
from contrail.llm.packing import SPLIT, has_long_gap, slow_encoder
from contrail.llm.shingles import mixed

#: Count vectors are added up in slices of so many counts, first within so many teams of tasks.
SLICE, TEAMS = 1 << 14, 32
#: Free places for each key that a level of the perfect hash still has to place.
SPARE = 2
#: Texts that are encoded together.
TEXTS = 64


@dataclass
class PairHash:
    """A minimal perfect hash: every one of n keys has its own number below n.

    Each level gives a place to the keys that meet no other there and leaves the rest to the next.
    """

    keys: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mixed(keys + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PairHash:
        """The hash of distinct unsigned 64-bit keys."""
        ordered, levels, n = [keys[:0]], [], 0
        while len(keys):
            size = SPARE * len(keys)
            place = cls.places(keys, len(levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            numbers = np.full(size, -1, np.int32)
            numbers[place[alone]] = n + np.arange(alone.sum())
            levels.append(numbers)
            ordered.append(keys[alone])
            n += int(alone.sum())
            keys = keys[~alone]
        return cls(np.concatenate(ordered), levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 if it isn't one of those that the hash was made of."""
        out = np.full(len(keys), -1, np.int64)
        for level, numbers in enumerate(self.levels):
            left = np.flatnonzero(out < 0)
            out[left] = numbers[self.places(keys[left], level, len(numbers))]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, -1)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Keys of all pairs of tokens that can end together: one's bytes end with the other's."""
    found: set[tuple[int, int]] = set()
    for longer, shorter, swap in ((a, b, False), (b, a, True)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            if token:
                ids.setdefault(token, []).append(i)
        for i, token in enumerate(longer):
            for start in range(len(token)):
                found.update((j, i) if swap else (i, j) for j in ids.get(token[start:], ()))
    pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
    return pair_keys(pairs[:, 0], pairs[:, 1])


@dataclass
class Vocabularies:
    """A byte-level BPE (`ranks`, with the JSON file of the same name beside it) and a SentencePiece model, by path.

    Both are loaded once in each Python process.
    """

    ranks: str
    pieces: str

    def __getstate__(self) -> dict[str, str]:
        return {"ranks": self.ranks, "pieces": self.pieces}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        with open(self.ranks, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    @cached_property
    def _bpe(self):
        import tiktoken

        return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _sentencepiece(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.pieces)

    @cached_property
    def tokens_a(self) -> list[bytes]:
        out = [b""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            out[rank] = token
        return out

    @cached_property
    def tokens_b(self) -> list[bytes]:
        model = self._sentencepiece
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text in both vocabularies; marks such as `<|endoftext|>` are plain text."""
        return [self._encoded_a(f" {text}") for text in texts], self._sentencepiece.encode(texts, num_threads=1)

    def _encoded_a(self, text: str) -> list[int]:
        if has_long_gap(text):
            return slow_encoder(self.ranks, plain_marks=True).encode(text, add_special_tokens=False).ids
        return self._bpe.encode_ordinary(text)


@dataclass
class Lengths:
    """Token bytes of one vocabulary: all joined, where each starts, and how long it is."""

    joined: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Lengths:
        length = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each id's end."""
        length = self.length[ids]
        ends = np.cumsum(length)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length - self.start[ids], length)
        return self.joined[place], ends


def _encoded(vocabularies: Vocabularies):
    """Task code: the ids of every text in both vocabularies, none if they don't spell the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Lengths.of(vocabularies.tokens_a), Lengths.of(vocabularies.tokens_b)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = []
                for text, *ids in zip(texts, *vocabularies.encoded(texts), strict=True):
                    ids = [np.array(own, np.int64) for own in ids]
                    want = np.frombuffer(f" {text}".encode(), np.uint8)
                    same = text and all(np.array_equal(side.spell(own)[0], want) for side, own in zip((a, b), ids, strict=True))
                    rows.append([own.astype("<u4").tobytes() if same else b"" for own in ids])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(column, pa.binary()) for column in zip(*rows, strict=True))], ["doc_id", "a", "b"])

    return run


def aligned(a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and `b` of the tokens that end together, given the length of each vocabulary's tokens."""
    ends_a, ends_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
    _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    return last_a, last_b


def _alignments(batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, *ids in zip(*(batch.column(c) for c in ("doc_id", "a", "b")), strict=True):
            a, b = (np.frombuffer(own.as_buffer(), "<u4").astype(np.int64) for own in ids)
            yield doc_id.as_py(), a, b, *aligned(a, b, *lengths)


def _counted(pairs: PairHash, lengths: tuple[np.ndarray, np.ndarray]):
    """Task code: how often each pair is linked, as slices of one vector for the whole task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(pairs.keys) // SLICE) * SLICE, np.int64)
        held: list[np.ndarray] = []
        team = 0

        def count() -> None:
            numbers = pairs.numbers(np.concatenate(held))
            if (numbers < 0).any():
                raise ValueError("two tokens end together although neither's bytes end the other's")
            np.add.at(counts, numbers, 1)
            held.clear()

        for doc_id, a, b, last_a, last_b in _alignments(batches, lengths):
            held.append(pair_keys(a[last_a], b[last_b]))
            team = (doc_id or 0) % TEAMS
            if sum(map(len, held)) > 1_000_000:
                count()
        if held:
            count()
        for part, own in enumerate(counts.reshape(-1, SLICE)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([team], pa.int32()), pa.array([own], pa.list_(pa.int64()))], ["part", "team", "n"])

    return run


def _added(rows: pa.Table) -> pa.Table:
    """Task code: the sum of the vectors of one group."""
    total = np.zeros(SLICE, np.int64)
    for chunk in rows["n"].chunks:
        total += chunk.flatten().to_numpy().reshape(-1, SLICE).sum(axis=0)
    return pa.table({"part": rows["part"][:1], "team": rows["team"][:1], "n": pa.array([total], pa.list_(pa.int64()))})


def group_texts(n: int) -> np.ndarray:
    """The ids below n as text, followed by each of the marks that can come after them."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], object)


def groups_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, texts: np.ndarray) -> str:
    """All groups as `a1,a2|b1;a3|b2,b3`."""
    n = len(texts) // 3
    a, b = a.copy(), b.copy()
    a[last_a] += n
    b[last_b] += 2 * n
    # Group by group, first the tokens of a, then those of b.
    group = np.concatenate([np.searchsorted(last_a, np.arange(len(a))) * 2, np.searchsorted(last_b, np.arange(len(b))) * 2 + 1])
    return "".join(texts[np.concatenate([a, b])[np.argsort(group, kind="stable")]])[:-1]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _looked_up(pairs: PairHash, counts: np.ndarray, lengths: tuple[np.ndarray, np.ndarray], with_groups: bool):
    """Task code: align each text again and look up how frequent its links are in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_b = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        top = np.zeros(len(lengths[1]), np.int64)
        np.maximum.at(top, own_b, counts)
        texts = group_texts(max(map(len, lengths)))
        names = [field.split()[0] for field in ALIGNED.split(", ")] + ["groups"] * with_groups
        kinds = [*[pa.int64()] * 7, *[pa.string()] * 2]
        for batch in batches:
            rows = []
            for doc_id, a, b, last_a, last_b in _alignments([batch], lengths):
                links = counts[pairs.numbers(pair_keys(a[last_a], b[last_b]))]
                text = groups_text(a, b, last_a, last_b, texts)
                best = int((links == top[b[last_b]]).sum())
                digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
                rows.append((doc_id, len(a), len(b), len(last_a), len(last_a), best, int(links.sum()), digest, text)[: len(names)])
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True) if rows else [[]] * len(names), kinds, strict=False)], names)

    return run


def aligned_tokens(docs: DataFrame, vocabularies: Vocabularies, with_groups: bool = False) -> DataFrame:
    """How the tokens of two vocabularies line up in every text, and how usual that is in all texts.

    One row for each row of `docs`: doc_id, the number of tokens in each vocabulary (n_a, n_b), of
    groups that cover the same bytes and of links between tokens that end together; n_best counts
    the links to a token of `b` that no token of `a` is linked with more often anywhere, count_sum
    adds up how often each link's pair occurs in all texts, and groups_sha256 is a digest of the
    groups, which `with_groups` adds as text (`a1,a2|b1;a3|b2,b3`).

    Null and empty texts, and those that a vocabulary can't spell exactly, have no tokens. Texts of
    any length are taken whole. Rows with a null or repeated doc_id count like any other; an empty
    table gives no rows.
    """
    texts = packed(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = stored(texts.mapInArrow(_encoded(vocabularies), "doc_id long, a binary, b binary"), "tokens")
    lengths = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in (vocabularies.tokens_a, vocabularies.tokens_b))
    pairs = PairHash.of(possible_pairs(vocabularies.tokens_a, vocabularies.tokens_b))
    kind = "part int, team int, n array<long>"
    sums = encoded.mapInArrow(_counted(pairs, lengths), kind).groupBy("part", "team").applyInArrow(_added, kind).groupBy("part").applyInArrow(_added, kind)
    counts = np.zeros((-(-len(pairs.keys) // SLICE), SLICE), np.int64)
    for part, n in sums.select("part", "n").collect():
        counts[part] = n
    return encoded.mapInArrow(_looked_up(pairs, counts.ravel()[: len(pairs.keys)], lengths, with_groups), ALIGNED + ", groups string" * with_groups)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the byte-level and the SentencePiece vocabulary of TOKENIZER_DIR, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = Vocabularies(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabularies)
