"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's lattice holds all ways to cut it into pieces. Each way's log-probability, perturbed by
Gumbel noise, gives a random order whose first k are a sample without replacement. They are found
by a best-first search over sets of ways: the largest perturbed value of a whole set can be drawn
from the set's total probability alone, and a way is only drawn from a set whose turn has come. The
rest of that set is then divided by the first step at which a way leaves the one that was drawn.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from contrail.llm.frames import packed
from contrail.llm.shingles import text_buffer

SPACE = "▁"
SAMPLES = 2
#: A piece of rank r in the vocabulary has a weight of 1 / (r + RANK_SHIFT), as word frequencies do.
RANK_SHIFT = 10.0
#: Texts are sampled together that have at most so many bytes, and whose distinct words have at most so many characters.
TOGETHER, DISTINCT_TOGETHER = 8_000_000, 2_000_000
#: So many words are cut in step with each other.
WAYS_TOGETHER = 1 << 14
#: More than the difference between the largest and the smallest Gumbel noise that a double can give.
NOISE_RANGE = 41.0
#: A segmentation: ids, log-probability, and the chance to be in such a sample.
Sample = tuple[np.ndarray, float, float]
_LOADED: dict[str, Pieces] = {}


class Beginnings:
    """All beginnings of a vocabulary's pieces, numbered from the empty one, 0.

    Beginning b goes on with a character of code c to beginning `longer[base[b] + c]`, but only
    if `owner` has b at that place. So one look into a table takes many places a character on.
    """

    def __init__(self, by_text: dict[str, tuple[int, float]]) -> None:
        number, steps = {"": 0}, defaultdict(list)
        for text in by_text:
            for end in range(1, len(text) + 1):
                if text[:end] not in number:
                    number[text[:end]] = len(number)
                    steps[number[text[: end - 1]]].append((text[end - 1], number[text[:end]]))
        codes = {c: i for i, (c, _) in enumerate(Counter(c for out in steps.values() for c, _ in out).most_common(), 1)}
        self.code = np.zeros(sys.maxunicode + 1, np.int32)
        self.code[[ord(c) for c in codes]] = list(codes.values())
        room = 8 * len(number) + 1
        self.base = np.zeros(len(number), np.int32)
        owner, longer = [-1] * (room + len(codes) + 1), [0] * (room + len(codes) + 1)
        for b, out in sorted(steps.items(), key=lambda item: -len(item[1])):
            at = b * 7919 % room
            while any(owner[at + codes[c]] >= 0 for c, _ in out):
                at = (at + 1) % room
            self.base[b] = at
            for c, to in out:
                owner[at + codes[c]], longer[at + codes[c]] = b, to
        self.owner, self.longer = np.array(owner, np.int32), np.array(longer, np.int32)
        self.piece = np.full(len(number), -1, np.int32)
        self.piece[[number[text] for text in by_text]] = [i for i, _ in by_text.values()]


class Pieces:
    """A vocabulary's pieces with log-probabilities, and its own decoder."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        own = [i for i in range(self.model.get_piece_size()) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        ranked = sorted(own, key=lambda i: (-self.model.get_score(i), i))
        total = math.log(sum(1 / (r + RANK_SHIFT) for r in range(len(ranked))))
        self.by_text = {self.model.id_to_piece(i): (i, -math.log(r + RANK_SHIFT) - total) for r, i in enumerate(ranked)}
        self.weight = np.zeros(self.model.get_piece_size())
        for i, weight in self.by_text.values():
            self.weight[i] = weight
        self.beginnings = Beginnings(self.by_text)
        self.byte = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_weight = -math.log(len(ranked) + RANK_SHIFT) - total
        # Where no piece goes on past the end of a word, a text's lattice is a chain of its words' lattices.
        self.within_words = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.by_text)


def pieces(path: str) -> Pieces:
    """The pieces of a model file, loaded once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def words_of(texts: pa.Array, known: Pieces) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each text's every word, and where each text's words start."""
    spaced = pc.binary_join_element_wise(" ", pc.replace_substring(texts, SPACE, " "), "")
    data, stops = text_buffer(pc.if_else(pc.equal(texts, ""), "", spaced))
    begins = np.zeros(len(data) + 1, bool)
    if known.within_words:
        space = data == ord(" ")
        begins[:-1] = space
        begins[1:-1] &= ~space[:-1]
    begins[stops] = True
    begin = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(begin), pa.py_buffer(data)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(begin, stops)


class Lattices:
    """The lattices of many words, built together.

    Nodes are the places in words, numbered by their distance from the word's end. The arcs of
    node i, the pieces that start there, are those from `first[i]` to `first[i + 1]`. An arc has
    `end`, the node that it leads to (-1: the word's end), `taken`, the log-probability to take it
    at its node, `others`, that to take another, and `sums`, the running sum of the probabilities.
    """

    def __init__(self, words: pa.Array, known: Pieces) -> None:
        self.lengths = lengths = pc.utf8_length(words).to_numpy()
        stops = np.cumsum(lengths)
        chars = np.frombuffer(text_buffer(words)[0].tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        n = len(chars)
        left = (np.repeat(stops, lengths) - np.arange(n)).astype(np.int32)
        order = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        node = np.empty(n + 1, np.int32)
        node[order] = np.arange(n)
        self.start = node[stops - lengths]

        found, count, (at, rank) = self._pieces(chars, left, known)
        self.first = np.concatenate([[0], np.cumsum(count[order])])
        self.end = np.empty(self.first[-1], np.int32)
        self.ids_at = np.empty(len(self.end), np.int32)
        self.n_ids = np.ones(len(self.end), np.int8)
        self.taken = np.empty(len(self.end))
        # A character without a piece of its own is spelled in bytes, whose ids follow those of the pieces in `ids`.
        char, which = np.unique(chars[at], return_inverse=True)
        spelled = [[known.byte[b] for b in chr(c).encode("utf-8")] for c in char.tolist()]
        size = np.array([len(s) for s in spelled], np.int64)
        self.ids = np.concatenate([np.arange(len(known.weight)), *spelled]).astype(np.int32)
        arc = self.first[node[at]] + rank
        self.end[arc] = np.where(left[at] == 1, -1, node[at + 1])
        self.ids_at[arc] = (len(known.weight) + np.cumsum(size) - size)[which]
        self.n_ids[arc], self.taken[arc] = size[which], known.byte_weight * size[which]
        while found:
            at, rank, length, piece = found.pop()
            arc = self.first[node[at]] + rank
            self.end[arc] = np.where(left[at] == length, -1, node[at + length])
            self.ids_at[arc], self.taken[arc] = piece, known.weight[piece]
        self._weigh(np.cumsum(np.bincount(left, minlength=1)))

    def _pieces(self, chars: np.ndarray, left: np.ndarray, known: Pieces) -> tuple[list[tuple], np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The pieces at all places, shortest first, as (places, ranks there, length, pieces); the number of arcs of
        each place; and the places whose character has no piece of its own, with the ranks of its bytes.
        """
        tree, code = known.beginnings, known.beginnings.code[chars]
        at, begun, length = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int32), 0
        count, found = np.zeros(len(chars), np.int16), []
        alone = np.zeros(len(chars), bool)
        while len(at):
            slot = tree.base[begun] + code[at + length]
            goes_on = tree.owner[slot] == begun
            at, begun, length = at[goes_on], tree.longer[slot[goes_on]], length + 1
            piece = tree.piece[begun]
            whole = piece >= 0
            here = at[whole]
            found.append((here, count[here], length, piece[whole]))
            count[here] += 1
            if length == 1:
                alone[here] = True
            inside = left[at] > length
            at, begun = at[inside], begun[inside]
        spelled = np.flatnonzero(~alone)
        rank = count[spelled]
        count[spelled] += 1
        return found, count, (spelled, rank)

    def _weigh(self, levels: np.ndarray) -> None:
        """Turn the arcs' weights into probabilities: each is as likely as all ways on from it together."""
        size = np.diff(self.first)
        rest = np.zeros(len(size) + 1)  # the log-sum over all ways from a node to the end; the last is that of the end
        for a, b in pairwise(levels.tolist()):
            arcs, starts = slice(self.first[a], self.first[b]), self.first[a:b] - self.first[a]
            way = self.taken[arcs] + rest[self.end[arcs]]
            top = np.maximum.reduceat(way, starts)
            rest[a:b] = top + np.log(np.add.reduceat(np.exp(way - np.repeat(top, size[a:b])), starts))
            self.taken[arcs] = way - np.repeat(rest[a:b], size[a:b])
        share = np.exp(self.taken)
        by_rank = [self.first[:-1][size > rank] + rank for rank in range(1, size.max(initial=1))]
        self.sums, others, after = share.copy(), np.zeros(len(share)), np.zeros(len(share))
        for arc in by_rank:
            others[arc] = self.sums[arc - 1]
            self.sums[arc] += others[arc]
        for arc in reversed(by_rank):
            after[arc - 1] = after[arc] + share[arc]
        others += after
        with np.errstate(divide="ignore"):
            self.others = np.log(others)
        # Whatever is drawn, a node's last arc ends the search for it.
        self.sums[self.first[1:] - 1] = np.inf

    def go_on(self, node: np.ndarray, uniform: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From every given node (-1: a word's end) take a way to the end of its word, each with its probability.

        The numbers for a way's steps start at its place `draw` in `uniform`. Returns the arcs of
        all ways, one after another, and how many each has.
        """
        every, sizes = [np.zeros(0, np.int32)], np.zeros(len(node), np.int64)
        for begin in range(0, len(node), WAYS_TOGETHER):
            way = np.flatnonzero(node[begin : begin + WAYS_TOGETHER] >= 0)
            at, number, steps = node.take(begin + way), draw.take(begin + way), []
            size = sizes[begin : begin + WAYS_TOGETHER]
            while len(way):
                arc, drawn = self.first.take(at), uniform.take(number)
                later = np.flatnonzero(self.sums.take(arc) <= drawn)
                while len(later):
                    arc[later] += 1
                    later = later[self.sums.take(arc.take(later)) <= drawn.take(later)]
                steps.append((way, arc))
                size[way] += 1
                at = self.end.take(arc)
                open_ = np.flatnonzero(at >= 0)
                way, at, number = way.take(open_), at.take(open_), number.take(open_) + 1
            place, arcs = np.cumsum(size) - size, np.empty(size.sum(), np.int32)
            for i, (way, arc) in enumerate(steps):
                arcs[place.take(way) + i] = arc
            every.append(arcs)
        return np.concatenate(every), sizes

    def ids_of(self, path: np.ndarray) -> np.ndarray:
        """The vocabulary's ids along a path."""
        at, n = self.ids_at[path], self.n_ids[path].astype(np.int64)
        if n.max(initial=1) > 1:
            at = np.repeat(at - np.cumsum(n) + n, n)
            at += np.arange(len(at))
        return self.ids[at]


class Search:
    """The search for one text's sample: sets of ways that are still to be drawn from, and the ways found."""

    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        # Minus the largest perturbed value in a set, order, a path that all its ways follow up to a step,
        # that step, and the arcs that none of them takes there.
        self.heap: list[tuple[float, int, np.ndarray, int, frozenset[int]]] = [(-self.random.gumbel(), 0, np.zeros(0, np.int32), 0, frozenset())]
        self.found: list[tuple[np.ndarray, float]] = []
        self.count = 0

    def begin(self, known: Lattices) -> tuple[int, int] | None:
        """Take the set whose turn has come, and the first step of its own: in which word, and the node that it leads to.

        None stands for the beginning of the text.
        """
        self.value, _, followed, self.step, self.barred = heapq.heappop(self.heap)
        self.path = followed[: self.step]
        if not self.barred:
            return None
        node = int(np.searchsorted(known.first, followed[self.step], side="right")) - 1
        left = [arc for arc in range(known.first[node], known.first[node + 1]) if arc not in self.barred]
        share = np.exp(known.taken[left]).tolist()
        sums = list(accumulate(share))
        pick = bisect(sums, self.random.random() * sums[-1], 0, len(sums) - 1)
        others = sum(share[:pick]) + sum(share[pick + 1 :])
        self.others_here = math.log(others) if others > 0 else -math.inf
        word = int(np.count_nonzero(known.end[self.path] < 0))
        self.path = np.append(self.path, np.int32(left[pick]))
        return word, int(known.end[left[pick]])

    def finish(self, known: Lattices, more: np.ndarray, k: int) -> None:
        """Keep the way drawn, and divide the rest of its set by the first step at which a way leaves it."""
        path = np.concatenate([self.path, more])
        taken = known.taken.take(path)
        self.found.append((path, float(taken.sum())))
        wanted, end = k + 1 - len(self.found), self.step
        while True:
            # A part's total is at most that of the path before it. Parts too far below the largest can't pass them by noise.
            end = min(len(path), end + max(200, end))
            before = np.cumsum(taken[:end])
            others = known.others.take(path[:end])
            if self.barred:
                others[self.step] = self.others_here
            total = (before - taken[:end] + others)[self.step :]
            if end == len(path) or (len(total) > wanted and before[-1] < np.partition(total, -wanted)[-wanted] - NOISE_RANGE):
                break
        total += self.random.gumbel(size=len(total))
        # The largest value of each part is below that of the set.
        for i in np.argsort(-total, kind="stable")[:wanted].tolist():
            if total[i] > -math.inf:
                self.count += 1
                same = self.barred if i == 0 else frozenset()
                heapq.heappush(self.heap, (float(np.logaddexp(self.value, -total[i])), self.count, path, self.step + i, same | {int(path[self.step + i])}))

    def sample(self, known: Lattices) -> list[Sample]:
        """What was found, with the chance of each way to be in such a sample."""
        limit = -self.heap[0][0] if self.heap else -math.inf
        return [
            (known.ids_of(path), weight, 1.0 if limit == -math.inf else -math.expm1(-math.exp(min(weight - limit, 50.0))))
            for path, weight in self.found
        ]


def samples(texts: pa.Array, seeds: list[int], known: Pieces, k: int) -> Iterator[list[list[Sample]]]:
    """Up to k distinct segmentations of each text, in order, for as many texts at a time as are sampled together."""
    together = len(texts) < 2 or (pc.sum(pc.binary_length(texts)).as_py() or 0) <= TOGETHER
    if together:
        words, numbers, first = words_of(texts, known)
        together = len(texts) < 2 or (pc.sum(pc.utf8_length(words)).as_py() or 0) <= DISTINCT_TOGETHER
    if not together:
        half = len(texts) // 2
        yield from samples(texts[:half], seeds[:half], known, k)
        yield from samples(texts[half:], seeds[half:], known, k)
        return
    lattices = Lattices(words, known)
    starts, lengths = lattices.start[numbers], lattices.lengths[numbers]
    first_char = np.concatenate([[0], np.cumsum(lengths)])
    uniform = np.empty(first_char[-1])
    searches = [Search(seed) for seed in seeds]
    for _ in range(k):
        turn = [i for i, s in enumerate(searches) if s.heap]
        if not turn:
            break
        word, stop, node = first[:-1][turn], first[1:][turn], np.full(len(turn), -2)
        for i, search in enumerate(searches[t] for t in turn):
            if (step := search.begin(lattices)) is not None:
                word[i], node[i] = word[i] + step[0], step[1]
            search.random.random(out=uniform[first_char[word[i]] : first_char[stop[i]]])
        # All words from there on, the first one from the node reached in it.
        n_words = stop - word
        bounds = np.concatenate([[0], np.cumsum(n_words)])
        words_left = np.arange(bounds[-1]) + np.repeat(word - bounds[:-1], n_words)
        nodes = starts[words_left]
        inside = node > -2
        nodes[bounds[:-1][inside]] = node[inside]
        arcs, sizes = lattices.go_on(nodes, uniform, first_char[words_left])
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        for t, (a, b) in zip(turn, pairwise(ends), strict=True):
            searches[t].finish(lattices, arcs[a:b], k)
    yield [s.sample(lattices) for s in searches]


def sampled(text: str, known: Pieces, k: int, seed: int) -> list[tuple[list[int], float, float]]:
    """Up to k distinct segmentations of one text: ids, log-probability, and the chance to be in such a sample."""
    return [(ids.tolist(), weight, chance) for ids, weight, chance in next(samples(pa.array([text]), [seed], known, k))[0]]


def _listed(values: pa.Array, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + sizes), pa.int32()), values)


def _segmented(path: str, k: int):
    """Task code: sample segmentations of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(path)
        for batch in batches:
            at = 0
            seeds = [zlib.crc32(str(key).encode()) for key in batch.column("key").to_pylist()]
            for found in samples(batch.column("text").fill_null(""), seeds, known, k):
                every = [sample for of_text in found for sample in of_text]
                ids = pa.array(np.concatenate([np.zeros(0, np.int32), *(s[0] for s in every)]))
                columns = [_listed(ids, [len(s[0]) for s in every]), *(pa.array([s[i] for s in every], pa.float64()) for i in (1, 2))]
                of_texts = _listed(pa.StructArray.from_arrays(columns, ["ids", "log_probability", "inclusion"]), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, len(found)), of_texts], ["row", "samples"])
                at += len(found)

    return run


def with_segmentations(docs: DataFrame, model: str, key: str = "doc_id", k: int = SAMPLES) -> DataFrame:
    """Every row of `docs` as the struct `row`, with `samples`: up to k distinct segmentations of its text.

    Each has ids, log_probability and inclusion, the chance that a sample of k holds it,
    for weighting. The draw depends only on the column `key`, so a repeated run and rows
    with one key and text agree. Null and empty texts have one segmentation, without ids.
    `model` is the path of a model file that every executor can read.
    """
    # Sampling takes far longer than moving a text, so texts are dealt out evenly first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only the rows are sent; their keys and texts are read from them afterwards.
    own_key, own_text = (F.col(f"row.c{docs.columns.index(name)}") for name in (key, "text"))
    rows = packed(docs).repartition(tasks, F.xxhash64(own_key, own_text)).select("row", own_key.alias("key"), own_text.alias("text"))
    sample = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("log_probability", "double").add("inclusion", "double")
    return rows.mapInArrow(_segmented(model, k), T.StructType([rows.schema["row"]]).add("samples", T.ArrayType(sample)))


def decoded(ids: list[int], model: str) -> str:
    """The text of a segmentation."""
    return pieces(model).model.decode(ids)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: doc_id, samples."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_segmentations(docs, model).select(F.col("row.c0").alias("doc_id"), "samples")
