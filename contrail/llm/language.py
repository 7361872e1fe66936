"""Language identification with spans for mixed-language text.

Every word is scored for each language by its byte trigrams. The word's script first narrows
the languages: only those that were seen with it compete. A Viterbi path over the words, with a
penalty for every switch, then labels whole passages instead of single words. Passages in a
script that no language was seen with, or that fit worse than labelled texts do, are undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from contrail.llm.frames import in_slices, packed, small_batches, stored, unpacked
from contrail.llm.shingles import text_buffer

#: Trigrams are hashed into so many counters, which are summed in chunks.
COUNTERS, CHUNK = 1 << 16, 1 << 10
CHUNK_BYTES = 1_000_000
SWITCH_PENALTY = 12.0
#: A language competes for a script if at least this share of its words uses it.
SCRIPT_SHARE = 0.001
UNDETERMINED = "und"
#: What each byte of a word in an unknown script counts against all languages.
FOREIGN = 1.0
#: Documents with less of their text in one language than this have no main language.
LEAST_SCORE = 0.3

#: First UTF-8 bytes of the letters of each script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic, Indic and
#: South-East Asian, Georgian and others, Japanese kana and CJK, Hangul, the rest.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xEA, 0xEE)

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLDED = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLDED[65:91] += 32


@dataclass
class Model:
    """Log-probabilities of trigram counters by language, which languages each script allows, and the least fit."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray
    least: float = -np.inf


@dataclass
class Words:
    """All words of some joined texts: where they begin and end, their script, and each text's first word."""

    begin: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray
    counter: np.ndarray


def words_of(data: np.ndarray, starts: np.ndarray) -> Words:
    """Find the words, runs of letters, of joined texts, and the trigram counter that starts at each byte."""
    letter = _LETTER[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[starts] = True
    before = np.concatenate([[False], letter[:-1]])[: len(data)] & ~fresh[:-1]
    after = np.concatenate([letter[1:], [False]])[: len(data)] & ~fresh[1:]
    begin, end = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    folded = _FOLDED[data]
    ring = np.concatenate([[np.uint32(32)], folded, [np.uint32(32)]]).astype(np.uint32)
    gram = ring[:-2] << np.uint32(16) | ring[1:-1] << np.uint32(8) | ring[2:]
    counter = (gram * np.uint32(2654435761)) >> np.uint32(16)
    # The script shows in the highest byte: accents and other signs don't outrank a script's own letters.
    lead = np.where(data >= 0xC0, data, 0)
    script = np.searchsorted(SCRIPT_STARTS, np.maximum.reduceat(lead, begin), side="right") - 1 if len(begin) else begin
    return Words(begin, end, script, np.searchsorted(begin, starts), counter)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Joined texts in groups of bounded size: first and last row, bytes, and starts."""
    data, starts = text_buffer(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, to, data[starts[at] : starts[to]], starts[at : to + 1] - starts[at]
        at = to


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: trigram and script counts of each language."""
    total: dict[str, np.ndarray] = {}
    for batch in in_slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for at, to, data, starts in chunks(batch.column("text")):
            words = words_of(data, starts)
            text_of = np.repeat(np.arange(to - at), np.diff(starts))
            word_text = np.repeat(np.arange(to - at), np.diff(words.first))
            for lang in set(langs[at:to]):
                own = langs[at:to] == lang
                n = total.setdefault(lang, np.zeros(COUNTERS + CHUNK, np.int64))
                n[:COUNTERS] += np.bincount(words.counter[own[text_of] & _LETTER[data]], minlength=COUNTERS)
                n[COUNTERS:] += np.bincount(words.script[own[word_text]], minlength=CHUNK)
    for lang, n in total.items():
        parts = n.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))], ["lang", "part", "n"])


def _summed(rows: pa.Table) -> pa.Table:
    """Task code: the sum of one part's counts over all tasks."""
    n = rows["n"].combine_chunks().flatten().to_numpy().reshape(-1, CHUNK).sum(axis=0)
    return pa.table({"lang": rows["lang"][:1], "part": rows["part"][:1], "n": pa.array([n], pa.list_(pa.int64()))})


def learned(labelled: DataFrame) -> Model:
    """A model from all rows of `text` and `lang`; rows without either are ignored.

    The labelled text that fits worst sets what is asked of others, so that all labelled texts pass.
    """
    rows = packed(labelled, text="text", lang="lang").select("text", "lang").where("text is not null and lang is not null")
    kind = "lang string, part int, n array<long>"
    with small_batches(labelled.sparkSession):
        sums = rows.mapInArrow(_counted, kind).groupBy("lang", "part").applyInArrow(_summed, kind).toArrow()
    sums = sums.sort_by([("lang", "ascending"), ("part", "ascending")])
    languages = sorted(set(sums["lang"].to_pylist()))
    n = np.array(sums["n"].to_pylist(), float).reshape(len(languages), COUNTERS + CHUNK)
    grams, scripts = n[:, :COUNTERS] + 0.5, n[:, COUNTERS : COUNTERS + len(SCRIPT_STARTS)]
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    model = Model(languages, weights, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))
    with small_batches(labelled.sparkSession):
        least = rows.select("text").mapInArrow(_fits(model), "fit double").agg(F.min("fit")).first()[0]
    return model if least is None else replace(model, least=least)


def word_scores(model: Model, data: np.ndarray, words: Words) -> np.ndarray:
    """For every word and language the log-probability of its trigrams; languages that its script rules out score lowest.

    The last column is for undetermined text. It is best where the script rules out all languages.
    """
    scores = np.full((len(words.begin), len(model.languages) + 1), -1e4, np.float32)
    letter = _LETTER[data]
    for i, weights in enumerate(model.weights):
        scores[:, i] = np.add.reduceat(np.where(letter, weights[words.counter], np.float32(0)), words.begin)
    allowed = model.allowed[:, words.script].T
    some = allowed.any(axis=1)
    scores[:, :-1][some[:, None] & ~allowed] = -1e4
    scores[~some] = -FOREIGN * (words.end - words.begin)[~some, None]
    scores[~some, -1] = 0
    return scores


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on each text's best path, for all texts side by side."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(int(lengths.max(initial=0)))]
    for t, n in enumerate(active):
        now, word = value[:n], start[:n] + t
        top = now.argmax(axis=1)
        switched = (now[np.arange(n), top] - penalty)[:, None]
        switch = now < switched
        came[word] = np.where(switch, top[:, None], same)
        value[:n] = np.where(switch, switched, now) + scores[word]
    state, path = value.argmax(axis=1), np.empty(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        word = start[:n] + t
        path[word] = state[:n]
        state[:n] = came[word, state[:n]]
    return path


def fit(scores: np.ndarray, path: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of one text the letters in each language, and their mean log-probability; a switch's penalty is granted to short passages."""
    letters = np.bincount(path, weights=size, minlength=scores.shape[1])
    total = np.bincount(path, weights=scores[np.arange(len(path)), path], minlength=scores.shape[1])
    return letters, (total + SWITCH_PENALTY) / np.maximum(letters, 1)


def _fits(model: Model):
    """Task code: how well each text fits its main language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            for _, _, data, starts in chunks(batch.column("text")):
                words = words_of(data, starts)
                if not len(words.begin):
                    continue
                scores = word_scores(model, data, words)
                path, size = best_path(scores, words.first), words.end - words.begin
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    if a < b:
                        letters, mean = fit(scores[a:b], path[a:b], size[a:b])
                        found.append(mean[letters.argmax()])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], ["fit"])

    return run


def _judged(model: Model, text_field: int):
    """Task code: main language, its share of the letters, and spans, beside all that came in. The text is a field of `row`, so it comes in once."""
    names = np.array([*model.languages, UNDETERMINED], object)

    def of_text(text: str | None, scores: np.ndarray, path: np.ndarray, begin: np.ndarray, end: np.ndarray, char: np.ndarray) -> tuple[str, float, bool, list[dict]]:
        if not len(path) or not (text or "").isascii() and not any(c.isalpha() for c in text or ""):
            return UNDETERMINED, 0.0, False, []
        _, mean = fit(scores, path, end - begin)
        path = np.where(mean[path] < model.least, len(model.languages), path)
        size = np.bincount(path, weights=end - begin, minlength=len(names))
        known = size[:-1]
        main = known.argmax() if known.any() else scores[:, :-1].sum(axis=0).argmax()
        turn = np.flatnonzero(np.diff(path)) + 1
        spans = [
            {"start": int(char[begin[a]]), "end": int(char[end[b - 1]]), "lang": names[path[a]]}
            for a, b in zip([0, *turn.tolist()], [*turn.tolist(), len(path)], strict=True)
        ]
        return names[main], float(size[main] / size.sum()), bool(size[main] >= size[-1]), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            texts = batch.column("row").field(text_field)
            for at, to, data, starts in chunks(texts):
                words = words_of(data, starts)
                scores, path = np.zeros((0, 1), np.float32), np.zeros(0, np.int16)
                if model.languages and len(words.begin):
                    scores = word_scores(model, data, words)
                    path = best_path(scores, words.first)
                char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i in range(to - at):
                    own = slice(words.first[i], words.first[i + 1])
                    here = char[starts[i] : starts[i + 1] + 1] - char[starts[i]]
                    found.append(of_text(texts[at + i].as_py(), scores[own], path[own], words.begin[own] - starts[i], words.end[own] - starts[i], here))
            lang, score, known, spans = zip(*found, strict=True) if found else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(known, pa.bool_()), pa.array(spans, span)], ["row", "lang_pred", "score", "known", "spans"])

    return run


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of `docs` as the struct `row`, with lang_pred, score and spans.

    lang_pred is the language of most of the text, score its share from 0 to 1, and spans
    lists start, end (in characters) and language of each passage. Passages in no known
language are `und`, and so is a text that mostly consists of them. A text that is null,
    empty or without letters is `und` with score 0 and no spans, as is every text if the
    model knows no language. Only `text` is looked at.
    """
    rows = packed(docs)
    span = T.StructType().add("start", "integer").add("end", "integer").add("lang", "string")
    kind = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("known", "boolean").add("spans", T.ArrayType(span))
    return rows.mapInArrow(_judged(model, docs.columns.index("text")), kind)


def in_known_language(docs: DataFrame) -> DataFrame:
    """Rows of `docs` that are mainly in one of the languages that its labels (`lang`) name; all columns kept.

    They are written once, so that whole rows go through Python in small batches whatever is done with the result.
    """
    judged = with_language(docs, learned(docs)).where(F.col("known") & (F.col("score") >= LEAST_SCORE))
    with small_batches(docs.sparkSession):
        kept = stored(judged.select("row"), "known-language")
    return unpacked(kept, docs)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    held_out marks the third that the model has not seen, for measuring its accuracy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learned(docs.where(~_held_out(F.col("doc_id"))))
    judged = with_language(docs.select("doc_id", "text"), model)
    return judged.select(F.col("row.c0").alias("doc_id"), _held_out(F.col("row.c0")).alias("held_out"), "lang_pred", "score", "spans")
