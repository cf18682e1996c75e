"""Passages that repeat themselves back to back, such as a sentence said ten times in a row.

A run is a longest stretch of words in which every word equals the one q words
before it, for the smallest such q, and which holds its first q words at least
four times. Short periods are found by comparing the text with itself, moved
by one word, two words and so on. Longer ones come from string synchronising
sets, scale by scale, each for periods from s to 2s words:

1. Every window of s words has a hash. A position is chosen if its window has
   the smallest hash among the next s + 1 windows, or the last of these has.
   The choice depends only on the 2s words that follow, so a run chooses the
   same places in each of its repeats, at least one in any s words. Windows
   that themselves repeat a short period are left out; they would be chosen too
   often, and their runs are known from the first step.
2. Two neighbouring choices with equal context, the 2s words that follow,
   propose their distance as a period.
3. The words around a proposal are compared to find where the period ends.

Texts are handled many at a time, as one long row of word numbers, so the
number of steps depends on the longest text and not on the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
# The shortest window of a synchronising set. Periods below it are found by direct comparison.
FIRST_SCALE = 8
# Texts are handled together up to about this many characters; a longer text is handled alone.
CHUNK_CHARS = 4_000_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes; the order within a pair matters."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def equal_stretches(words: np.ndarray, period: int, least: int) -> np.ndarray:
    """Rows (start, end) of longest stretches whose words equal those ``period`` later, at least ``least`` long."""
    if len(words) <= period:
        return np.empty((0, 2), dtype=np.int64)
    breaks = np.flatnonzero(words[:-period] != words[period:])
    starts = np.r_[0, breaks + 1]
    ends = np.r_[breaks, len(words) - period]
    long = ends - starts >= least
    return np.column_stack([starts[long], ends[long]])


def short_periodic_windows(short: dict[int, np.ndarray], scale: int, n_windows: int) -> np.ndarray:
    """Which windows of ``scale`` words repeat one of the ``short`` periods three times or more."""
    opened = np.zeros(n_windows + 1, dtype=np.int32)
    for period, same in short.items():
        if 3 * period <= scale:
            last = same[:, 1] - (scale - period)
            inside = (last >= same[:, 0]) & (last < n_windows)
            np.add.at(opened, same[inside, 0], 1)
            np.add.at(opened, last[inside] + 1, -1)
    return np.cumsum(opened[:-1]) > 0


def synchronising_positions(hashes: np.ndarray, scale: int, left_out: np.ndarray) -> np.ndarray:
    """Positions chosen by the hashes of their windows of ``scale`` words."""
    ranked = np.where(left_out, np.uint64(2**64 - 1), hashes)
    least = least_ahead(ranked, scale + 1)
    here, last = ranked[: len(least)], ranked[scale:]
    return np.flatnonzero(((least == here) | (least == last)) & (least < np.uint64(2**64 - 1)))


def proposals(positions: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Rows (period, start, end): stretches of positions whose context returns after ``period`` words."""
    order = np.argsort(contexts[positions], kind="stable")
    at, context = positions[order], contexts[positions][order]
    period = at[1:] - at[:-1]
    found = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
    start, period = at[:-1][found], period[found]
    order = np.lexsort([start, period])
    start, period = start[order], period[order]
    # Contexts of one period that overlap or touch belong to one stretch.
    first = np.flatnonzero(np.r_[True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * scale)][: len(start)])
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    return np.column_stack([period[first], start[first], start[last] + 2 * scale])


def widened(words: np.ndarray, period: int, start: int, end: int, step: int) -> tuple[int, int] | None:
    """The longest stretch around words ``start`` to ``end`` that equal those ``period`` later; None if some don't."""
    if not np.array_equal(words[start:end], words[start + period : end + period]):
        return None
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if differ.size:
            start = low + int(differ[-1]) + 1
            break
        start = low
    last = len(words) - period
    while end < last:
        high = min(last, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + period : high + period])
        if differ.size:
            end += int(differ[0])
            break
        end = high
    return start, end


def find_word_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts laid end to end, by start, then period.

    ``words`` numbers the words of all texts, longest text first; each text is
    followed by a number that occurs nowhere else, which no run can pass.
    ``lengths`` holds the number of words of each text.
    """
    found, short = [np.empty((0, 3), dtype=np.int64)], {}
    for period in range(1, FIRST_SCALE):
        # Long enough for a run, or for a window of some scale to repeat this period three times.
        least = min(max(MIN_WORDS, MIN_REPEATS * period), max(FIRST_SCALE, 3 * period))
        same = equal_stretches(words, period, least - period)
        short[period] = same
        found.append(np.column_stack([same[:, 0], same[:, 1] - same[:, 0] + period, np.full(len(same), period)]))
    hashes = mixed(words.astype(np.uint64), np.zeros(1, dtype=np.uint64))
    scale, width = FIRST_SCALE, 1
    ends = np.cumsum(lengths + 1)
    while True:
        # Only texts long enough for a run of this scale go on; they come first.
        n_texts = int(np.searchsorted(-lengths, -MIN_REPEATS * scale, side="right"))
        if not n_texts:
            break
        n_words = int(ends[n_texts - 1])
        while width < scale:
            hashes = mixed(hashes[:-width], hashes[width:])
            width *= 2
        hashes = hashes[: n_words - scale + 1]
        left_out = short_periodic_windows(short, scale, len(hashes))
        positions = synchronising_positions(hashes, scale, left_out)
        contexts = mixed(hashes[:-scale], hashes[scale:])
        own = words[:n_words]
        known = (0, 0, 0)
        for period, start, end in proposals(positions, contexts, scale).tolist():
            if known[0] == period and end <= known[2]:
                continue
            stretch = widened(own, period, start, end, scale)
            if stretch:
                known = (period, *stretch)
                found.append(np.array([[stretch[0], stretch[1] - stretch[0] + period, period]]))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    # A run is also periodic by multiples of its period; the smallest counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def runs_of_texts(texts: list[str | None]) -> tuple[list[list[dict[str, int]]], list[str]]:
    """The runs of each text, and each text without the repeats, its words joined by single spaces."""
    split = [(text or "").encode("utf-8").split() for text in texts]
    lengths = np.array([len(w) for w in split], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    numbers, _ = pd.factorize(np.array([word for i in order for word in split[i]] or [b""], dtype=object))
    # Each text ends with a number of its own, above those of all words.
    ends = np.cumsum(lengths[order])
    words = np.insert(numbers[: ends[-1]], ends, len(numbers) + np.arange(len(ends))) if len(ends) else numbers[:0]
    runs = find_word_runs(words, lengths[order])
    starts = ends - lengths[order] + np.arange(len(ends))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    for text, (start, length, period) in zip(owner.tolist(), runs.tolist()):
        found[order[text]].append({"start": start - int(starts[text]), "length": length, "period": period})
    kept = []
    for own, own_runs in zip(split, found):
        if own_runs:
            dropped = np.zeros(len(own), dtype=bool)
            for run in own_runs:
                dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
            own = [own[i] for i in np.flatnonzero(~dropped)]
        kept.append(b" ".join(own).decode("utf-8"))
    return found, kept


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, runs, collapsed): each text's runs and the text with every run cut to its first period.

    ``runs`` holds (start, length, period) in words, from word 0, by start, then
    period. Words are separated by ASCII white space and compared exactly. A
    word stays if no run holds it beyond that run's first period; the words that
    stay are joined by single spaces.

    A null or blank text has no runs and collapses to an empty text. Null ids
    and repeated rows are handled like any other row, and an empty table gives
    an empty result. Only the two named columns are read. A text is handled
    whole, in one task, with about 200 bytes of memory per word.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch.column(1), 0
            while start < len(texts):
                held, size = [], 0
                while start + len(held) < len(texts) and size < CHUNK_CHARS:
                    held.append(texts[start + len(held)].as_py())
                    size += len(held[-1] or "")
                runs, kept = runs_of_texts(held)
                ids = batch.column(0).slice(start, len(held))
                run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(runs, run_type), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"]
                )
                start += len(held)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(find, f"doc_id {id_type}, runs {RUNS}, collapsed string")
