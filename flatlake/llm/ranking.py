"""Ranked lexical search: the documents that match a query best, without scoring them all.

Each task indexes its documents piece by piece: for every query term, a list of the
documents that hold it, the highest impact first. The Best Position Algorithm reads
the lists of a query side by side and looks up every document it meets in the other
lists directly. Each look-up also shows a position there. Up to its best position a
list has no unseen document, so the impacts behind these positions bound what an
unseen document can score, and reading stops once that is strictly below the k-th
best score. The best documents of all tasks then compete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.words import NOT_ALPHANUMERIC, Batch, slices

TOP = 20
# Queries answered in one pass over the documents.
QUERIES = 4096
# Occurrences of query terms that a task indexes at a time.
POSTINGS = 500_000
# Positions read from each list in the first round; every round doubles them.
FIRST_READ = 32
# Stands for a null id, so that it ranks behind others with the same score.
NO_ID = (1 << 63) - 1


class Index:
    """Impact lists over some documents: for each term, its documents by falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        self.n_docs = n_docs
        order = np.argsort(term * n_docs + doc)
        self.doc, self.impact = doc[order], impact[order]
        self.key = np.append(term[order] * n_docs + self.doc, -1)
        # Position p of a list is row by_impact[first + p]; place leads from a row to its position.
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.by_impact = np.lexsort((-self.impact, term[order]))
        self.place = np.empty_like(self.by_impact)
        self.place[self.by_impact] = np.arange(len(order))

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, kth: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are all of the ``top`` best ones that reach ``kth``."""
        start, end = self.first[terms], self.first[terms + 1]
        used = end > start
        terms, weights, start, end = terms[used], weights[used], start[used], end[used]
        seen = [np.zeros(n + 1, bool) for n in end - start]
        best = np.zeros(len(terms), np.int64)
        met = np.zeros(self.n_docs, bool)
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        done, upto = 0, FIRST_READ
        while len(terms):
            rows = [self.by_impact[min(s + done, e) : min(s + upto, e)] for s, e in zip(start, end)]
            new = np.unique(self.doc[np.concatenate(rows)])
            new = new[~met[new]]
            met[new] = True
            # Direct accesses: each new document in every list.
            wanted = terms[:, None] * self.n_docs + new
            at = np.searchsorted(self.key[:-1], wanted)
            there = self.key[at] == wanted
            docs.append(new)
            scores.append((weights[:, None] * np.where(there, self.impact[np.minimum(at, len(self.impact) - 1)], 0)).sum(0))
            bound = 0
            for i, marks in enumerate(seen):
                marks[self.place[at[i][there[i]]] - start[i]] = True
                best[i] += int(np.argmin(marks[best[i] :]))
                if start[i] + best[i] < end[i]:
                    bound += int(weights[i] * self.impact[self.by_impact[start[i] + best[i]]])
            found = np.concatenate(scores)
            if len(found) >= top:
                kth = max(kth, int(np.partition(found, -top)[-top]))
            if bound == 0 or bound < kth:
                break
            done, upto = upto, 2 * upto
        return np.concatenate(docs), np.concatenate(scores)


def _occurrences(texts: list[str | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the sorted ``vocabulary`` in each text (text, term, times), and the number of all terms of each text."""
    batch = Batch(texts, NOT_ALPHANUMERIC)
    hashes = batch.word_hashes(lower=True)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pair, times = np.unique(batch.owner[known] * len(vocabulary) + at[known], return_counts=True)
    return pair // len(vocabulary), pair % len(vocabulary), times, batch.counts


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two entries count documents and all terms.
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in slices(batch):
                _, term, _, n = _occurrences(part.column("text").to_pylist(), vocabulary)
                counts[:-2] += np.bincount(term, minlength=len(vocabulary))
                counts[-2:] += [np.count_nonzero(n), n.sum()]
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": at, "n": counts[at]})

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    counts[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _search(docs: DataFrame, ids: list, texts: list[str], top: int) -> DataFrame:
    """The best documents of every task for each query; ``query`` is its place in ``texts``."""
    batch = Batch(texts, NOT_ALPHANUMERIC)
    vocabulary, term = np.unique(batch.word_hashes(lower=True), return_inverse=True)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    n_docs, n_terms, holders = _statistics(docs, vocabulary)
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    queries = []
    for first, end in zip(batch.first[:-1], batch.first[1:]):
        terms, times = np.unique(term[first:end], return_counts=True)
        queries.append((terms, weight[terms] * times))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, queries))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        pieces, held, n_held = [], 0, 0

        def search() -> None:
            doc, term, impact, names = (np.concatenate(column) for column in zip(*pieces))
            index = Index(term, doc, impact, len(vocabulary), len(names))
            for i, (terms, weights) in enumerate(queries):
                scores, found = best[i]
                kth = int(scores[-1]) if len(scores) == top else 0
                place, new = index.best(terms, weights, top, kth)
                scores, found = np.concatenate([scores, new]), np.concatenate([found, names[place]])
                order = np.lexsort((found, -scores))[:top]
                order = order[scores[order] > 0]
                best[i] = scores[order], found[order]

        for batch in batches:
            for part in slices(batch):
                doc, term, times, n = _occurrences(part.column("text").to_pylist(), vocabulary)
                norm = 75 + 25 * n * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 12 * norm[doc])
                pieces.append((doc + n_held, term, impact, part.column("doc").to_numpy()))
                held, n_held = held + len(doc), n_held + part.num_rows
                if held >= POSTINGS:
                    search()
                    pieces, held, n_held = [], 0, 0
        if pieces:
            search()
        query = np.repeat(np.arange(len(best)), np.array([len(scores) for scores, _ in best], np.int64))
        yield pa.RecordBatch.from_pydict({
            "query": query,
            "item_id": pa.array(ids, pa.int64()).take(pa.array(query)),
            "doc": np.concatenate([np.zeros(0, np.int64), *(found for _, found in best)]),
            "score": np.concatenate([np.zeros(0, np.int64), *(scores for scores, _ in best)]),
        })

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    return rows.mapInArrow(rank, "query long, item_id long, doc long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` for every text of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, above 0; of equal
    scores, the smaller id ranks first and a null id last. Terms are runs of letters and
    digits. Null and empty texts, of documents or queries, match nothing. Repeated rows
    of ``docs`` rank one by one, repeated rows of ``queries`` count once; rows that share
    an id but not a text are ranked each for itself. An empty table gives no rows; other
    columns are not read. Queries are answered ``QUERIES`` or so at a time.
    """
    queries = queries.where("text is not null").select("item_id", "text").distinct()
    passes = -(-queries.count() // QUERIES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    results = []
    for i in range(max(passes, 1)):
        rows = queries.where(part == i).toArrow()
        found = _search(docs, rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), top)
        results.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return reduce(DataFrame.unionByName, results).select(
        "item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")
