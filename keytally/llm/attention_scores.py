"""Score texts with a small causal self-attention model over subword ids.

The corpus is tokenized once.  Counts of words, of subwords and of pairs of
neighbouring subwords come from all training texts.  The pair counts say what
tends to follow a subword; attention over the places before it shifts these
odds between classes of subwords.  Overlapping windows slide over each text,
so that every subword is predicted once with context before it.  The windows
of all training texts fit the attention weights, task by task; the weights of
the tasks are then averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.columns import enter_stage, kept_in_stage, with_text_columns
from keytally.llm.packing import WordTokenizer, default_tokenizer
from keytally.llm.words import span_hashes
from keytally.session import reliable_checkpoint, scratch_path
from keytally.sources.lines import read_table

END = 49407
#: Subwords whose neighbours are counted: the most frequent ones, the last place stands for all others.
RANKS = 2048
#: Classes of subwords that the attention sees and predicts, and the size of its vectors.
CLASSES, SIZE = 64, 16
#: Each window predicts STRIDE subwords and sees CONTEXT more before them.
STRIDE, CONTEXT = 32, 16
ROUNDS, BATCH, RATE = 2, 32, 0.01
#: Logarithms of odds stay below this, so that their sums are finite.
HIGHEST = np.float32(60)
#: At most so many words can each have one in so many of all occurrences.
FREQUENT = 1 << 16
#: Where the vector of each class lies when all are laid end to end.
_PLACES = np.arange(CLASSES * SIZE).reshape(CLASSES, SIZE)

#: Words that the vocabulary spells as they are.
_LOWER = re.compile("[!-;=-@[-~ß-öø-ÿ]+")


class _Subwords(WordTokenizer):
    """Subword ids of lower-cased (A-Z) texts from which the words can be rebuilt.

    Ids are doubled, and odd at the end of a word.  Words that the vocabulary
    would fold, such as those with other capitals, are spelled in bytes.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.packed = [(2 * i).to_bytes(4, "little") for i in range(END + 1)]
        self.tokens = self.tokenizer.model.tokenize  # a new reference to the model each time would cost as much

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):  # others stand for themselves
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.tokens(piece)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if (text.isascii() and text.isprintable() or _LOWER.fullmatch(text)
                or self.tokenizer.normalizer.normalize_str(text) == text):
            # Letters that follow each other are always one piece.
            ids = self.pieces[text] if text.isalpha() else b"".join(map(self.pieces.__getitem__, self.split(text)))
        else:
            ids = (np.frombuffer(word, np.uint8).astype("<u4") * 2 + 2 * (END + 1)).tobytes()
        return ids[:-4] + bytes([ids[-4] | 1]) + ids[-3:]


_SYMBOLS = 2 * (END + 1 + 256)
_END = np.array([2 * END + 1], "<u4").tobytes()


def tokenize_lower(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``ids``: the subwords of its lower-cased text and an end, packed in 32 bits each."""

    def start():
        subwords = kept_in_stage(_Subwords, tokenizer_file)
        return lambda texts: {"ids": [subwords.ids(t.lower()) + _END for t in texts.to_pylist()]}

    return with_text_columns(docs, "text", "ids binary", start)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, as the arrays made of their ids are much larger than these.

    What tokenizing has left in this Python worker is given back first.
    """
    enter_stage()
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch in one array, and where each row starts."""
    column = batch.column("ids").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view("<u4").astype(np.int64), (
        offsets - offsets[0]) // 4


def _word_spans(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and hash of every word."""
    stops = np.flatnonzero(ids & 1) + 1
    starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    return starts, stops, span_hashes(ids.astype(np.uint64) + np.uint64(1), starts, stops)


def _counted(tokens: DataFrame, what) -> DataFrame:
    """Occurrences of each key that ``what`` makes of a batch's ids, added up per batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys, n = np.unique(what(_joined(batch)[0]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return tokens.select("ids").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _totals(tokens: DataFrame, what, size: int) -> np.ndarray:
    """Occurrences of each number below ``size`` that ``what`` makes of a batch's ids, added up per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in _slices(batches):
            np.add.at(total, what(_joined(batch)[0]), 1)
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[keys])], names=["key", "n"])

    found = tokens.select("ids").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["key"].to_numpy()] = found["n"].to_numpy()
    return total


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Place of every symbol by its count, from 0; ``RANKS - 1`` for all that come later."""
    ranks = np.full(len(counts), RANKS - 1)
    ranks[np.argsort(-counts, kind="stable")[:RANKS - 1]] = np.arange(min(RANKS - 1, len(counts)))
    return ranks


def _before(ids: np.ndarray) -> np.ndarray:
    """The symbol before each one; every text ends in an end, which also stands before the first."""
    return np.concatenate([[2 * END + 1], ids[:-1]])


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix`` as one product for the whole batch."""
    return (rows.reshape(-1, rows.shape[-1]) @ matrix).reshape(*rows.shape[:-1], -1)


def _turned(rows: np.ndarray) -> np.ndarray:
    """The transposed matrix of each window, copied: so many small products are faster with it."""
    return np.ascontiguousarray(rows.transpose(0, 2, 1))


def _limited(logs: np.ndarray) -> np.ndarray:
    """``logs``, changed in place so that none is above ``HIGHEST``."""
    return np.minimum(logs, HIGHEST, out=logs) if logs.max() > HIGHEST else logs


def _classes(pairs: np.ndarray) -> np.ndarray:
    """A class for every rank, shared by those with similar neighbours: spherical k-means from the first ranks."""
    near = np.sqrt(np.concatenate([pairs, pairs.T], 1)).astype(np.float32)
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1)
    centres = near[:CLASSES]
    for _ in range(10):
        classes = np.argmax(near @ centres.T, 1)
        sums = (classes == np.arange(CLASSES)[:, None]).astype(np.float32) @ near
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    return classes


class Model:
    """One layer of causal self-attention that shifts the odds of what follows a subword."""

    def __init__(self, counts: np.ndarray, pairs: np.ndarray):
        """``counts``: occurrences of every symbol; ``pairs``: of every rank after every other."""
        self.ranks = _ranks(counts)
        others = self.ranks == RANKS - 1
        self.within = np.where(others, np.log((counts + 1) / (counts[others].sum() + max(1, others.sum()))),
                               0).astype(np.float32)
        single = np.bincount(self.ranks, counts, RANKS) + 1
        kinds = np.maximum((pairs > 0).sum(1, keepdims=True), 1)
        follows = (pairs + kinds * (single / single.sum())) / (pairs.sum(1, keepdims=True) + kinds)
        self.classes = _classes(pairs)
        prior = follows @ (self.classes[:, None] == np.arange(CLASSES)) + 1e-9
        self.prior = np.log(prior).astype(np.float32)
        self.rest = np.log(follows / prior[:, self.classes]).astype(np.float32)
        random = np.random.default_rng(0)
        shapes = [(CLASSES, SIZE), (STRIDE + CONTEXT, SIZE), (SIZE, SIZE), (SIZE, SIZE), (SIZE, SIZE)]
        self.weights = [random.normal(0, 0.3, s).astype(np.float32) for s in shapes]
        self.weights.append(np.zeros((2 * SIZE, CLASSES), np.float32))
        self.hidden = np.triu(np.full((STRIDE + CONTEXT,) * 2, -120, np.float32), 1)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights])
        self.weights = [p.reshape(w.shape).astype(np.float32, copy=False)
                        for p, w in zip(np.split(flat, ends[:-1]), self.weights, strict=True)]

    def forward(self, seen: np.ndarray) -> tuple:
        """Odds of all classes after the last ``STRIDE`` places of each window, their sums, and what led to them.

        The odds are logarithms; the sums are not.
        """
        embed, place, query, key, value, out = self.weights
        classes = self.classes[seen]
        x = np.take(embed, classes, 0)
        x += place
        late = x[:, CONTEXT:]
        q, k, v = _times(late, query / np.float32(SIZE ** 0.5)), _times(x, key), _times(x, value)
        scores = q @ _turned(k)
        scores += self.hidden[CONTEXT:]
        np.exp(_limited(scores), out=scores)
        total = _times(scores, np.ones((scores.shape[-1], 1), np.float32))
        mixed = np.concatenate([late, scores @ v / total], -1)
        odds = _times(mixed, out)
        odds += np.take(self.prior, seen[:, CONTEXT:], 0)
        chances = np.exp(_limited(odds))
        return odds, _times(chances, np.ones((CLASSES, 1), np.float32)), (
            classes, x, q, k, v, scores, total, mixed, chances)

    def gradients(self, seen: np.ndarray, target: np.ndarray, used: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss of the classes of ``target`` at the ``used`` places."""
        _, sums, (classes, x, q, k, v, scores, total, mixed, d) = self.forward(seen)
        _, _, query, key, value, out = self.weights
        share = (used / max(1, used.sum()))[..., None].astype(np.float32)
        d *= share / sums
        d = d.reshape(-1, CLASSES)
        d.reshape(-1)[np.arange(0, d.size, CLASSES) + self.classes[target].ravel()] -= share.ravel()
        d_mixed = (d @ out.T).reshape(mixed.shape)
        # The scores are not divided by their totals; what is multiplied with them is.
        d_late, d_read = d_mixed[..., :SIZE], d_mixed[..., SIZE:] / total
        d_v = scores.transpose(0, 2, 1) @ d_read
        d_scores = d_read @ _turned(v)
        d_scores -= np.einsum("wps,wps->wp", d_read, mixed[..., SIZE:])[..., None]
        d_scores *= scores
        d_q, d_k = d_scores @ k / np.float32(SIZE ** 0.5), d_scores.transpose(0, 2, 1) @ q
        d_x = _times(d_k, key.T)
        d_x += _times(d_v, value.T)
        d_x[:, CONTEXT:] += d_late + _times(d_q, query.T)
        d_embed = np.zeros(CLASSES * SIZE, d_x.dtype)
        np.add.at(d_embed, np.take(_PLACES, classes, 0).ravel(), d_x.ravel())
        late = x[:, CONTEXT:].reshape(-1, SIZE).T
        every = x.reshape(-1, SIZE).T
        return [d_embed.reshape(CLASSES, SIZE), d_x.sum(0), late @ d_q.reshape(-1, SIZE),
                every @ d_k.reshape(-1, SIZE), every @ d_v.reshape(-1, SIZE), mixed.reshape(-1, 2 * SIZE).T @ d]

    def fit(self, batches: Iterator[tuple]) -> int:
        """One pass of Adam over ``batches``; returns the number of windows."""
        flat, n = self.flat(), 0
        self.load(flat)  # from here on the weights are parts of ``flat``
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        for step, (seen, target, used) in enumerate(batches, 1):
            g = np.concatenate([g.ravel() for g in self.gradients(seen, target, used)])
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            flat -= np.float32(RATE / (1 - 0.9 ** step)) * mean / (
                np.sqrt(square * np.float32(1 / (1 - 0.99 ** step))) + np.float32(1e-6))
            n += len(seen)
        return n


def _windows(ranks: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows that cover every text whole and predict each of its ``ranks`` once.

    Returns all stretches as long as a window and one more place, of all texts
    with ends before each; which of them are the windows; and how many places
    each window has to predict, at most ``STRIDE``.
    """
    sizes, ahead = np.diff(bounds), CONTEXT + 1
    moved = np.arange(1, len(bounds)) * ahead
    laid = np.full(len(ranks) + len(sizes) * ahead + STRIDE, end)
    laid[np.arange(len(ranks)) + np.repeat(moved, sizes)] = ranks
    per_text = -(-sizes // STRIDE)
    done = (np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    first = np.repeat(bounds[:-1] + moved - ahead, per_text) + done
    return sliding_window_view(laid, STRIDE + ahead), first, np.minimum(np.repeat(sizes, per_text) - done, STRIDE)


def _batch(stretches: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranks seen before each place of some windows, the ranks to predict and whether their places exist."""
    taken = stretches[first]
    return taken[:, :-1], taken[:, CONTEXT + 1:], np.arange(STRIDE) < wanted[:, None]


def _train(tokens: DataFrame, model: Model) -> None:
    """Fit ``model`` on every subword of ``tokens``, in all tasks at once, and average the results."""
    spark = tokens.sparkSession
    end = model.ranks[2 * END + 1]
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own = shared.value
            own.load(own.flat())

            def chosen() -> Iterator[tuple]:
                for batch in _slices(batches):
                    ids, bounds = _joined(batch)
                    random = np.random.default_rng([turn, len(ids)])
                    stretches, first, wanted = _windows(own.ranks[ids], bounds, end)
                    order = random.permutation(len(first))
                    for i in range(0, len(order), BATCH):
                        pick = order[i:i + BATCH]
                        yield _batch(stretches, first[pick], wanted[pick])

            start = own.flat()
            n = own.fit(chosen())
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([own.flat().astype(float)])],
                                             names=["n", "weights"])
            own.load(start)

        fitted = tokens.select("ids").mapInArrow(run, "n long, weights array<double>").where("n > 0")
        # One row per weight of the model.
        rows = fitted.select("n", F.posexplode("weights")).groupBy("pos").agg(
            (F.sum(F.col("col") * F.col("n")) / F.sum("n")).alias("weight")).collect()
        if rows:
            model.load(np.array([r["weight"] for r in sorted(rows, key=lambda r: r["pos"])]))
        shared.unpersist()


def _subword_scores(model: Model, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of every subword given those before it in its text."""
    ranks = model.ranks[ids]
    scores = (model.within[ids] + model.rest[model.ranks[_before(ids)], ranks]).astype(np.float64)
    stretches, first, wanted = _windows(ranks, bounds, model.ranks[2 * END + 1])
    at = 0
    for i in range(0, len(first), BATCH):
        seen, target, used = _batch(stretches, first[i:i + BATCH], wanted[i:i + BATCH])
        odds, sums, _ = model.forward(seen)
        found = (np.take_along_axis(odds, model.classes[target][..., None], -1) - np.log(sums))[..., 0][used]
        scores[at:at + len(found)] += found
        at += len(found)
    return scores


def score_texts(docs: DataFrame, tokenizer_file: str, training) -> DataFrame:
    """Log10 probabilities of every text under word counts and under the attention model.

    ``docs`` has ``doc_id`` and ``text``; ``training`` is a condition on
    ``doc_id`` that names the texts to learn from.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one word counts) and ``score`` (the
    attention model, summed over the text's subwords).  Null texts are empty;
    every row is scored whole.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "subwords")
    tokenize_lower(docs.select("doc_id", "text", F.coalesce(~training, F.lit(False)).alias("held_out")),
                   tokenizer_file).drop("text").withColumn("row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    train = tokens.where("not held_out")

    symbols = _totals(train, lambda ids: ids, _SYMBOLS)  # at most one row per symbol of the vocabulary
    ranks = _ranks(symbols)
    pairs = _totals(train, lambda ids: ranks[_before(ids)] * RANKS + ranks[ids], RANKS * RANKS)
    model = Model(symbols, pairs.reshape(RANKS, RANKS))
    _train(train, model)

    words = reliable_checkpoint(_counted(train, lambda ids: _word_spans(ids)[2]))
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = max(1.0, n / FREQUENT)
    often = sorted((r["key"], r["n"]) for r in words.where(F.col("n") >= floor).collect())  # at most FREQUENT rows
    keys = np.array([k for k, _ in often], np.int64)
    counts = np.array([c for _, c in often], np.float64)
    shared = spark.sparkContext.broadcast((model, keys, counts))
    below = np.log10(n + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = shared.value
        for batch in _slices(batches, 200):
            ids, bounds = _joined(batch)
            starts, stops, hashes = _word_spans(ids)
            first = np.searchsorted(starts, bounds)
            logs = np.add.reduceat(_subword_scores(model, ids, bounds), bounds[:-1])
            hashes = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            base = np.zeros(len(hashes))
            base[known] = np.log10(counts[at[known]] + 1)
            rare = [hashes[a:b][~known[a:b]] for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), batch.column("held_out"),
                pa.array(np.diff(first)), pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                pa.array(np.add.reduceat(base, first[:-1])),
                pa.array(logs / np.log(10)), pa.array(rare, pa.list_(pa.int64()))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = reliable_checkpoint(tokens.mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, "
               "rare array<long>"))
    rare = scored.select("row", F.explode("rare").alias("key")).join(
        words.where(F.col("n") < floor), "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(below)))
        .alias("base_score"), "score")


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of their id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, default_tokenizer(), ~held_out)
