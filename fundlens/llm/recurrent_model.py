"""Score documents with a gated recurrent language model trained on the collection itself.

The output softmax is factored by classes: the network predicts the class of the next word from
all words so far, and within a class a word's probability follows from its count. The most
frequent words are classes of their own; all others fall into classes by their ending. So the
network stays small however many distinct words there are, and every word, known or not, has a
probability: those of a class sum to 1, one share being kept for unknown words.

Counts and training cover every word of every training document. Stretches of a bounded sample give
the weights to start from; then every task trains on all of its own documents, and the weights are
averaged by words. Backpropagation is cut after ``WINDOW`` words, but the state is carried through
whole documents, in training as in scoring.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.columns import first_rows, sample_texts
from fundlens.session import checkpointed, map_batches

HIDDEN = 24
OWN_CLASS = 95  # frequent words with a class of their own; one more for the end of a document
ENDINGS = 31  # classes for words with the most frequent endings; one more for all others
CLASSES = OWN_CLASS + 1 + ENDINGS + 1
WINDOW = 32
STRETCH = 64  # words of each sampled document in one pass of the start; every pass takes the next ones
LANES = 256
BLOCK = 512  # states whose classes are worked on at once, so that they stay in the processor's cache
START_DOCUMENTS, START_PASSES = 2000, 12
"""Training starts on so many documents, those first by a hash of their id, so many times over."""
SENT_COUNTS = 200_000
"""The counts of so many most frequent words go to every task; the others are joined."""
TEXTS = 1024  # documents looked up at once; scoring takes four times as many
FLUSH = 300_000
END = b" end"  # a blank can't be part of a word


def _hash(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _ending(word: bytes) -> int:
    return int.from_bytes(word.rstrip(b".,;:!?")[-2:], "little")


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` over all texts; words are 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = list(held)
            return pa.RecordBatch.from_arrays([pa.array(_hash(words)), pa.array(map(_ending, words), pa.int32()),
                                               pa.array(held.values(), pa.int64())], ["word", "ending", "n"])
        for batch in batches:
            for text in batch.column(0):
                held.update(tokens(text.as_py()))
                if len(held) >= FLUSH:
                    yield counted()
                    held.clear()
        if held:
            yield counted()
    return (map_batches(docs.select("text"), run, "word bigint, ending int, n bigint")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """``words`` (sorted hashes) with their ``counts`` and ``classes``; the class of each known
    ``ending``; each class's total ``weight``, every count plus 1 and 1 for unknown words."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[int, int]
    weight: np.ndarray

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, class and count of each word; count -1 where it isn't among ``words``."""
        h = _hash(words)
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        held = self.words[at] == h
        classes = np.where(held, self.classes[at], CLASSES - 1)
        for i in np.flatnonzero(~held):
            classes[i] = self.endings.get(_ending(words[i]), CLASSES - 1)
        return h, classes.astype(np.int16), np.where(held, self.counts[at], -1)


def most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """The first ``words`` rows of ``counts`` by falling count, then by hash. How many words have each
    count says where the last of them lies, so hardly any others are sorted."""
    from_top = Window.orderBy(F.col("n").desc())
    last = (counts.groupBy("n").agg(F.count("*").alias("words"))
            .withColumn("above", F.sum("words").over(from_top) - F.col("words"))
            .filter(F.col("above") < words).orderBy("n").first())
    if last is None:
        return counts
    # Hashes are spread evenly: of the words with the last count, this keeps a few more than are wanted.
    share = 1.1 * (words - last["above"] + 1000) / last["words"]
    highest = min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)
    near = counts.filter((F.col("n") > last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") <= highest)))
    return first_rows(near.orderBy(F.col("n").desc(), "word"), words)


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = most_frequent(counts, SENT_COUNTS).toPandas()
    end = int(_hash([END])[0])
    own = [end, *[w for w in top.word.head(OWN_CLASS + 1) if w != end][:OWN_CLASS]]
    rest = counts.filter(~F.col("word").isin(*own)).groupBy("ending").agg(
        F.sum(F.col("n") + 1).alias("weight")).orderBy(F.col("weight").desc(), "ending")
    common = rest.limit(ENDINGS).collect()
    endings = {r["ending"]: OWN_CLASS + 1 + k for k, r in enumerate(common)}
    total = rest.agg(F.sum("weight")).first()[0] or 0
    weight = np.ones(CLASSES)
    for r in common:
        weight[endings[r["ending"]]] += r["weight"]
    weight[-1] += total - sum(r["weight"] for r in common)
    place = {w: k for k, w in enumerate(own)}
    classes = np.array([place.get(w, endings.get(e, CLASSES - 1)) for w, e in zip(top.word, top.ending)] or [CLASSES - 1])
    words, n = (top.word.to_numpy(), top.n.to_numpy()) if len(top) else (np.zeros(1, np.int64), np.full(1, -1))
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], endings, weight)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The gated recurrent unit. ``weights``: input table with biases, recurrence, output, output
    bias; the input is the class of the word before."""

    def __init__(self, flat: np.ndarray | None = None):
        shapes = [(CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
        sizes = np.cumsum([int(np.prod(s)) for s in shapes])
        if flat is None:
            flat = np.random.default_rng(7).normal(0, 0.1, sizes[-1])
        self.flat = np.array(flat, np.float32)
        self.weights = [w.reshape(s) for w, s in zip(np.split(self.flat, sizes[:-1]), shapes)]
        self.room: dict[str, np.ndarray] = {}

    def space(self, name: str, *shape: int) -> np.ndarray:
        """An array for passing results, with whatever it held before. Large arrays made anew for every
        window would cost more than what is computed in them."""
        size = int(np.prod(shape))
        if name not in self.room or self.room[name].size < size:
            self.room[name] = np.empty(size, np.float32)
        return self.room[name][:size].reshape(shape)

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        table, recurrence, _, _ = self.weights
        a, u = table[before], h @ recurrence
        gates = sigmoid(a[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(a[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        return keep * h + (1 - keep) * new, keep, reset, new, u[:, 2 * HIDDEN:]

    def logits(self, states: np.ndarray) -> np.ndarray:
        """For each state a number for every class, whose exponentials are in proportion to the classes'
        probabilities."""
        _, _, output, bias = self.weights
        logits = states @ output
        logits += bias
        # States lie between -1 and 1, so no logit exceeds this bound; usual weights stay far below it.
        if np.abs(output).sum(0).max() + np.abs(bias).max() > 60:
            logits -= logits.max(1, keepdims=True)
        return logits

    def gradient(self, x: np.ndarray, y: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For one window (time by lanes) from state ``h``: the gradient, and the last state.
        ``y`` is -1 where a lane has ended."""
        _, recurrence, output, _ = self.weights
        kept = []
        for before in x:
            nxt, *parts = self.step(before, h)
            kept.append((h, *parts))
            h = nxt
        reached = np.concatenate([*[k[0] for k in kept], h], out=self.space("states", h.shape[0] * (len(x) + 1), HIDDEN))
        starts, states = reached[:-len(h)], reached[len(h):]
        goal = y.ravel()
        live = goal >= 0
        grads = [np.zeros_like(w) for w in self.weights]
        back = self.space("back", *states.shape)
        for start in range(0, len(goal), BLOCK):
            part = slice(start, start + BLOCK)
            # The error is the probabilities less 1 at the goal, over the number of words. It is kept times
            # the sum of the exponentials, and the small arrays beside it are divided by that.
            error = self.logits(states[part])
            np.exp(error, out=error)
            total = error.sum(1)
            error[np.arange(len(error)), goal[part]] -= total
            share = (live[part] / (max(1, live.sum()) * total)).astype(error.dtype)
            grads[2] += (states[part] * share[:, None]).T @ error
            grads[3] += share @ error
            back[part] = error @ output.T * share[:, None]
        back = back.reshape(len(x), *h.shape)
        inner = self.space("inner", *x.shape, 3 * HIDDEN)  # the error at the gates and the new state
        recurrent = self.space("recurrent", *x.shape, 3 * HIDDEN)  # the same where the state before enters
        after = np.zeros_like(h)
        for t in range(len(x) - 1, -1, -1):
            was, keep, reset, new, u = kept[t]
            d = back[t] + after
            kept_d = d * keep
            d_new = (d - kept_d) * (1 - new * new)
            inner[t, :, :HIDDEN] = kept_d * (1 - keep) * (was - new)
            inner[t, :, HIDDEN:2 * HIDDEN] = d_new * u * reset * (1 - reset)
            inner[t, :, 2 * HIDDEN:] = d_new
            recurrent[t] = inner[t]
            recurrent[t, :, 2 * HIDDEN:] *= reset
            after = kept_d + recurrent[t] @ recurrence.T
        grads[1] = starts.T @ recurrent.reshape(x.size, -1)
        order = np.argsort(x.ravel().astype(np.uint8), kind="stable")
        seen, first = np.unique(x.ravel()[order], return_index=True)
        by_class = np.take(inner.reshape(x.size, -1), order, axis=0, out=self.space("by class", x.size, 3 * HIDDEN), mode="clip")
        grads[0][seen] = np.add.reduceat(by_class, first)
        return np.concatenate([g.ravel() for g in grads]), h

    def train(self, documents: Iterable[np.ndarray], rate: float) -> int:
        """One pass over every word of the documents (arrays of classes) with Adam; returns the number
        of words. As soon as a document ends, the next one takes its lane. When lanes stay empty at
        the end, steps shrink with the number of words they are based on."""
        mean, square, steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        words = most = 0
        waiting = iter(documents)
        lanes: list[tuple[np.ndarray, int]] = []
        h, before = np.zeros((0, HIDDEN), np.float32), np.zeros(0, np.int64)
        while True:
            fresh = [(d, 0) for d in islice(waiting, LANES - len(lanes))]
            lanes += fresh
            if not lanes:
                return words
            h = np.vstack([h, np.zeros((len(fresh), HIDDEN), np.float32)])
            before = np.append(before, np.zeros(len(fresh), np.int64))
            y = np.full((len(lanes), WINDOW), -1, np.int64)
            for k, (d, start) in enumerate(lanes):
                part = d[start:start + WINDOW]
                y[k, :len(part)] = part
            live = int((y >= 0).sum())
            words, most, steps = words + live, max(most, live), steps + 1
            g, h = self.gradient(np.column_stack([before, np.maximum(y[:, :-1], 0)]).T, y.T, h)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.flat -= rate * live / most * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
            on = [k for k, (d, start) in enumerate(lanes) if start + WINDOW < len(d)]
            lanes = [(lanes[k][0], lanes[k][1] + WINDOW) for k in on]
            h, before = h[on], y[on, -1]

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each document's classes. Documents advance together, longest
        first; one that has ended leaves the lanes."""
        order = np.argsort([-len(d) for d in documents], kind="stable")
        lengths = np.array([len(documents[i]) for i in order])
        total = np.zeros(len(documents))
        h = np.zeros((len(documents), HIDDEN), np.float32)
        before = np.zeros(len(documents), np.int64)  # class 0: the end of the document before
        for start in range(0, int(lengths.max(initial=0)), WINDOW):
            live = int((lengths > start).sum())
            y = np.full((live, WINDOW), -1, np.int64)
            for k in range(live):
                part = documents[order[k]][start:start + WINDOW]
                y[k, :len(part)] = part
            states = []
            for t in range(min(WINDOW, int(lengths[0]) - start)):
                live = int((lengths > start + t).sum())
                h = self.step(before[:live], h[:live])[0]
                states.append(h)
                before = y[:live, t]
            goal = np.concatenate([y[:len(s), t] for t, s in enumerate(states)])
            reached, found = np.concatenate(states), np.empty(len(goal))
            for first in range(0, len(goal), BLOCK):
                part = slice(first, first + BLOCK)
                logits = self.logits(reached[part])
                at_goal = logits[np.arange(len(logits)), goal[part]]
                found[part] = at_goal - np.log(np.exp(logits, out=logits).sum(1))
            lane = np.concatenate([np.arange(len(s)) for s in states])
            total += np.bincount(order[lane], found, len(documents))
        return total / np.log(10)


def _stretch(classes: np.ndarray, start: int) -> np.ndarray:
    start %= max(1, len(classes) - STRETCH + 1)
    return classes[start:start + STRETCH]


def train_network(docs: DataFrame) -> Network:
    """Trained on ``docs`` (``doc_id, classes``, a byte for each word) as the module describes."""
    reach = START_PASSES * STRETCH  # no pass of the start looks further into a document
    first = sample_texts(docs.select("doc_id", F.substring("classes", 1, reach).alias("text")), START_DOCUMENTS, reach)
    started_on = [np.frombuffer(r["text"], np.uint8) for r in first]
    network = Network()
    for k in range(START_PASSES):
        network.train([_stretch(classes, k * STRETCH) for classes in started_on], 0.02 * 0.8 ** k)
    started = network.flat.copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(started)
        n = own.train((np.frombuffer(c.as_py(), np.uint8) for batch in batches for c in batch.column(0)), 0.001)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([own.flat.astype(float) * n], pa.list_(pa.float64())), pa.array([n], pa.int64())], ["flat", "n"])

    trained = map_batches(docs.select("classes"), run, "flat array<double>, n bigint")
    means = trained.select("n", F.posexplode("flat").alias("i", "w")).groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).toPandas()
    return Network(means.sort_values("i").w.to_numpy()) if len(means) else network


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of
    ``docs`` (``doc_id, text``). ``base_score`` is the log10 probability by counts alone, plus 1
    each; ``score`` the model's. A null text is the end alone. A null id is trained on."""
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    counts = checkpointed(count_words(training))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log10(known.weight)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                # Words are numbered as they come, so each one is looked up once, not at every place.
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                placed = [np.fromiter(map(numbers.__getitem__, tokens(text.as_py())), np.int64) for text in part.column(2)]
                size = np.array([len(p) for p in placed])
                place, first = np.concatenate(placed), np.cumsum(size) - size
                h, c, count = known.look_up(list(numbers))
                held, shared = count >= 0, c > OWN_CLASS
                by_count = np.where(held, np.log10(np.maximum(count, 0) + 1.0), 0)
                in_class = shared * (by_count - weight[c])  # the share of a word in its class
                rare = place[~held[place]]
                until = np.cumsum(np.add.reduceat(~held[place], first, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(3), pa.array(size),
                     *[pa.array(np.add.reduceat(x[place], first)) for x in (held.astype(np.int64), by_count, in_class)],
                     pa.array([w.tobytes() for w in np.split(c.astype(np.uint8)[place], first[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(0, until), pa.int32()), pa.array(h[rare]))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_held", "base", "within", "classes", "rare"])

    found = checkpointed(map_batches(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text", "held_out"), look_up,
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_held bigint, base double, within double, classes binary, rare array<bigint>"))
    network = train_network(found.filter(~F.col("held_out")).select("doc_id", "classes")).flat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(network)
        for batch in batches:
            for start in range(0, batch.num_rows, 4 * TEXTS):
                part = batch.slice(start, 4 * TEXTS)
                model = own.score([np.frombuffer(c.as_py(), np.uint8) for c in part.column("classes")])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(model + part.column("within").to_numpy())], [*kept, "model"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_held", "base"]
    scored = checkpointed(map_batches(
        found.select(*kept, "within", "classes"), run,
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_held bigint, base double, model double"))
    rare = (found.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("by_count")))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("by_count", zero) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("model") + F.coalesce("by_count", zero)).alias("score"))
