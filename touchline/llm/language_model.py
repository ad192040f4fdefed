"""How likely a text is, by a maximum-entropy model with word classes.

``P(word | history) = P(class | history) * P(word | class)``.  The first factor is a
softmax over features of the history: the last word, the last two as a pair, and the
second last with the last one skipped.  The second is a word's smoothed share of its
class.  Classes group word endings by the words they follow, so a word never seen has one too.

The ``HEAD`` most frequent words have weights that every task gets; they are trained in
rounds of gradient steps, averaged after each round.  All other words, and every pair of
words, have weights of their own too, and these grow with the input.  They never travel:
each token is sent once to the block of words or pairs that its history belongs to.  There
a history's weights are set so that the model expects the classes that were seen after it,
and only sums per text come back.  A rare word's count is found in the same place.
Pairs of the ``COMMON`` most frequent words would make blocks too large; they are counted
while training, and every task gets their scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import runs, table, written

SHAPES, CONTEXTS, CLASSES = 2048, 128, 24
#: Least slots of a feature, slots in a block of weights, and bytes of text numbered at once.
SLOTS, BLOCK, PIECE = 1 << 12, 1 << 10, 1 << 23
FEATURES = 3
#: Tokens of one gradient step, and of the histories that are scored in one group.
STEP, GROUP = 16384, 1 << 21
ROUNDS = 2
#: Words with weights in every task (with the classes they fit 16 bits), and those whose pairs have too.
HEAD, COMMON = 65_000, 256
SMOOTH = 0.1
#: Key of the empty word that ends each text.
END = xxhash.xxh64_intdigest(b"") - (1 << 64)
#: What the weights of a word or a pair are smoothed by: so many tokens as the other features expect them.
WORD_PRIOR, PAIR_PRIOR = 8.0, 8.0


def text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole rows, about PIECE bytes of ``text`` and 65,536 rows at most at a time."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 32):
            held.append(batch.slice(at, 32))
            size += 32 * (PIECE >> 16) + (pc.sum(pc.binary_length(held[-1].column("text"))).as_py() or 0)
            if size >= PIECE:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def numbered_words(piece: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts as numbers, each text's length, and every distinct token's 64-bit key and shape.

    Tokens are lower-cased words and, after each text, the empty word for its end.
    """
    texts = pc.ascii_ltrim_whitespace(pc.fill_null(piece["text"].combine_chunks(), ""))
    cut = pc.ascii_split_whitespace(pc.binary_join_element_wise(pc.ascii_lower(texts), " ", ""))
    coded = cut.flatten().dictionary_encode()
    lengths = cut.value_lengths().to_numpy().astype(np.int64)
    # A blank text is cut into two empty words.
    blank = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    words = np.delete(coded.indices.to_numpy(), (np.cumsum(lengths) - lengths)[blank])
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    keys = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64).view(np.int64)
    return words, lengths - blank, keys, np.array([zlib.crc32(w[-3:]) % SHAPES for w in distinct], np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``key, shape, n`` of each word, and under a null shape the shape pairs, of ``docs (text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(SHAPES * CONTEXTS, np.int64)
        for piece in text_pieces(batches):
            words, _, keys, shapes = numbered_words(piece)
            shape = shapes[words]
            pairs += np.bincount(shape[1:] * CONTEXTS + shape[:-1] % CONTEXTS, minlength=len(pairs))
            counts = np.bincount(words, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(shapes, pa.int32()), pa.array(counts, pa.int64())], ["key", "shape", "n"])
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.nulls(len(seen), pa.int32()), pa.array(pairs[seen])], ["key", "shape", "n"])

    return docs.select("text").mapInArrow(run, "key long, shape int, n long").groupBy("key", "shape").agg(F.sum("n").alias("n"))


def shape_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Groups shapes (rows) that follow the same contexts, by weighted k-means on root frequencies."""
    mass = pairs.sum(axis=1)
    points = np.sqrt(pairs / np.maximum(mass, 1)[:, None])
    centres = points[np.argsort(-mass, kind="stable")[:classes]]
    for _ in range(rounds):
        own = np.argmax(points @ centres.T, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, points * mass[:, None])
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-12), centres)
    return np.argmax(points @ centres.T, axis=1)


def histories(word: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last and the second last word before each token of some texts; 0 where there is none."""
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return tuple(np.where(place >= k, np.roll(word, k), 0) for k in (1, 2))


def feature_slots(one: np.ndarray, two: np.ndarray, slots: int, groups: np.ndarray | None = None) -> np.ndarray:
    """The slots of the last word, of the last two (or their ``groups``) as a pair, and of the second last alone."""
    a, b = (one, two) if groups is None else (groups[one], groups[two])
    return np.stack([x % slots + i * slots for i, x in enumerate((one, a * 31 + b * 7919, two))])


def history_slots(word: np.ndarray, lengths: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """For each token of some texts the slots of its history."""
    return feature_slots(*histories(word, lengths), slots)


def class_scores(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Log-probabilities of all classes, one row a token."""
    z = weights.take(slots[0], axis=0)
    for row in slots[1:]:
        z += weights.take(row, axis=0)
    # Within these bounds no sum of exponentials overflows or vanishes.
    np.clip(z, -40, 40, out=z)
    z -= np.log(np.einsum("ij->i", np.exp(z)))[:, None]
    return z


class Vocabulary(NamedTuple):
    """The frequent words.  Their numbers start at 1, most frequent first; other words are numbered by their classes."""

    keys: np.ndarray
    order: np.ndarray
    counts: np.ndarray
    class_of: np.ndarray
    #: Class of each number; 0, for no word, has one of its own.
    groups: np.ndarray

    @classmethod
    def of(cls, words: pa.Table, class_of: np.ndarray) -> Vocabulary:
        """From ``key, shape, n``, most frequent first."""
        keys = words["key"].to_numpy()
        order = np.argsort(keys)
        groups = np.concatenate([[CLASSES], class_of[words["shape"].to_numpy()], np.arange(CLASSES)]).astype(np.int64)
        return cls(keys[order], order + 1, words["n"].to_numpy(), class_of, groups)

    @property
    def slots(self) -> int:
        return max(SLOTS, len(self.groups))

    @property
    def common(self) -> int:
        return min(COMMON, len(self.keys))

    def numbers(self, keys: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        numbers = self.class_of[shapes] + len(self.keys) + 1
        at = np.searchsorted(self.keys, keys)
        found = np.flatnonzero(at < len(self.keys))
        found = found[self.keys[at[found]] == keys[found]]
        numbers[found] = self.order[at[found]]
        return numbers


def train_round(docs: DataFrame, words: Vocabulary, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass over ``docs (text)`` from ``weights``: the tasks' average, by how often each slot was used,
    and how often each class follows each pair of common words."""
    schema = "block int, weights binary, used binary"
    names = ["block", "weights", "used"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, used = weights.astype(np.float32), np.zeros(len(weights), np.float32)
        common = np.zeros((COMMON + 1) ** 2 * CLASSES, np.uint32)
        for piece in text_pieces(batches):
            found, lengths, keys, shapes = numbered_words(piece)
            numbers = words.numbers(keys, shapes)[found]
            classes = words.groups[numbers]
            one, two = histories(numbers, lengths)
            near = np.maximum(one, two) <= words.common
            common += np.bincount(((one * (COMMON + 1) + two) * CLASSES + classes)[near], minlength=len(common)).astype(np.uint32)
            slots = feature_slots(one, two, words.slots, words.groups)
            for at in range(0, len(classes), STEP):
                part = slots[:, at : at + STEP]
                error = -np.exp(class_scores(own, part))
                error[np.arange(part.shape[1]), classes[at : at + STEP]] += 1
                for i, f in enumerate(part):
                    order = np.argsort((f - i * words.slots).astype(np.uint16), kind="stable")
                    starts, ends = runs(f[order])
                    slot = f[order[starts]]
                    used[slot] += ends - starts
                    own[slot] += np.add.reduceat(error.take(order, axis=0), starts, axis=0) / (2 * FEATURES * np.sqrt(used[slot] + 10)[:, None])
        if used.any():
            own = np.where(used[:, None] > 0, own, 0).astype(np.float16)
            rows = [(at // BLOCK, own[at : at + BLOCK].tobytes(), used[at : at + BLOCK].tobytes()) for at in range(0, len(own), BLOCK)]
            rows += [(-1 - at // (BLOCK * CLASSES), None, common[at : at + BLOCK * CLASSES].tobytes()) for at in range(0, len(common), BLOCK * CLASSES)]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def average(given: pa.Table) -> pa.Table:
        block, total, times = given["block"][0].as_py(), 0, 0
        for own, used in zip(given["weights"], given["used"]):
            if block < 0:
                times = times + np.frombuffer(used.as_buffer(), np.uint32).astype(np.float64)
            else:
                used = np.frombuffer(used.as_buffer(), np.float32)
                total = total + np.frombuffer(own.as_buffer(), np.float16).reshape(-1, CLASSES) * used[:, None]
                times = times + used
        mean = None if block < 0 else (total / np.maximum(times, 1)[:, None]).astype(np.float16).tobytes()
        return pa.table([pa.array([block], pa.int32()), pa.array([mean], pa.binary()), pa.array([times.tobytes()], pa.binary())], names)

    weights, common = weights.copy(), np.zeros((COMMON + 1) ** 2 * CLASSES)
    for row in docs.select("text").mapInArrow(learn, schema).groupBy("block").applyInArrow(average, schema).toArrow().to_pylist():
        if row["weights"] is None:
            times, at = np.frombuffer(row["used"], np.float64), (-1 - row["block"]) * BLOCK * CLASSES
            common[at : at + len(times)] = times
        else:
            used = np.flatnonzero(np.frombuffer(row["used"], np.float32))
            weights[row["block"] * BLOCK + used] = np.frombuffer(row["weights"], np.float16).reshape(-1, CLASSES)[used]
    return weights, common.reshape(-1, CLASSES)


ASKED = ("block int, piece long, doc_id array<long>, held_out array<boolean>, totals binary, "
         "keys binary, one binary, two binary, classes binary, docs binary")
ANSWERED = "piece long, doc_id array<long>, held_out array<boolean>, totals binary, sum int, docs binary"
#: Sums of a text: its tokens, those known, and the logarithms of its words' counts and of its classes.
TOKENS, KNOWN, WORD_LOG, CLASS_LOG = range(4)


def _rows(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def ask_histories(docs: DataFrame, words: Vocabulary, common: np.ndarray, class_size: np.ndarray, blocks: int) -> DataFrame:
    """What tasks know of ``docs (doc_id, held_out, text)``, and per block the tokens whose histories belong there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, log_count = len(words.keys), np.r_[0, np.log10(words.counts + SMOOTH), np.zeros(CLASSES)]
        known = np.r_[False, words.counts > 0, np.zeros(CLASSES, bool)]
        for number, piece in enumerate(text_pieces(batches), TaskContext.get().partitionId() << 20):
            found, lengths, keys, shapes = numbered_words(piece)
            numbers = words.numbers(keys, shapes)[found]
            classes = words.groups[numbers]
            one, two = histories(numbers, lengths)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            near = np.maximum(one, two) <= words.common
            log = -class_size[classes]
            log[near] += common[one[near] * (COMMON + 1) + two[near], classes[near]]
            totals = np.stack([lengths, *(np.bincount(doc, x, len(lengths)) for x in (known[numbers], log_count[numbers], log))])
            held_out = piece["held_out"].to_pylist()
            yield from _rows([{
                "block": number % blocks, "piece": number, "doc_id": piece["doc_id"].to_pylist(), "held_out": held_out, "totals": totals.tobytes(),
            }], ASKED).to_batches()

            far = np.flatnonzero(~near)
            one, two = one[far], two[far]
            # A rare word's key is even where it comes last, and odd where it is followed by a frequent one.
            last, skipped = one > head, (one <= head) & (two > head)
            key = np.zeros(len(far), np.int64)
            key[last] = keys[found[far[last] - 1]] & ~1
            key[skipped] = keys[found[far[skipped] - 2]] | 1
            pair = one << 16 | two
            block = np.where(key != 0, key >> 1, pair * 0x9E3779B1 >> 16) % blocks
            order = np.argsort(np.where(key != 0, key, pair))
            part = (2 * block + (key != 0)).astype(np.min_scalar_type(2 * blocks))
            order = order[np.argsort(part[order], kind="stable")]
            learnt = ~np.array(held_out, bool)[doc[far]]
            columns = {
                "one": one.astype(np.uint16), "two": two.astype(np.uint16), "docs": doc[far].astype(np.uint16),
                "classes": (classes[far] + 32 * learnt).astype(np.uint8), "keys": key,
            }
            columns = {name: c[order] for name, c in columns.items()}
            rows = []
            for a, b in zip(*runs(block[order])):
                own = {name: c[a:b] for name, c in columns.items()}
                own["keys"] = own["keys"][own["keys"] != 0]
                rows.append({"block": block[order[a]], "piece": number} | {name: c.tobytes() for name, c in own.items()})
            yield from _rows(rows, ASKED).to_batches()

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, ASKED)


def history_logs(key, one, two, classes, learnt, words: Vocabulary, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(class | history) of tokens sorted by history and class, and how often their keys' words were learnt from.

    A rare word's weights make the model expect the classes seen after it (one step of
    iterative scaling), then a pair's weights do so for the pair.
    """
    new = np.r_[True, (key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
    starts, distinct = np.flatnonzero(new), np.flatnonzero(new | np.r_[True, classes[1:] != classes[:-1]])
    history = np.cumsum(new)[distinct] - 1
    times, seen = np.add.reduceat(learnt, starts, dtype=np.float32), np.add.reduceat(learnt, distinct, dtype=np.float32)
    expected = np.exp(class_scores(weights, feature_slots(one[starts], two[starts], words.slots, words.groups)))

    rare = np.flatnonzero(key[starts])
    first, after = runs(key[starts[rare]])
    word = np.full(len(starts), len(first))
    word[rare] = np.repeat(np.arange(len(first)), after - first)
    after_word = np.bincount(word[history] * CLASSES + classes[distinct], seen, (len(first) + 1) * CLASSES).reshape(-1, CLASSES)[:-1]
    uses = after_word.sum(axis=1, keepdims=True)
    if len(rare):
        foreseen = np.add.reduceat(expected[rare] * times[rare, None], first, axis=0)
        change = (after_word * uses / np.maximum(foreseen, 1e-9) + WORD_PRIOR) / (uses + WORD_PRIOR)
        scaled = expected[rare] * change[word[rare]].astype(np.float32)
        expected[rare] = scaled / scaled.sum(axis=1, keepdims=True)

    chance = (seen + PAIR_PRIOR * expected[history, classes[distinct]]) / (times[history] + PAIR_PRIOR)
    each = np.diff(np.append(distinct, len(key)))
    return np.repeat(np.log10(chance), each), np.repeat(np.append(uses, 0)[word[history]], each)


def answer_histories(asked: DataFrame, words: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Per piece of text and block of histories, what the block's tokens add to the sums of each text."""

    def answer(given: pa.Table) -> pa.Table:
        rows = given.to_pylist()
        out, asks = [r for r in rows if r["one"] is None], [r for r in rows if r["one"] is not None]
        if not asks:
            return _rows(out, ANSWERED)
        one, two = (np.concatenate([np.frombuffer(r[name], np.uint16) for r in asks]) for name in ("one", "two"))
        classes = np.concatenate([np.frombuffer(r["classes"], np.uint8) for r in asks])
        rare = np.maximum(one, two) > len(words.keys)
        key = np.zeros(len(one), np.int64)
        key[rare] = np.concatenate([np.frombuffer(r["keys"], np.int64) for r in asks])
        # Sorted by rare word, pair and class.
        order = np.argsort(one.astype(np.int64) << 21 | two.astype(np.int64) << 5 | classes % 32)
        order = np.r_[order[~rare[order]], (keyed := order[rare[order]])[np.argsort(key[keyed], kind="stable")]]
        # Parts of about 65,536 tokens that keep all tokens of a word, and of a pair, together.
        new = one[order[1:]] != one[order[:-1]]
        new |= two[order[1:]] != two[order[:-1]]
        new &= ~rare[order[1:]]
        new |= key[order[1:]] != key[order[:-1]]
        free = np.flatnonzero(new) + 1
        cuts = np.unique(np.r_[0, free[np.searchsorted(free, np.arange(1 << 16, free[-1] if len(free) else 0, 1 << 16))], len(one)])
        log, uses = np.empty(len(one), np.float32), np.empty(len(one), np.float32)
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = order[a:b]
            log[at], uses[at] = history_logs(key[at], one[at].astype(np.int64), two[at].astype(np.int64), classes[at] % 32, classes[at] >= 32, words, weights)
        rare = one > len(words.keys)
        start = 0
        for r in asks:
            docs = np.frombuffer(r["docs"], np.uint16)
            own = slice(start, start := start + len(docs))
            for name, which, values, kind in (
                (CLASS_LOG, slice(None), log[own], np.float32), (KNOWN, rare[own], uses[own] > 0, np.float32),
                (WORD_LOG, rare[own], np.log10(uses[own].astype(np.float64) + SMOOTH), np.float64),
            ):
                at = np.unique(docs[which])
                total = np.bincount(docs[which], values[which])[at] if len(at) else np.empty(0)
                out.append({"piece": r["piece"], "sum": name, "docs": at.tobytes(), "totals": total.astype(kind).tobytes()})
        return _rows(out, ANSWERED)

    return asked.groupBy("block").applyInArrow(answer, ANSWERED)


def text_sums(answered: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, word_log, class_log`` of each text."""
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, word_log double, class_log double"

    def add(given: pa.Table) -> pa.Table:
        rows = given.to_pylist()
        texts = next(r for r in rows if r["sum"] is None)
        totals = np.frombuffer(texts["totals"], np.float64).reshape(4, -1).copy()
        for r in rows:
            if r["sum"] is not None:
                totals[r["sum"], np.frombuffer(r["docs"], np.uint16)] += np.frombuffer(r["totals"], np.float64 if r["sum"] == WORD_LOG else np.float32)
        columns = [pa.array(texts["doc_id"], pa.int64()), pa.array(texts["held_out"], pa.bool_())]
        columns += [pa.array(np.rint(t).astype(np.int64)) for t in totals[:WORD_LOG]] + [pa.array(t) for t in totals[WORD_LOG:]]
        return pa.table(columns, [f.split()[0] for f in schema.split(", ")])

    return answered.groupBy("piece").applyInArrow(add, schema)


def score_texts(docs: DataFrame, rounds: int = ROUNDS, head: int = HEAD) -> DataFrame:
    """Scores all ``docs (doc_id, text, held_out)``, having learnt from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` takes words as independent with smoothed frequencies.  Null and empty
    texts are an end token alone.  Repeated rows are learnt from and scored each.
    """
    learn = docs.where("not held_out")
    counts = written(count_words(learn), "word-counts")
    known = counts.where("shape is not null")
    pairs = np.zeros((SHAPES, CONTEXTS))
    for row in counts.where("shape is null").toArrow().to_pylist():
        pairs.flat[row["key"]] = row["n"]
    class_of = shape_classes(pairs)
    in_class = np.zeros((CLASSES, 2))
    for row in known.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        in_class[class_of[row["shape"]]] += row["n"], row["v"]
    total, distinct = in_class.sum(axis=0)
    # The end of a text comes before no token that could find its count, so it is always among the frequent words.
    frequent = known.orderBy(F.col("key") != END, F.desc("n"), "key").limit(head).toArrow()
    words = Vocabulary.of(frequent if len(frequent) else pa.table({"key": [END], "shape": [0], "n": [0]}), class_of)

    weights = np.zeros((FEATURES * words.slots, CLASSES), np.float16)
    weights[: words.slots] = np.log((in_class[:, 0] + 1) / (total + CLASSES))
    common = np.zeros(((COMMON + 1) ** 2, CLASSES))
    turn = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for r in range(rounds):
        weights, seen = train_round(learn.where(turn == r), words, weights)
        common += seen
    weights = weights.astype(np.float32)
    one, two = (x.ravel() for x in np.indices((COMMON + 1, COMMON + 1)))
    inside = np.maximum(one, two) <= words.common
    expected = np.exp(class_scores(weights, feature_slots(one * inside, two * inside, words.slots, words.groups)))
    common = np.log10((common + PAIR_PRIOR * expected) / (common.sum(axis=1, keepdims=True) + PAIR_PRIOR)).astype(np.float32)

    class_size = np.log10(in_class[:, 0] + SMOOTH * (in_class[:, 1] + 1))
    base_size = float(np.log10(total + SMOOTH * (distinct + 1)))
    asked = ask_histories(docs, words, common, class_size, 1 + int(total) // GROUP)
    sums = written(text_sums(answer_histories(asked, words, weights)), "text-scores")
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("word_log") - F.col("n_tokens") * F.lit(base_size)).alias("base_score"),
        (F.col("word_log") + F.col("class_log")).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored; a tenth of them, by a hash of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))
