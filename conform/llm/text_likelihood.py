"""How likely texts are under a language model learnt from the corpus.

A text is its words, with A-Z in lower case, and one end. A causal self-attention model
over subword ids predicts each word's first subword from the text before it. What
word follows from there is a mixture: its share among the training words that begin
with this subword, and what the attention model says of the rest of its spelling. Both learn from every word of
the training texts: tasks fit the attention model to their own texts, and their parameters are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.llm.attention import AttentionModel
from conform.llm.byte_pairs import Vocabulary
from conform.llm.words import NOT_SPACE, blocks, distinct, mix, split_words
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# The share of a word's probability, given its first subword, that comes from its count.
COUNTED = 0.7

# Added to a word's count in the plain score.
ADDED = 0.1

# A task counts so many words before it hands on their sums.
COUNTED_TOGETHER = 2_000_000

# A task remembers the ids of words in so many slots, and starts anew after so many ids; both take some 40 MB.
SLOTS, KNOWN_IDS = 1 << 20, 4_000_000

# Times that the tasks' parameters are averaged; ids that a task learns from in between, at least, so that it gets
# somewhere; ids to learn from in all, for which the texts of a small corpus are repeated.
ROUNDS, LEARNT_TOGETHER, LEARNT_IN_ALL = 4, 200_000, 1_200_000

# Word counts that are broadcast, 16 bytes each; rarer words are looked up by a join.
BROADCAST_WORDS = 1_000_000


class Subwords:
    """Subword ids of words: each word is encoded alone, with a space before it, so its first id shows where it begins."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        begins = [token is not None and token[:1] == b" " for token in vocabulary.tokens().to_pylist()]
        self.opens = np.array([*begins, True])
        self.used = 0

    def _forget(self) -> None:
        """Start with no known words. ``ids`` holds those of all known words, behind the end's own one; a word's slot says where."""
        self.ids, self.used = np.array([len(self.opens) - 1], "<u4"), 1
        self.hashes, self.places, self.sizes = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Every text's number of words, and the packed ids of these words and an end.

        Each distinct word is looked up once by its hash, and encoded if its slot holds another one.
        """
        if not 0 < self.used <= KNOWN_IDS:
            self._forget()
        words = split_words(texts, NOT_SPACE)
        order, begins = distinct(words.hashes)
        examples = order[begins]
        hashes = words.hashes[examples]
        slots = (hashes % SLOTS).astype(np.int64)
        places, sizes = self.places[slots], self.sizes[slots]
        new = np.flatnonzero((self.hashes[slots] != hashes) | (sizes == 0))
        if len(new):
            data, at = words.data.tobytes(), examples[new]
            places[new], sizes[new] = self._learn([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            # Of new words that share a slot, each of these assignments keeps the last.
            self.hashes[slots[new]], self.places[slots[new]], self.sizes[slots[new]] = hashes[new], places[new], sizes[new]

        # The end is one more word after each text's own ones.
        which = np.full(len(order) + len(texts), len(begins))
        which[order + words.owners()[order]] = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))
        lengths = np.append(sizes, 1)[which]
        until = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.repeat(np.append(places, 0)[which] - until + lengths, lengths) + np.arange(until[-1])]
        offsets = np.append(0, until[words.first[1:] + np.arange(len(texts))] * 4).astype(np.int32)
        return words.counts, pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _learn(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Add the words' ids; where each word's begin, and how many they are."""
        ids = self._ids(b" " + b" ".join(new))
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(new):  # a vocabulary may have tokens that reach from one word into the next
            alone = [self._ids(b" " + word) for word in new]
            starts, ids = np.cumsum([0, *map(len, alone)])[:-1], np.concatenate(alone)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids[:self.used], np.empty(self.used + 2 * len(ids), "<u4"))
        places = self.used + starts
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return places, np.diff(starts, append=len(ids))

    def _ids(self, text: bytes) -> np.ndarray:
        return self.vocabulary.encode(pa.array([text.decode()], pa.string())).values.to_numpy().astype("<u4")


class Block:
    """Ids of several texts, with the words in them: where each begins, its first id, and a key of its spelling."""

    def __init__(self, packed: pa.Array, opens: np.ndarray) -> None:
        texts = packed.to_pylist()
        self.ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
        self.sizes = np.array([len(t) // 4 for t in texts])
        self.starts = np.flatnonzero(opens[self.ids])
        place = np.arange(len(self.ids)) - np.repeat(self.starts, np.diff(self.starts, append=len(self.ids)))
        self.keys = np.add.reduceat(mix(self.ids + (place << 32) + 1), self.starts).view(np.int64)
        self.firsts = self.ids[self.starts]
        self.texts = np.searchsorted(np.cumsum(self.sizes), self.starts, side="right")


def _encode(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """(doc_id, held_out, n_tokens, ids): texts as the packed ids of their words and an end; null is empty."""
    known = docs.sparkSession.sparkContext.broadcast(subwords)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            n_words, ids = known.value.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(n_words + 1, pa.int64()), ids], ["doc_id", "held_out", "n_tokens", "ids"])

    return docs.mapInArrow(encode, "doc_id bigint, held_out boolean, n_tokens bigint, ids binary")


def _count(encoded: DataFrame, opens: np.ndarray) -> DataFrame:
    """(word, key, first, n): how often each word and each subword id occurs; an id is its own key."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, waiting, size = ["word", "key", "first", "n"], np.zeros(len(opens), np.int64), [], 0

        def words() -> pa.RecordBatch:
            keys, firsts = (np.concatenate([w[i] for w in waiting]) if waiting else np.zeros(0, np.int64) for i in (0, 1))
            order, begins = distinct(keys)
            at, n = order[begins], np.diff(begins, append=len(keys))
            return pa.RecordBatch.from_arrays([pa.array(np.ones(len(at), bool)), pa.array(keys[at]), pa.array(firsts[at]), pa.array(n)], names)

        for batch in blocks(batches, "ids"):
            block = Block(batch["ids"], opens)
            ids += np.bincount(block.ids, minlength=len(ids))
            waiting.append((block.keys, block.firsts))
            size += len(block.keys)
            if size > COUNTED_TOGETHER:
                yield words()
                waiting, size = [], 0
        yield words()
        seen = np.flatnonzero(ids)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(seen), bool)), pa.array(seen), pa.array(seen), pa.array(ids[seen])], names)

    counted = encoded.mapInArrow(count, "word boolean, key bigint, first bigint, n bigint")
    return counted.groupBy("word", "key").agg(F.first("first").alias("first"), F.sum("n").alias("n"))


def _train(model: AttentionModel, encoded: DataFrame, n_ids: int) -> None:
    """Fit the model to all ``n_ids`` ids of the texts. Each round takes its share of the texts, and each task starts from the last average."""
    repeats = max(1, -(-LEARNT_IN_ALL // max(n_ids, 1)))
    tasks = max(1, n_ids * repeats // (ROUNDS * LEARNT_TOGETHER))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in blocks(batches, "ids"):
            packed = batch["ids"].to_pylist()
            yield np.frombuffer(b"".join(packed), "<u4"), np.array([len(t) // 4 for t in packed])

    for part in range(ROUNDS):
        rate = 0.01 * (1 - part / ROUNDS) ** 2

        def fit(batches: Iterable[pa.RecordBatch], rate: float = rate) -> Iterator[pa.RecordBatch]:
            n = model.train(texts(batches), rate, repeats)
            if n:
                vector = model.vector().astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector))), pa.array(vector * n), pa.array(np.full(len(vector), n))], ["place", "value", "n"])

        chosen = encoded.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == part).select("ids").coalesce(tasks)
        fitted = chosen.mapInArrow(fit, "place bigint, value double, n bigint").groupBy("place")
        mean = fitted.agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
        if mean.num_rows:
            model.use(mean.sort_by("place")["value"].to_numpy().astype(np.float32))


def score_texts(docs: DataFrame, held_out: Column, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text",
                broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows that aren't ``held_out``. ``score`` is the text's log10 probability;
    ``base_score`` is that of its words taken alone, by their counts with ``ADDED`` to each. A null
    text is scored as an empty one, which is just an end. Repeated rows are scored each for itself.
    """
    spark = docs.sparkSession
    subwords = Subwords(vocabulary)
    opens = subwords.opens
    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text).alias("text"))
    encoded = materialize(_encode(named, subwords).withColumn("row", F.monotonically_increasing_id()), output_dir(spark, "subword-ids"))
    learnt = encoded.where("not held_out")
    counts = materialize(_count(learnt, opens), output_dir(spark, "corpus-counts"))
    words = counts.where("word")
    ids, begun = np.zeros((2, len(opens)))
    for target, rows in ((ids, counts.where("not word")), (begun, words.groupBy(F.col("first").alias("key")).agg(F.sum("n").alias("n")))):
        table = rows.select("key", "n").toArrow()
        target[table["key"].to_numpy()] = table["n"].to_numpy()

    # Words are broadcast down to the count at which they still fit.
    sizes = sorted(words.groupBy(F.floor(F.log2("n")).alias("power")).count().collect(), reverse=True)
    fits = [r for i, r in enumerate(sizes) if sum(x["count"] for x in sizes[:i + 1]) <= broadcast_words]
    rare = len(fits) < len(sizes)
    common = words.where(F.floor(F.log2("n")) >= (fits[-1]["power"] if fits else 64)).select("key", "n").toArrow()
    order = np.argsort(common["key"].to_numpy())
    total, n_distinct = int(begun.sum()), sum(r["count"] for r in sizes)

    model = AttentionModel(ids, opens)
    _train(model, learnt, int(ids.sum()))
    known = spark.sparkContext.broadcast((model, begun, common["key"].to_numpy()[order], common["n"].to_numpy()[order]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, begun, keys, numbers = known.value
        for batch in blocks(batches, "ids"):
            block = Block(batch["ids"], opens)
            logs, begins = model.score(block.ids, block.sizes)
            ends = block.ids[block.starts] == len(opens) - 1
            first = logs[block.starts] - begins[block.starts]
            after = np.append(begins[block.starts[1:]], 0.0)
            spelt = (np.add.reduceat(logs, block.starts) - begins[block.starts] + np.where(ends, 0.0, after)) / np.log(10)
            share = COUNTED * np.exp(first) / np.maximum(begun[block.firsts], 1)
            # Distinct words in order are found much faster than all words as they come.
            order, each = distinct(block.keys)
            at = np.empty(len(order), np.int64)
            at[order] = np.repeat(np.searchsorted(keys, block.keys[order[each]]), np.diff(each, append=len(order)))
            at = np.minimum(at, max(len(keys) - 1, 0))
            found = keys[at] == block.keys if len(keys) else np.zeros(len(at), bool)
            n = np.where(found, numbers[at], 0) if len(keys) else np.zeros(len(at))
            done = found | (not rare)
            part = np.log10(share * n + (1 - COUNTED) * 10.0**spelt, where=n > 0, out=spelt + np.log10(1 - COUNTED))
            sums = [np.bincount(block.texts[done], values[done], batch.num_rows) for values in (n > 0, np.log10(n + ADDED), part)]
            left = np.flatnonzero(~done)
            offsets = np.searchsorted(block.texts[left], np.arange(batch.num_rows + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(block.keys[left]), pa.array(share[left]), pa.array(spelt[left])], ["key", "share", "spelt"])
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("row", "doc_id", "held_out", "n_tokens")], pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(offsets), rest)],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "counted", "score", "rest"])

    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "ids").mapInArrow(
        score, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, counted double, score double, "
               "rest array<struct<key: bigint, share: double, spelt: double>>")
    if rare:
        scored = _with_rare_words(materialize(scored, output_dir(spark, "common-words")), words.select("key", "n"))
    unit = float(np.log10(total + ADDED * (n_distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                         (F.col("counted") - F.col("n_tokens") * unit).alias("base_score"), "score")


def _with_rare_words(scored: DataFrame, words: DataFrame) -> DataFrame:
    """``scored`` with the words in ``rest`` looked up and added to the sums."""
    rest = scored.select("row", F.explode("rest").alias("w")).select("row", "w.*").join(words, "key", "left")
    seen = F.col("n").isNotNull()
    mixed = F.log10(F.col("share") * F.col("n") + (1 - COUNTED) * F.pow(F.lit(10.0), "spelt"))
    sums = rest.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more_counted"),
        F.sum(F.when(seen, mixed).otherwise(F.col("spelt") + float(np.log10(1 - COUNTED)))).alias("more_score"))
    joined = scored.drop("rest").join(sums, "row", "left")
    return joined.select("doc_id", "held_out", "n_tokens", *[
        (F.col(c) + F.coalesce(f"more_{name}", F.lit(0))).alias(c) for c, name in (("n_known", "known"), ("counted", "counted"), ("score", "score"))])


def document_likelihood(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents is held out from learning."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0, Vocabulary.load(path))
