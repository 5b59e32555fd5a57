"""Scores of texts under a hierarchical Pitman-Yor language model.

The model has a restaurant for each context, which is the word before.  Contexts
whose words end alike share a parent restaurant; the ending tells inflection and
language.  These parents share one over single words, whose own base is open: a
word never seen has the probability of the next customer starting a new word.
Chinese-restaurant seatings are drawn by Gibbs sweeps, and the predictive
probabilities are averaged over the sweeps after the first ones.

A context is named by its word's 64-bit hash, whose last five bits give way to the
word's last letter.  Every word thus has a restaurant of its own.

The work is split three ways.  Documents are read in blocks, and each block sends
its distinct (context, word) pairs to buckets chosen by the word's hash.  A bucket
holds everything about its words, so it can seat their customers on its own.  Shards
hold ranges of contexts: between sweeps they sum the tables of each context over all
buckets and tell every bucket the totals of its own contexts.  Only sums over all
contexts reach the driver.  The buckets answer each block with the probabilities it
asked for.

A pair with one customer always has one table, so the sweeps only carry pairs with
more.  Sweeps are drawn from seeds and are repeated from the totals of earlier ones,
not stored.  In a sweep a pair's customers are seated anew, the first 64 one by one
and later ones in lots of a thirty-second of those already seated.

Defined results: a null text counts as empty and has one token, its end.
Without training texts every score is 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import shuffles_freed, stored
from tableload.sources.storage import Folder
from tableload.workspace import new_folder

BLOCK_TOKENS = 2_000_000
BUCKET_BYTES = 8 * 1024 * 1024
END = b""
SWEEPS, FIRST_SWEEPS = 4, 1
ENDING_BITS = 5
ENDINGS = (1 << ENDING_BITS) - 1
BUCKETS_PER_SHARD = 8
#: Buckets are merged in so many lots, so that only one lot at a time lies both in the blocks and in a shuffle.
LOTS = 4
STRENGTHS = [10 ** (k / 4) for k in range(-4, 25)]
PLACE = (1 << 32) - 1

_BLOCKS = (
    "block bigint, bucket int, id {id_type}, held_out boolean, tokens binary, "
    "words binary, names binary, contexts binary, counts binary"
)
_SEATED = "parent_words binary, parent_endings binary, alone binary, names binary, parents binary, contexts binary, counts binary"
_BUCKETS = (
    f"bucket int, n_words int, seated struct<{_SEATED}>, names binary, pair_parents binary, pair_contexts binary, "
    "pair_counts binary, blocks array<bigint>, asked array<binary>"
)
_TOLD = "bucket int, shard int, names binary, tables binary, sums array<double>"
_SHARDS = "shard int, names binary, customers binary, alone binary"
_REPLIES = "bucket int, shard int, sweep int, totals array<binary>, weights array<double>"


class Block:
    """The tokens of some documents, as places in the list of the block's distinct pairs."""

    def __init__(self) -> None:
        self.index: defaultdict = defaultdict(count().__next__)
        self.documents: list[tuple[object, bool, np.ndarray]] = []
        self.size = 0

    def add(self, key: object, held_out: bool, text: str) -> None:
        words = text.encode("utf-8", "replace").lower().split()
        words.append(END)
        tokens = np.fromiter(map(self.index.__getitem__, words), np.int32, len(words))
        self.documents.append((key, held_out, tokens))
        self.size += len(tokens)

    def rows(self, block: int, buckets: int) -> Iterator[pd.DataFrame]:
        lengths = np.array([len(tokens) for _, _, tokens in self.documents])
        tokens = np.concatenate([tokens for _, _, tokens in self.documents])
        trained = np.repeat([not held_out for _, held_out, _ in self.documents], lengths)
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in self.index], np.uint64)
        names = context_names(list(self.index), hashes)
        before = np.concatenate([tokens[-1:], tokens[:-1]])  # every document ends with END, and so does the last
        pairs, places = np.unique(tokens.astype(np.int64) << 32 | before, return_inverse=True)
        counts = np.bincount(places[trained], minlength=len(pairs))
        words, contexts = hashes[pairs >> 32], names[pairs & PLACE]
        bucket = (words >> np.uint64(32)).astype(np.int64) % buckets
        order = np.lexsort((contexts, words, bucket))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        asks = []
        for k in range(buckets):
            if len(part := order[edges[k] : edges[k + 1]]):
                distinct, at = np.unique(contexts[part], return_inverse=True)
                asks.append(
                    {
                        "block": block,
                        "bucket": k,
                        "words": packed(words[part], np.uint64),
                        "names": packed(distinct, np.uint64),
                        "contexts": dumped(at.astype(np.uint32)),
                        "counts": dumped(counts[part].astype(np.uint32)),
                    }
                )
        columns = ["block", "bucket", "id", "held_out", "tokens", "words", "names", "contexts", "counts"]
        yield pd.DataFrame(asks, columns=columns)
        ends = np.cumsum(lengths)
        documents = [
            {"block": block, "id": key, "held_out": held_out, "tokens": packed(np.sort(rank[places[end - n : end]]), np.uint32)}
            for (key, held_out, _), n, end in zip(self.documents, lengths, ends)
        ]
        yield pd.DataFrame(documents, columns=columns)


def context_names(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """The context that each word makes for the next one; its lowest bits tell the last letter."""
    endings = np.array([word[-1] if word else 0 for word in words], np.uint64) & np.uint64(ENDINGS)
    return hashes & ~np.uint64(ENDINGS) | endings


def dumped(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, compressed."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def loaded(raw: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    planes = pa.decompress(raw[8:], size, "zstd", asbytes=True) if size else b""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size // width).T).view(kind).reshape(-1)


def joined(parts: Iterable[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(loaded(raw, kind) for raw in parts)])


def packed(ascending: np.ndarray, kind: type) -> bytes:
    """Ascending numbers as their differences, which compress well."""
    return dumped(np.diff(ascending.astype(kind), prepend=kind(0)))


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.cumsum(loaded(raw, kind), dtype=kind)


def merge_bucket(asks: pd.DataFrame) -> pd.DataFrame:
    """Sum the counts that all blocks hold for a bucket's pairs, and note which pairs each block asked for."""
    words = [unpacked(raw, np.uint64) for raw in asks["words"]]
    distinct, word = np.unique(np.concatenate(words), return_inverse=True)
    told = [unpacked(raw, np.uint64) for raw in asks["names"]]
    names, place = np.unique(np.concatenate(told), return_inverse=True)
    starts = np.cumsum([0, *map(len, told)])
    contexts = np.concatenate([place[loaded(raw, np.uint32) + start] for raw, start in zip(asks["contexts"], starts)])
    pairs, places = np.unique(word << 32 | contexts, return_inverse=True)
    counts = np.bincount(places, joined(asks["counts"], np.uint32), len(pairs)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])

    context = pairs & PLACE
    endings = (names & np.uint64(ENDINGS)).astype(np.int64)[context]
    shared, parent = np.unique(pairs >> 32 << ENDING_BITS | endings, return_inverse=True)
    many = counts > 1
    crowded, crowd = np.unique(context[many], return_inverse=True)
    seated = {
        "parent_words": dumped((shared >> ENDING_BITS).astype(np.uint32)),
        "parent_endings": dumped((shared & ENDINGS).astype(np.uint8)),
        "alone": dumped(np.bincount(parent[counts == 1], minlength=len(shared)).astype(np.uint32)),
        "names": packed(names[crowded], np.uint64),
        "parents": dumped(parent[many].astype(np.uint32)),
        "contexts": dumped(crowd.astype(np.uint32)),
        "counts": dumped(counts[many]),
    }
    return pd.DataFrame(
        {
            "bucket": asks["bucket"].iloc[:1],
            "n_words": [len(distinct)],
            "seated": [seated],
            "names": [packed(names, np.uint64)],
            "pair_parents": [dumped(parent.astype(np.uint32))],
            "pair_contexts": [dumped(context.astype(np.uint32))],
            "pair_counts": [dumped(counts)],
            "blocks": [asks["block"].tolist()],
            "asked": [[packed(places[end - len(w) : end], np.uint32) for end, w in zip(ends, words)]],
        }
    )


def discount_for(once: float, twice: float) -> float:
    """The discount that fits so many pairs with one and with two customers."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seating_weights(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """For each of STRENGTHS, the part of the seating's log probability that depends on it."""
    kinds, times = np.unique(np.stack([customers, tables])[:, customers > 0], axis=1, return_counts=True)
    c, t = kinds

    def weight(strength: float) -> float:
        opened = log_gamma(strength / discount + t) - log_gamma(strength / discount + 1)
        return float((times * (opened - log_gamma(strength + c) + log_gamma(strength + 1))).sum())

    return np.array([weight(strength) for strength in STRENGTHS])


def likeliest(weights: np.ndarray) -> float:
    return STRENGTHS[int(np.argmax(weights))]


@dataclass(frozen=True)
class Level:
    """Totals over all buckets for the restaurants of one level, and the parameters that follow from them."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float
    strength: float

    @staticmethod
    def fit(customers: np.ndarray, tables: np.ndarray, once: float, twice: float) -> Level:
        discount = discount_for(once, twice)
        return Level(customers, tables, discount, likeliest(seating_weights(customers, tables, discount)))

    def chance(self, customers, tables, context, parent, *, others=0.0):
        """The predictive probability of words with so many customers and tables in their contexts.

        ``others`` is added to the customers of the whole restaurant.
        """
        new = self.strength + self.discount * self.tables[context]
        return (customers - self.discount * tables + new * parent) / (self.strength + self.customers[context] + others)


@dataclass(frozen=True)
class Totals:
    """Sums over all buckets after a sweep.

    The level of contexts has only its parameters, until ``among`` adds the totals of some contexts.
    """

    contexts: Level
    endings: Level
    words: float
    word_customers: float
    word_discount: float
    train_tokens: float
    word_strength: float = 1.0

    @staticmethod
    def of(sums: np.ndarray, weights: np.ndarray) -> Totals:
        """From the sums of all ``Restaurants.sums`` and the seating weights of all contexts."""
        customers, tables, (once, twice, *rare, words, tokens) = np.split(sums, [ENDINGS + 1, 2 * (ENDINGS + 1)])
        none = np.zeros(0)
        endings = Level.fit(customers, tables, *rare[:2])
        contexts = Level(none, none, discount_for(once, twice), likeliest(weights))
        return Totals(contexts, endings, float(words), float(tables.sum()), discount_for(*rare[2:]), float(tokens))

    def among(self, customers: np.ndarray, tables: np.ndarray) -> Totals:
        return replace(self, contexts=replace(self.contexts, customers=customers, tables=tables))

    def known_word(self, customers: np.ndarray, others: np.ndarray | float = 0.0) -> np.ndarray:
        """The probability of words seen before, with so many customers over all endings."""
        return (customers - self.word_discount) / (self.word_strength + self.word_customers + others)

    def new_word(self) -> float:
        return (self.word_strength + self.word_discount * self.words) / (self.word_strength + self.word_customers)


def log_gamma(x: np.ndarray | float) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series at x + 8."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + k) for k in range(8))


def seat(customers: np.ndarray, here: np.ndarray, level: Level, parent: Callable, rng: np.random.Generator) -> np.ndarray:
    """The number of tables that each pair's customers take when seated anew.

    ``here`` is the number of tables of all others in the pair's restaurant, and
    ``parent(pairs, tables)`` the parent's probability once these pairs have so many.
    """
    tables = np.minimum(customers, 1).astype(float)
    order = np.argsort(-customers, kind="stable")[: np.count_nonzero(customers > 1)]
    falling = -customers[order]
    taken, seated, active = np.ones(len(order)), 1, len(order)
    while active := int(np.searchsorted(falling[:active], -seated)):
        lot = max(1, seated // 32) if seated >= 64 else 1
        pairs, t = order[:active], taken[:active]
        new = (level.strength + level.discount * (here[pairs] + t)) * parent(pairs, t)
        chance = new / (new + seated - level.discount * t)
        t += rng.binomial(np.minimum(lot, -falling[:active] - seated).astype(np.int64), np.clip(chance, 0, 1))
        seated += lot
    tables[order] = taken
    return tables


class Restaurants:
    """The seating of a bucket's words in all contexts and, above them, all endings.

    Pairs with a single customer are only counted, in ``alone``.
    """

    def __init__(self, bucket: int, n_words: int, seated: dict[str, bytes]) -> None:
        self.bucket, self.n_words = int(bucket), int(n_words)
        self.parent_word = loaded(seated["parent_words"], np.uint32).astype(np.int64)
        self.ending = loaded(seated["parent_endings"], np.uint8).astype(np.int64)
        self.alone = loaded(seated["alone"], np.uint32).astype(float)
        self.names = unpacked(seated["names"], np.uint64)
        self.parent = loaded(seated["parents"], np.uint32).astype(np.int64)
        self.context = loaded(seated["contexts"], np.uint32).astype(np.int64)
        self.customers = loaded(seated["counts"], np.int64)
        self.tables = np.ones(len(self.customers))
        self.parent_tables = np.minimum(self.parent_customers(), 1)
        self.sweep = 0

    def parent_customers(self) -> np.ndarray:
        """For each word and ending, the word's tables in all contexts with that ending."""
        return self.alone + np.bincount(self.parent, self.tables, len(self.ending))

    def word_customers(self) -> np.ndarray:
        """For each word, its tables over all endings."""
        return np.bincount(self.parent_word, self.parent_tables, self.n_words)

    def reseat(self, totals: Totals) -> None:
        """One sweep: seat the customers of each pair anew, given where all others sit."""
        self.sweep += 1
        rng = np.random.default_rng([self.bucket, self.sweep])
        word = totals.known_word(np.maximum(self.word_customers(), 1))[self.parent_word]
        others = self.parent_customers()[self.parent] - self.tables

        def from_ending(pairs: np.ndarray, t: np.ndarray) -> np.ndarray:
            above, customers = self.parent[pairs], others[pairs] + t
            tables = np.minimum(self.parent_tables[above], customers)
            return totals.endings.chance(customers, tables, self.ending[above], word[above], others=t - self.tables[pairs])

        here = totals.contexts.tables[self.context] - self.tables
        self.tables = seat(self.customers, here, totals.contexts, from_ending, rng)

        elsewhere = self.word_customers()[self.parent_word] - self.parent_tables
        here = totals.endings.tables[self.ending] - self.parent_tables
        before = self.parent_tables

        def from_words(pairs: np.ndarray, t: np.ndarray) -> np.ndarray:
            return totals.known_word(elsewhere[pairs] + t, t - before[pairs])

        self.parent_tables = seat(self.parent_customers(), here, totals.endings, from_words, rng)

    def probabilities(self, totals: Totals, customers: np.ndarray, context: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """The predictive probability of each of the bucket's pairs, also those with one customer or none."""
        known = self.word_customers()
        word = np.where(known > 0, totals.known_word(known), totals.new_word())
        ending = totals.endings.chance(self.parent_customers(), self.parent_tables, self.ending, word[self.parent_word])
        tables = np.minimum(customers, 1).astype(float)
        tables[customers > 1] = self.tables
        return totals.contexts.chance(customers, tables, context, ending[parent])

    def context_tables(self) -> np.ndarray:
        """For each of ``names``, the tables of pairs with more than one customer."""
        return np.bincount(self.context, self.tables, len(self.names))

    def sums(self) -> np.ndarray:
        """What this bucket adds to the totals."""

        def rare(customers: np.ndarray) -> list[int]:
            return [np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)]

        above, words, alone = self.parent_customers(), self.word_customers(), self.alone.sum()
        return np.concatenate(
            [
                np.bincount(self.ending, above, ENDINGS + 1),
                np.bincount(self.ending, self.parent_tables, ENDINGS + 1),
                [alone, np.count_nonzero(self.customers == 2), *rare(above), *rare(words)],
                [np.count_nonzero(words), alone + self.customers.sum()],
            ]
        )


def by_shard(names: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that hold these ascending names, each with its part of them."""
    shard = (names >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shard.astype(np.int64), prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(names)]):
        yield int(shard[start]), slice(start, end)


def received(replies: pd.DataFrame, sweep: int, kind: int = 0) -> np.ndarray:
    """The totals that the shards sent a bucket, in the order of the names it had asked for."""
    found = replies[replies["sweep"] == sweep].sort_values("shard")
    return joined((totals[kind] for totals in found["totals"]), np.int64).astype(float)


def _replay(row, history: list[Totals], replies: pd.DataFrame) -> Iterator[Restaurants]:
    """A bucket's restaurants as first seated, then after a sweep for each of the earlier totals."""
    restaurants = Restaurants(row.bucket, row.n_words, row.seated)
    yield restaurants
    for sweep, totals in enumerate(history):
        tables = received(replies, sweep)
        restaurants.reseat(totals.among(tables, tables))
        yield restaurants


def _context_counts(buckets: DataFrame, shards: int) -> DataFrame:
    """For each bucket and shard, the names of all contexts with their customers and single customers there."""

    def count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                names, context = unpacked(row.names, np.uint64), loaded(row.pair_contexts, np.uint32)
                counts = loaded(row.pair_counts, np.int64)
                customers = np.bincount(context, counts, len(names)).astype(np.int64)
                alone = np.bincount(context[counts == 1], minlength=len(names))
                yield pd.DataFrame(
                    [
                        (row.bucket, shard, packed(names[part], np.uint64), dumped(customers[part]), dumped(alone[part]))
                        for shard, part in by_shard(names, shards)
                    ],
                    columns=["bucket", "shard", "names", "customers", "alone"],
                )

    return buckets.select("bucket", "names", "pair_contexts", "pair_counts").mapInPandas(count_contexts, f"bucket int, {_SHARDS}")


def merge_shard(counts: pd.DataFrame) -> pd.DataFrame:
    """All contexts of a shard, with their customers and single customers over all buckets."""
    names, at = np.unique(np.concatenate([unpacked(raw, np.uint64) for raw in counts["names"]]), return_inverse=True)
    sums = [np.bincount(at, joined(counts[c], np.int64), len(names)) for c in ("customers", "alone")]
    return pd.DataFrame(
        [(counts["shard"].iloc[0], packed(names, np.uint64), *(dumped(values.astype(np.int64)) for values in sums))],
        columns=["shard", "names", "customers", "alone"],
    )


def _sweep(buckets: DataFrame, shards: DataFrame, n_shards: int, history: list[Totals], replies: DataFrame) -> tuple[Totals, DataFrame]:
    """Seat all buckets once more, and sum their tables per context.

    Returns the totals and the shards' replies: to each bucket, and with a null bucket for all contexts of the shard.
    """
    sweep = len(history)

    def tell(seated: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        *_, last = _replay(next(seated.itertuples()), history, replies)
        tables = last.context_tables().astype(np.int64)
        told = [
            (last.bucket, shard, packed(last.names[part], np.uint64), dumped(tables[part]), None)
            for shard, part in by_shard(last.names, n_shards)
        ]
        return pd.DataFrame([*told, (last.bucket, None, None, None, last.sums())], columns=["bucket", "shard", "names", "tables", "sums"])

    seated = buckets.select("bucket", "n_words", "seated").groupBy("bucket")
    used_up = new_folder(buckets.sparkSession, "told")
    told = seated.cogroup(replies.where("bucket IS NOT NULL").groupBy("bucket")).applyInPandas(tell, _TOLD)
    told = stored(told, "told", used_up)
    added = told.where("shard IS NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = np.array([value for _, value in added] or np.zeros(2 * (ENDINGS + 1) + 8))
    discount = discount_for(*sums[2 * (ENDINGS + 1) :][:2])

    def total(told: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        (row,) = shard.itertuples()
        names, tables = unpacked(row.names, np.uint64), loaded(row.alone, np.int64).copy()
        places = [np.searchsorted(names, unpacked(raw, np.uint64)) for raw in told["names"]]
        for at, raw in zip(places, told["tables"]):
            tables[at] += loaded(raw, np.int64)
        weights = seating_weights(loaded(row.customers, np.int64), tables, discount)
        sent = [(bucket, row.shard, sweep, [dumped(tables[at])], None) for bucket, at in zip(told["bucket"], places)]
        columns = ["bucket", "shard", "sweep", "totals", "weights"]
        return pd.DataFrame([*sent, (None, row.shard, sweep, [dumped(tables)], weights)], columns=columns)

    parts = told.where("shard IS NOT NULL").groupBy("shard").cogroup(shards.groupBy("shard"))
    found = stored(parts.applyInPandas(total, _REPLIES), "replies")
    Folder(buckets.sparkSession, used_up).delete()  # the replies hold all that later sweeps need
    weighed = found.select(F.posexplode("weights")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    return Totals.of(sums, np.array([value for _, value in weighed] or np.zeros(len(STRENGTHS)))), found


def _all_totals(counts: DataFrame, shards: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies to each bucket about all its contexts: their customers, then their tables after each sweep that counts."""

    def look_up(counts: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("sweep")
        names = unpacked(shard["names"].iloc[0], np.uint64)
        totals = [loaded(raw, np.int64) for raw in shard["totals"]]
        rows = []
        for bucket, number, raw in zip(counts["bucket"], counts["shard"], counts["names"]):
            at = np.searchsorted(names, unpacked(raw, np.uint64))
            rows.append((bucket, number, -1, [dumped(values[at]) for values in totals], None))
        return pd.DataFrame(rows, columns=["bucket", "shard", "sweep", "totals", "weights"])

    known = shards.select("shard", F.lit(-1).alias("sweep"), "names", F.col("customers").alias("totals"))
    after = replies.where(F.col("bucket").isNull() & (F.col("sweep") > FIRST_SWEEPS))
    known = known.union(after.select("shard", "sweep", F.lit(None).cast("binary"), F.col("totals")[0]))
    asked = counts.select("bucket", "shard", "names").groupBy("shard")
    return asked.cogroup(known.groupBy("shard")).applyInPandas(look_up, _REPLIES)


def score_texts(
    docs: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Both scores are log10 probabilities of the whole text; the base is a
    smoothed count of single words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(size // BUCKET_BYTES) + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, block = TaskContext.get().partitionId() << 32, Block()
        for batch in batches:
            for key, held, text in zip(batch["id"].astype(object), batch["held_out"], batch["text"]):
                block.add(None if pd.isna(key) else key, bool(held), text or "")
                if block.size >= BLOCK_TOKENS:
                    yield from block.rows(number, n_buckets)
                    number, block = number + 1, Block()
        if block.size:
            yield from block.rows(number, n_buckets)

    spark = docs.sparkSession
    n_shards = n_buckets // BUCKETS_PER_SHARD + 1
    history: list[Totals] = []
    replies = spark.createDataFrame([], _REPLIES)
    with shuffles_freed(spark):
        used_up = new_folder(spark, "blocks")
        blocks = stored(source.mapInPandas(read, _BLOCKS.format(id_type=id_type)), "blocks", used_up)
        documents = stored(blocks.where("bucket IS NULL").select("block", "id", "held_out", "tokens"), "documents")
        asks = blocks.where("bucket IS NOT NULL").select("block", "bucket", "words", "names", "contexts", "counts")
        merged = (
            stored(asks.where(F.pmod("bucket", F.lit(LOTS)) == lot).groupBy("bucket").applyInPandas(merge_bucket, _BUCKETS), "buckets")
            for lot in range(LOTS)
        )
        buckets = reduce(DataFrame.union, merged)
        Folder(spark, used_up).delete()  # everything after this reads the documents and the buckets

        counts = _context_counts(buckets, n_shards)
        shards = stored(counts.groupBy("shard").applyInPandas(merge_shard, _SHARDS), "contexts")
        for _ in range(SWEEPS + 1):
            totals, found = _sweep(buckets, shards, n_shards, history, replies)
            history.append(totals)
            replies = replies.union(found)
    train_tokens, distinct = history[0].train_tokens, history[0].words

    def answer(bucket: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        (row,) = bucket.itertuples()
        customers = loaded(row.pair_counts, np.int64)
        context, parent = loaded(row.pair_contexts, np.uint32), loaded(row.pair_parents, np.uint32)
        here, total = received(replies, -1), 0.0
        for sweep, restaurants in enumerate(_replay(row, history[:-1], replies)):
            if sweep > FIRST_SWEEPS:
                among = history[sweep].among(here, received(replies, -1, sweep - FIRST_SWEEPS))
                total = total + restaurants.probabilities(among, customers, context, parent)
        logs = np.log10(total / (SWEEPS - FIRST_SWEEPS)).astype(np.float32)
        word = restaurants.parent_word[parent]
        counts = np.bincount(word, customers, restaurants.n_words)[word].astype(np.int64)
        answers = []
        for block, asked in zip(row.blocks, row.asked):
            places = unpacked(asked, np.uint32)
            answers.append((block, row.bucket, dumped(logs[places]), dumped(counts[places])))
        return pd.DataFrame(answers, columns=["block", "bucket", "logs", "counts"])

    def score(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("bucket")
        logs = joined(answers["logs"], np.float32)
        counts = joined(answers["counts"], np.int64)
        base = np.log10((counts + 0.1) / (train_tokens + 0.1 * (distinct + 1)))
        results = []
        for raw in documents["tokens"]:
            at = unpacked(raw, np.uint32)
            results.append((len(at), np.count_nonzero(counts[at]), base[at].sum(), logs[at].sum(dtype=np.float64)))
        found = pd.DataFrame(results, columns=["n_tokens", "n_known", "base_score", "score"])
        found.insert(2, "train_tokens", int(train_tokens))
        return pd.concat([documents[["id", "held_out"]].reset_index(drop=True), found], axis=1)

    sent = replies.where("bucket IS NOT NULL").union(_all_totals(counts, shards, replies)).groupBy("bucket")
    answers = buckets.drop("names").groupBy("bucket").cogroup(sent).applyInPandas(answer, "block bigint, bucket int, logs binary, counts binary")
    return (
        documents.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            score,
            f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
        .withColumnRenamed("id", id_col)
    )
