"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Every sufficiently frequent context is a candidate, and is retained if its next-token distribution diverges from that of
its suffix. The contexts and their distributions are unbounded in size, so they are never collected on one machine. The
most frequent contexts (the trunk) are sent to all tasks, and their counts are sharded by token. All other contexts (the
branches) are stored with their counts and sharded by context.

During scoring, each token is shuffled to its branch shard and then to the shard with its trunk counts. The most
frequent (state, token) pairs are broadcast to skip the second shuffle, which also removes its hot keys. Words are
identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from seatwise.llm.batches import find_run_starts, mix64
from seatwise.llm.branches import (
    Branches,
    branch_keys,
    ngram_dtype,
    extract_ngrams,
    build_branches,
    extends_beyond_trunk,
)
from seatwise.llm.columns import left_join_on_key, text_or_empty
from seatwise.llm.contexts import (
    ROOT,
    ContextTree,
    CountShard,
    Smoothing,
    extend_context_hashes,
)
from seatwise.llm.keys import KeyIndex, find_frequent_keys, multiplicative_hash
from seatwise.llm.token_cells import (
    CELL_SCHEMA,
    COUNT_DTYPE,
    PIECE_BYTES,
    PIECE_RECORDS,
    CellBuffer,
    Records,
    add_counts,
    sum_records_by_key,
    iter_record_batches,
    count_pairs,
    from_cells,
    merge_cells,
    hash_token_states,
    pack_records,
    assign_shards,
    to_cells,
    iter_token_blocks,
)
from seatwise.scratch import materialize, materialize_and_measure, release
from seatwise.session import get_shuffle_partitions

_METRIC_FIELDS = ("n_known", "base_score", "score")

# Lexicon size and sample fraction. The top words in the sample are shuffled as small ids, all others as hashes.
_LEXICON_WORDS, _LEXICON_SHARE = 1 << 19, 0.1
# Minimum number of text bytes that justifies a separate scoring pass.
_PASS_BYTES = 1 << 27
# Most states occur in most shards, so each shard sends its partial sums in groups of this many states.
_STATES_PER_CELL = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A branch shard's request for the probability of a trunk (token, state) pair, and the response.
_REQUEST_DTYPE = np.dtype([("token", "<u8"), ("state", "<i8"), ("sender", "<i8")])
_RESPONSE_DTYPE = np.dtype([("probability", "<f8"), ("sender", "<i8")])
# A token to be scored by its shard, its source row, and the result of `Branches.mixture`.
_LOOKUP_DTYPE = np.dtype(
    [
        ("token", "<u8"),
        ("row", "<i8"),
        ("state", "<i8"),
        ("own", "<f8"),
        ("rest", "<f8"),
    ]
)
# Partial scores for a row. Only the task that reads the row sets the hashes and `n_tokens`; elsewhere they are 0.
_WHOLE_FIELDS = ("row", "id_hash", "text_hash", "n_tokens", "n_known")
_SCORES = _METRIC_FIELDS[1:]
_PARTIAL_SCORE_DTYPE = np.dtype(
    [(name, "<i8") for name in _WHOLE_FIELDS] + [(name, "<f8") for name in _SCORES]
)
# Cell payload types (the `holds` column), in the order a shard processes them.
_COUNTS, _QUESTIONS, _REPLIES, _PARTS = range(4)
_MESSAGE_SCHEMA = f"{CELL_SCHEMA}, holds long"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model. `counts` (the trunk counts) and `branches` are sharded.

    `kept` maps each trunk state to the retained state used to score it.
    """

    smoothing: Smoothing
    kept: np.ndarray
    counts: DataFrame
    branches: DataFrame
    shards: int
    lexicon: Broadcast
    depth: int
    strength: float

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return int(self.smoothing.totals[ROOT])


def fit_suffix_tree(
    docs: DataFrame,
    *,
    depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 5.0,
    strength: float = 4.0,
    broadcast_share: float = 5e-5,
    shard_tokens: int = 1 << 21,
    text_col: str = "text",
) -> SuffixTree:
    """Fit a suffix tree on all texts, each tokenized into ASCII-lowercased words plus one end token.

    A context of up to `depth` tokens must occur at least `min_count` times. Its count times the Kullback-Leibler
    divergence from its suffix must reach `min_divergence` nats; leave-one-out estimates keep sampling noise from being
    mistaken for divergence. A state is interpolated with its suffix, weighted by `strength` times the number of
    distinct tokens seen in the state (Witten-Bell smoothing).

    Contexts that precede at least `broadcast_share` of the tokens are sent to all tasks, which does not affect the
    result. Any other context is counted by a single task, so that fraction of the tokens should not greatly exceed
    `shard_tokens`.

    One shard is created per `shard_tokens` tokens, which does not affect the result. The default fits a small task even
    if every token is unique; in a large corpus most tokens repeat, so it can be raised accordingly.

    Null texts are treated as empty and contain only the end token. Duplicate rows are counted each time.
    """
    if depth < 0 or not 0 < broadcast_share <= 1 or strength <= 0:
        raise ValueError(
            "depth may not be negative, broadcast_share must be in (0, 1], and strength positive"
        )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with _eager_shuffle_cleanup(docs.sparkSession):
        lexicon = docs.sparkSession.sparkContext.broadcast(_find_frequent_words(texts))
        contexts, n_tokens = _find_frequent_contexts(
            texts, lexicon, depth, broadcast_share
        )
        n_shards = max(
            math.ceil(n_tokens / shard_tokens),
            get_shuffle_partitions(docs.sparkSession),
        )
        counts = _count_tokens(texts, lexicon, contexts, n_shards)
        totals, n_distinct = _sum_by_state(
            counts,
            contexts,
            total=lambda counts: counts["count"],
            different=lambda counts: np.ones(len(counts)),
        )
        smoothing = Smoothing(
            contexts,
            totals,
            strength * np.maximum(n_distinct, 1),
            int(n_distinct[ROOT]),
        )
        candidates = _count_branches(
            texts, lexicon, contexts, depth, min_count, n_shards
        )
        branches = _prune_branches(
            candidates, counts, smoothing, strength, min_divergence, n_shards
        )
        release(candidates)

    def compute_divergence(counts: Records) -> np.ndarray:
        shard = CountShard(counts, smoothing)
        tokens = counts["token"]
        states = counts["state"]
        probs, suffix_probs = (
            shard.probability(tokens, ids, left_out=1)
            for ids in (states, contexts.parents[states])
        )
        return counts["count"] * np.log(probs / suffix_probs)

    (divergences,) = _sum_by_state(counts, contexts, divergence=compute_divergence)
    keep_mask = (totals >= min_count) & (divergences >= min_divergence)
    keep_mask[_find_branch_roots(branches, len(keep_mask))] = True
    return SuffixTree(
        smoothing,
        contexts.nearest_kept(keep_mask),
        counts,
        branches,
        n_shards,
        lexicon,
        depth,
        strength,
    )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    *,
    broadcast_pairs: int = 500_000,
    most_passes: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities of the full text: `score` from
    the tree, using each token's longest retained context, and `base_score` from an add-one smoothed unigram model.

    `broadcast_pairs` limits the broadcast size. Large tables are split across up to `most_passes` passes, so that only
    one pass's tokens are on disk at a time. Neither setting affects the result.

    Null texts are treated as empty and contain only the end token. Each row is scored on its own text, whether its id
    is null, duplicated or unique. A tree fitted on no data gives every text probability 1, and empty input produces
    empty output. Long texts are not truncated, and duplicate rows get identical scores. Input columns that share a name
    with an output column are overwritten; all others pass through.
    """
    key = struct(
        xxhash64(id_col).alias("id_hash"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
    texts = docs.select(key.alias("key"), text_or_empty(text_col).alias("text")).select(
        "key.*", "text"
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_passes = max(1, min(most_passes, math.ceil(n_bytes / _PASS_BYTES)))
    results = []
    hot_pairs = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_pairs(tree, broadcast_pairs)
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        for pass_index in range(n_passes):
            subset = texts.where(
                pmod(xxhash64("id_hash", "text_hash"), lit(n_passes)) == pass_index
            )
            # Sort first so that row ids stay deterministic when a lost partition is recomputed.
            subset = subset.sortWithinPartitions("id_hash", "text_hash").withColumn(
                "row", monotonically_increasing_id()
            )
            partials = _score_lookups(
                _resolve_contexts(
                    _route_tokens_to_branches(subset, tree), tree, hot_pairs
                ),
                tree,
            )
            results.append(materialize(_sum_partial_scores(partials, tree.shards)))
    scores = reduce(DataFrame.union, results).select(
        struct("id_hash", "text_hash").alias("key"), "n_tokens", *_METRIC_FIELDS
    )
    return left_join_on_key(docs, key, scores.dropDuplicates(["key"]))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_frequent_words(texts: DataFrame) -> np.ndarray:
    """Return the hashes of the words to dictionary-encode, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in iter_token_blocks(batches):
            yield pa.record_batch(
                list(np.unique(tokens.hashes.view(np.int64), return_counts=True)),
                ["word", "count"],
            )

    counts = texts.sample(_LEXICON_SHARE, seed=0).mapInArrow(
        count_words, "word long, count long"
    )
    words = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
    )
    return words.limit(_LEXICON_WORDS).toArrow()["word"].to_numpy().view(np.uint64)


def _find_frequent_contexts(
    texts: DataFrame, lexicon: Broadcast, depth: int, min_support: float
) -> tuple[ContextTree, int]:
    """Return the tree of frequent contexts and the total token count.

    The tree includes every context that precedes at least a `min_support` fraction of the tokens, and has at most
    2 / `min_support` contexts per depth. Each block emits only the amount by which a context's count exceeds half that
    fraction of the block's tokens (lossy counting), so the many rare contexts are never shuffled.
    """

    def build_batch(
        contexts: np.ndarray, parents: np.ndarray, length: int, excess: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            contexts.view(np.int64),
            parents.view(np.int64),
            np.full(len(contexts), length),
            excess,
        ]
        return pa.record_batch(columns, ["context", "parent", "depth", "excess"])

    def compute_excess_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens in iter_token_blocks(batches, lexicon.value):
            size = len(tokens.hashes)
            root = np.zeros(1, np.uint64)
            yield build_batch(root, root, 0, np.array([float(size)]))
            threshold = min_support / 2 * size
            positions = np.arange(size)
            parents = root
            parent_idx = np.zeros(size, np.int64)
            for length in range(1, depth + 1):
                extendable = np.flatnonzero(tokens.places.take(positions) >= length - 1)
                positions = positions.take(extendable)
                parent_idx = parent_idx.take(extendable)
                contexts = extend_context_hashes(
                    mix64(parents).take(parent_idx),
                    tokens.hashes.take(positions - length),
                )
                members, first_idx, counts = find_frequent_keys(
                    contexts, math.floor(threshold) + 1
                )
                yield build_batch(
                    contexts[first_idx],
                    parents[parent_idx[first_idx]],
                    length,
                    counts - threshold,
                )
                positions = positions[members]
                parents = contexts[first_idx]
                parent_idx = np.arange(len(counts)).repeat(counts)

    sums = texts.mapInArrow(
        compute_excess_counts, "context long, parent long, depth long, excess double"
    )
    sums = sums.groupBy("depth", "context", "parent").agg(
        F.sum("excess").alias("excess")
    )
    sums, metrics = materialize_and_measure(sums, tokens=F.max("excess"))
    n_tokens = int(metrics["tokens"] or 0)
    frequent = sums.where(
        (col("depth") > 0) & (col("excess") >= min_support / 2 * n_tokens * (1 - 1e-9))
    )
    states, parents, depths = {0: ROOT}, [ROOT], [0]
    for length, context, parent, _ in sorted(frequent.collect()):
        if parent in states:
            states[context] = len(states)
            parents.append(states[parent])
            depths.append(length)
    return (
        ContextTree(
            np.array(list(states)).view(np.uint64), np.array(parents), np.array(depths)
        ),
        n_tokens,
    )


def _count_tokens(
    texts: DataFrame, lexicon: Broadcast, contexts: ContextTree, n_shards: int
) -> DataFrame:
    """Return one cell per shard with the shard's (token, state) counts.

    Counts are aggregated by pair before being repartitioned by token, because a frequent token appears in thousands of
    states in every block.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in iter_token_blocks(batches, lexicon.value):
            counts = count_pairs(tokens.hashes, contexts.longest_suffixes(tokens))
            yield to_cells(
                counts,
                assign_shards(
                    hash_token_states(counts["token"], counts["state"]), n_shards
                ),
            )

    def merge_pair_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = merge_cells(batches, COUNT_DTYPE, add_counts)
        yield to_cells(counts, assign_shards(counts["token"], n_shards))

    def add_suffix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = contexts.with_ancestors(merge_cells(batches, COUNT_DTYPE, add_counts))
        yield to_cells(counts, assign_shards(counts["token"], n_shards))

    cells = texts.mapInArrow(count_blocks, CELL_SCHEMA)
    for step in (merge_pair_counts, add_suffix_counts):
        cells = cells.repartitionById(n_shards, "shard").mapInArrow(step, CELL_SCHEMA)
    return materialize(cells)


def _count_branches(
    texts: DataFrame,
    lexicon: Broadcast,
    trunk: ContextTree,
    depth: int,
    min_count: int,
    n_shards: int,
) -> DataFrame:
    """Return one cell per shard with its `Branches`: the non-trunk contexts that occur at least `min_count` times."""
    dtype = ngram_dtype(depth)

    def route_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = CellBuffer(dtype)
        for _, tokens in iter_token_blocks(batches, lexicon.value, PIECE_BYTES):
            ngrams = extract_ngrams(tokens, trunk, depth)
            ngrams = ngrams.compress(extends_beyond_trunk(ngrams))
            yield from buffer.add(ngrams, assign_shards(branch_keys(ngrams), n_shards))
        yield from buffer.flush()

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            ngrams
            for batch in batches
            for ngrams in iter_record_batches(batch["cell"], dtype, PIECE_RECORDS)
        )
        if first := next(chunks, None):
            records = build_branches(
                chain([first], chunks), len(trunk.hashes), min_count
            )
            yield to_cells(
                records,
                assign_shards(branch_keys(first.part(0, 1)), n_shards).repeat(
                    len(records)
                ),
            )

    return materialize(
        texts.mapInArrow(route_ngrams, CELL_SCHEMA)
        .repartitionById(n_shards, "shard")
        .mapInArrow(build_shard, CELL_SCHEMA)
    )


def _prune_branches(
    branches: DataFrame,
    counts: DataFrame,
    smoothing: Smoothing,
    strength: float,
    min_divergence: float,
    n_shards: int,
) -> DataFrame:
    """Prune branches that fail the divergence test. Each shard requests the probabilities it needs from the trunk."""
    trunk_size = len(smoothing.totals)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                pairs = Branches(
                    from_cells(batch["cell"][i : i + 1], COUNT_DTYPE),
                    trunk_size,
                    strength,
                ).trunk_pairs()
                requests = pack_records(
                    _REQUEST_DTYPE, pairs["token"], pairs["state"], shard
                )
                yield _tag_batch(
                    to_cells(requests, assign_shards(pairs["token"], n_shards)),
                    _QUESTIONS,
                )

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload_type, cells in _group_by_payload_type(batches):
            if payload_type == _COUNTS:
                shard = CountShard(from_cells(cells["cell"], COUNT_DTYPE), smoothing)
                continue
            for requests in iter_record_batches(cells["cell"], _REQUEST_DTYPE):
                probs = shard.probability(
                    requests["token"], requests["state"], left_out=1
                )
                responses = pack_records(
                    _RESPONSE_DTYPE, probs, assign_shards(requests["token"], n_shards)
                )
                yield _tag_batch(to_cells(responses, requests["sender"]), _REPLIES)

    def prune_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            cells = pa.Table.from_batches(all_batches)
            candidates = Branches(
                from_cells(cells["cell"][:1], COUNT_DTYPE), trunk_size, strength
            )
            pairs = candidates.trunk_pairs()
            responses = from_cells(cells["cell"][1:], _RESPONSE_DTYPE)
            # Each shard responds with a single cell, in request order.
            keys = hash_token_states(pairs["token"], pairs["state"])[
                assign_shards(pairs["token"], n_shards).argsort(kind="stable")
            ]
            retained = candidates.pruned(
                keys,
                responses["probability"][responses["sender"].argsort(kind="stable")],
                min_divergence,
            )
            yield to_cells(retained, np.full(len(retained), cells["shard"][0].as_py()))

    response_cells = _copartition_with_counts(
        branches.mapInArrow(build_requests, _MESSAGE_SCHEMA), counts, n_shards
    ).mapInArrow(handle_requests, _MESSAGE_SCHEMA)
    return materialize(
        _copartition_with_counts(response_cells, branches, n_shards).mapInArrow(
            prune_shard, CELL_SCHEMA
        )
    )


def _find_branch_roots(branches: DataFrame, trunk_size: int) -> np.ndarray:
    """Return the trunk states that have a branch attached."""

    def extract_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records in iter_record_batches(batch["cell"], COUNT_DTYPE):
                yield pa.record_batch(
                    {
                        "state": np.unique(
                            records["state"][records["state"] < trunk_size]
                        )
                    }
                )

    return (
        branches.mapInArrow(extract_roots, "state long")
        .distinct()
        .toArrow()["state"]
        .to_numpy()
    )


def _sum_by_state(
    cells: DataFrame, contexts: ContextTree, **terms: Callable[[Records], np.ndarray]
) -> np.ndarray:
    """Apply each term to the count records and sum by state across all shards. Return a (term, state) array."""
    dtype = np.dtype([("state", "<i8"), *((name, "<f8") for name in terms)])
    n_partitions = min(
        get_shuffle_partitions(cells.sparkSession),
        math.ceil(len(contexts.hashes) / _STATES_PER_CELL),
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(len(batch)):
                counts = from_cells(batch["cell"][shard : shard + 1], COUNT_DTYPE)
                states = np.flatnonzero(np.bincount(counts["state"]))
                sums = (
                    np.bincount(counts["state"], term(counts))[states]
                    for term in terms.values()
                )
                yield to_cells(
                    pack_records(dtype, states, *sums),
                    states // _STATES_PER_CELL % n_partitions,
                )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = merge_cells(
            batches,
            dtype,
            lambda records: sum_records_by_key(
                records, multiplicative_hash(records["state"]), dtype.names[1:]
            ),
        )
        yield pa.record_batch({name: totals[name] for name in dtype.names})

    schema = ", ".join(["state long", *(f"{name} double" for name in terms)])
    table = (
        cells.mapInArrow(compute_partial_sums, CELL_SCHEMA)
        .repartitionById(n_partitions, "shard")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    result = np.zeros((len(terms), len(contexts.hashes)))
    result[:, table["state"].to_numpy()] = [table[name].to_numpy() for name in terms]
    return result


def _find_frequent_pairs(tree: SuffixTree, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and metrics of the most frequent (retained state, token) pairs, limited to `most`."""
    smoothing = tree.smoothing
    state_map = tree.kept
    min_count = tree.train_tokens / (20 * most + 1)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(len(batch)):
                counts = from_cells(batch["cell"][shard : shard + 1], COUNT_DTYPE)
                pairs = counts.compress(
                    (counts["count"] >= min_count)
                    & (state_map[counts["state"]] == counts["state"])
                )
                keys = hash_token_states(pairs["token"], pairs["state"]).view(np.int64)
                metrics = CountShard(counts, smoothing).figures(
                    pairs["token"], pairs["state"]
                )
                yield pa.record_batch(
                    [keys, pairs["count"], *metrics], ["key", "count", *_METRIC_FIELDS]
                )

    pairs = tree.counts.mapInArrow(
        compute_metrics,
        ", ".join(["key long, count long", *(f"{n} double" for n in _METRIC_FIELDS)]),
    )
    table = pairs.orderBy(desc("count"), "key").limit(most).toArrow()
    return table["key"].to_numpy().view(np.uint64), np.column_stack(
        [table[name].to_numpy() for name in _METRIC_FIELDS]
    )


def _route_tokens_to_branches(indexed_texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """Route each token to its branch shard. Tokens without a branch are partitioned by row id."""
    trunk = tree.smoothing.contexts
    lexicon = tree.lexicon
    depth = tree.depth
    n_shards = tree.shards

    def route_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_buffer = CellBuffer(ngram_dtype(depth, with_row=True))
        score_buffer = CellBuffer(_PARTIAL_SCORE_DTYPE)
        for block, tokens in iter_token_blocks(batches, lexicon.value, PIECE_BYTES):
            row_ids = block["row"].to_numpy()
            ngrams = extract_ngrams(tokens, trunk, depth, row_ids)
            keys = branch_keys(ngrams)
            trunk_only = np.flatnonzero(~extends_beyond_trunk(ngrams))
            keys[trunk_only] = mix64(ngrams["row"][trunk_only].view(np.uint64))
            yield from _tag_batches(
                ngram_buffer.add(ngrams, assign_shards(keys, n_shards)), _QUESTIONS
            )
            partials = pack_records(
                _PARTIAL_SCORE_DTYPE,
                row_ids,
                block["id_hash"],
                block["text_hash"],
                tokens.lengths,
                0,
                0,
                0,
            )
            yield from _tag_batches(
                score_buffer.add(partials, _row_shards(partials, n_shards)), _PARTS
            )
        yield from _tag_batches(ngram_buffer.flush(), _QUESTIONS)
        yield from _tag_batches(score_buffer.flush(), _PARTS)

    return indexed_texts.mapInArrow(route_ngrams, _MESSAGE_SCHEMA)


def _resolve_contexts(
    messages: DataFrame, tree: SuffixTree, hot_pairs: Broadcast
) -> DataFrame:
    """Find each token's longest retained context. Score the broadcast pairs and route the rest to their shards."""
    state_map = tree.kept
    strength = tree.strength
    dtype = ngram_dtype(tree.depth, with_row=True)
    n_shards = tree.shards

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(hot_pairs.value[0])
        metrics = hot_pairs.value[1]
        branches = Branches(Records.empty(COUNT_DTYPE), len(state_map), strength)
        lookup_buffer = CellBuffer(_LOOKUP_DTYPE)
        score_buffer = CellBuffer(_PARTIAL_SCORE_DTYPE)
        for payload_type, cells in _group_by_payload_type(batches):
            if payload_type == _COUNTS:
                branches = Branches(
                    from_cells(cells["cell"], COUNT_DTYPE), len(state_map), strength
                )
            elif payload_type == _PARTS:
                yield cells
            else:
                for ngrams in iter_record_batches(cells["cell"], dtype, PIECE_RECORDS):
                    roots, branch_probs, trunk_weights = branches.mixture(
                        ngrams["token"], branches.longest_suffixes(ngrams)
                    )
                    lookups = pack_records(
                        _LOOKUP_DTYPE,
                        ngrams["token"],
                        ngrams["row"],
                        state_map[roots],
                        branch_probs,
                        trunk_weights,
                    )
                    pair_idx = index.find(
                        hash_token_states(lookups["token"], lookups["state"])
                    )
                    hits = lookups.compress(pair_idx >= 0)
                    misses = lookups.compress(pair_idx < 0)
                    yield from _tag_batches(
                        lookup_buffer.add(
                            misses, assign_shards(misses["token"], n_shards)
                        ),
                        _QUESTIONS,
                    )
                    partials = _compute_partial_scores(
                        hits, metrics.take(pair_idx.compress(pair_idx >= 0), axis=0).T
                    )
                    yield from _tag_batches(
                        score_buffer.add(partials, _row_shards(partials, n_shards)),
                        _PARTS,
                    )
        yield from _tag_batches(lookup_buffer.flush(), _QUESTIONS)
        yield from _tag_batches(score_buffer.flush(), _PARTS)

    return _copartition_with_counts(messages, tree.branches, n_shards).mapInArrow(
        resolve_partition, _MESSAGE_SCHEMA
    )


def _score_lookups(messages: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return cells of partial scores for all rows. Each shard keeps only its counts in memory and streams lookups."""
    smoothing, n_shards = tree.smoothing, tree.shards

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = CountShard(Records.empty(COUNT_DTYPE), smoothing)
        for payload_type, cells in _group_by_payload_type(batches):
            if payload_type == _COUNTS:
                shard = CountShard(from_cells(cells["cell"], COUNT_DTYPE), smoothing)
            elif payload_type == _PARTS:
                yield cells.drop_columns("holds")
            else:
                for lookups in iter_record_batches(cells["cell"], _LOOKUP_DTYPE):
                    partials = _compute_partial_scores(
                        lookups, shard.figures(lookups["token"], lookups["state"])
                    )
                    yield to_cells(partials, _row_shards(partials, n_shards))

    return _copartition_with_counts(messages, tree.counts, n_shards).mapInArrow(
        score_partition, CELL_SCHEMA
    )


def _sum_partial_scores(partials: DataFrame, n_shards: int) -> DataFrame:
    """Sum the `_PARTIAL_SCORE_DTYPE` fields by row id."""

    def sum_by_row(records: Records) -> Records:
        return sum_records_by_key(
            records, multiplicative_hash(records["row"]), _PARTIAL_SCORE_DTYPE.names[1:]
        )

    def merge_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = merge_cells(batches, _PARTIAL_SCORE_DTYPE, sum_by_row)
        yield pa.record_batch(
            {name: totals[name] for name in _PARTIAL_SCORE_DTYPE.names}
        )

    columns = [f"{name} long" for name in _WHOLE_FIELDS] + [
        f"{name} double" for name in _SCORES
    ]
    return partials.repartitionById(n_shards, "shard").mapInArrow(
        merge_partial_scores, ", ".join(columns)
    )


def _compute_partial_scores(lookups: Records, trunk_metrics: np.ndarray) -> Records:
    """Return one `_PARTIAL_SCORE_DTYPE` record per distinct row id in `lookups`."""
    known, base_scores, trunk_scores = trunk_metrics
    scores = np.log10(lookups["own"] + lookups["rest"] * 10**trunk_scores)
    row_codes, row_ids = pd.factorize(lookups["row"])
    return pack_records(
        _PARTIAL_SCORE_DTYPE,
        row_ids,
        0,
        0,
        0,
        *(np.bincount(row_codes, values) for values in (known, base_scores, scores)),
    )


def _copartition_with_counts(
    messages: DataFrame, counts: DataFrame, n_shards: int
) -> DataFrame:
    """Co-partition messages and counts by shard, with the counts sorted first in each partition."""
    cells = messages.union(counts.withColumn("holds", lit(_COUNTS)))
    return cells.repartitionById(n_shards, "shard").sortWithinPartitions("holds")


def _group_by_payload_type(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (payload type, cells) for each run of consecutive cells with the same payload type."""
    for batch in batches:
        payload_types = batch["holds"].to_numpy()
        starts = find_run_starts(payload_types)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield payload_types[start], batch[start:stop]


def _row_shards(partials: Records, n_shards: int) -> np.ndarray:
    return assign_shards(mix64(partials["row"].view(np.uint64)), n_shards)


def _tag_batch(cells: pa.RecordBatch, payload_type: int) -> pa.RecordBatch:
    return cells.append_column("holds", pa.repeat(payload_type, len(cells)))


def _tag_batches(
    batches: Iterable[pa.RecordBatch], payload_type: int
) -> Iterator[pa.RecordBatch]:
    return (_tag_batch(cells, payload_type) for cells in batches)
