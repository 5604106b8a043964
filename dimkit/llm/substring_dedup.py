"""Remove long passages that also occur in an earlier document, using suffix automaton matching statistics.

Matching every document against every shard's automaton would be quadratic. Instead, each window of ``min_words``
words gets an anchor (a minimizer: the minimum hash of the shorter n-grams inside it), and each anchor is owned by the
first document that contains it. Identical windows have identical anchors, so the owners' windows are the only
*reference* needed, later windows *probe* only the shard that holds their anchor, and text with no shared anchors is
never shuffled.

Each reference shard is compiled into an automaton. The automata of the most heavily probed shards are broadcast, up to
a fixed budget; other shards are replicated only to the tasks that probe them. Hashes are used only for routing: a span
is removed only when an automaton confirms the match. An unmatched probe may still occur in a document other than the
owner, so unmatched windows are retried in another pass, with the whole window as the anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dimkit.llm.arrays import (
    hash_ngrams,
    concat_ranges,
    mix64,
    iter_slices,
    sliding_reduce,
    hash_words,
)
from dimkit.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    evaluate_once,
    alias_columns,
    text_key_columns,
    text_or_empty,
)
from dimkit.llm.decisions import join_annotations
from dimkit.llm.suffix_automaton import SuffixAutomaton
from dimkit.llm.workspace import Materialiser, workspace
from dimkit.operators.key_filter import prefilter_by_keys
from dimkit.sources.storage import materialize

# A passage is a run of a document's words beginning at offset ``start``. Its windows are indexed from 0.
_PASSAGE_KEY = ["doc_id", "text_hash", "start"]
_PASSAGE_KEY_DDL = "doc_id bigint, text_hash bigint, start bigint"
_MATCH_RESULT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in (*_PASSAGE_KEY, "end")), ("text", pa.string())]
)
# A long document's reference text is distributed across shards in segments of this many words.
_SEGMENT_WORDS = 4096
# Approximate limit on probe words per task, as a multiple of the shard size.
_PROBES_PER_TASK = 8
_MAX_BROADCAST_SHARDS = 1024


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 1 << 15,
    broadcast_bytes: int = 4 << 20,
    anchor_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that repeats passages from a lower-id document.

    Spans are word ranges [``start``, ``end``), maximal and sorted. They cover exactly the windows of ``min_words``
    words that occur word for word in a document with a smaller id. Rows with the same id are therefore not
    deduplicated against each other, and rows with a null id are ignored. The keyword-only parameters affect speed
    and memory use, never the result.
    """
    if min_words < 1 or shard_words < 1 or not 1 <= anchor_bits <= 64:
        raise ValueError(
            "min_words and shard_words must be positive, and anchor_bits from 1 to 64"
        )
    start = lit(0).cast("bigint").alias("start")
    passages = docs.select(
        *alias_columns(text_key_columns()), start, text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")
    matches = []
    with workspace(docs.sparkSession, "passages") as materialiser:
        for iteration in count():
            anchor_words = min_words if iteration else ceil(min_words / 2)
            anchors = materialiser(
                _compute_anchors(
                    passages, min_words, anchor_words, anchor_bits, seed=iteration
                )
            )
            routed = materialiser(
                _extract_references_and_probes(
                    passages, anchors, min_words, materialiser
                )
            )
            results = materialiser(
                _match_probes(
                    routed, min_words, shard_words, broadcast_bytes, materialiser
                )
            )
            matches.append(results.filter("text IS NULL"))
            passages = results.filter("text IS NOT NULL").drop("end")
            if passages.isEmpty():
                return materialize(
                    _merge_overlapping_matches(reduce(DataFrame.union, matches)),
                    "spans",
                )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans`` (empty if there are none), ``n_removed`` and ``kept_text`` to every row.

    Words are removed with their trailing whitespace; all other whitespace is preserved. Null text becomes empty.
    """
    spans_col = col("spans")

    def build_kept_text(tokens: Column) -> Column:
        starts = array_prepend(spans_col["end"], -1)
        ends = array_append(spans_col["start"], size(tokens) - 1)
        kept_slices = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 2, end - start)
        )
        return array_join(flatten(kept_slices), "")

    # Prepend a sentinel word so that any leading whitespace attaches to it and is preserved.
    tokens = regexp_extract_all(
        concat(lit("^ "), "text"), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    span_lengths = transform(spans_col, lambda span: span["end"] - span["start"])
    return join_annotations(docs, spans, text_key_columns()).withColumns(
        {
            "spans": coalesce(spans_col, array()),
            "n_removed": coalesce(
                aggregate(span_lengths, lit(0), lambda acc, x: acc + x), lit(0)
            ).cast("bigint"),
            "kept_text": when(spans_col.isNull(), text_or_empty()).otherwise(
                substr(evaluate_once(tokens, build_kept_text), lit(3))
            ),
        }
    )


def _compute_anchors(
    passages: DataFrame, min_words: int, anchor_words: int, anchor_bits: int, seed: int
) -> DataFrame:
    """Return one row per run of consecutive windows (``first`` to ``last``, inclusive) with the same ``anchor``."""

    def find_anchor_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hash_words(batch["text"])
        min_hashes = sliding_reduce(
            hash_ngrams(hashes + np.uint64(seed), anchor_words),
            min_words - anchor_words + 1,
            np.minimum,
        )
        window_counts = np.maximum(np.diff(offsets) - min_words + 1, 0)
        row_idx = np.repeat(np.arange(len(batch)), window_counts)
        window_idx = concat_ranges(0, window_counts)
        min_hashes = min_hashes[offsets[row_idx] + window_idx]
        is_run_start = (window_idx == 0) | (min_hashes != np.roll(min_hashes, 1))
        anchor = (mix64(min_hashes[is_run_start]) >> (64 - anchor_bits)).view(np.int64)
        keys = batch.select(_PASSAGE_KEY).take(row_idx[is_run_start]).columns
        columns = [
            *keys,
            anchor,
            window_idx[is_run_start],
            window_idx[np.roll(is_run_start, -1)],
        ]
        return pa.record_batch(columns, [*_PASSAGE_KEY, "anchor", "first", "last"])

    return passages.mapInArrow(
        lambda batches: (
            find_anchor_runs(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ),
        f"{_PASSAGE_KEY_DDL}, anchor bigint, first bigint, last bigint",
    )


def _extract_references_and_probes(
    passages: DataFrame, anchors: DataFrame, min_words: int, materialiser: Materialiser
) -> DataFrame:
    """Extract windows with shared anchors as passages, each with a routing key (``home``) and ``is_reference`` flag."""
    owner = F.min("doc_id")
    routing_key = xxhash64(owner, floor(F.min("first") / _SEGMENT_WORDS))
    routes = anchors.groupBy("anchor").agg(
        owner.alias("owner"), routing_key.alias("home"), F.max("doc_id").alias("latest")
    )
    routes = materialiser(routes.filter("owner < latest").drop("latest"))
    run = struct(
        "first", "last", "home", (col("doc_id") == col("owner")).alias("is_reference")
    )
    shared_anchors = prefilter_by_keys(anchors, routes, ["anchor"]).join(
        routes, "anchor"
    )
    passage_runs = materialiser(
        shared_anchors.groupBy(*_PASSAGE_KEY).agg(
            sort_array(collect_set(run)).alias("runs")
        )
    )

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        first, last, routing_keys, is_reference = map(
            np.asarray, batch["runs"].flatten().flatten()
        )
        is_run_start = first != np.roll(last, 1) + 1
        for values in (row_idx, routing_keys, is_reference):
            is_run_start |= values != np.roll(values, 1)
        row_idx, first, end = (
            row_idx[is_run_start],
            first[is_run_start],
            last[np.roll(is_run_start, -1)] + min_words,
        )
        words = [text.split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        texts = pa.array(
            (
                b" ".join(words[i][low:high])
                for i, low, high in zip(row_idx, first, end)
            ),
            pa.string(),
        )
        doc_id, text_hash, start = batch.select(_PASSAGE_KEY).take(row_idx).columns
        columns = [
            doc_id,
            text_hash,
            first + start,
            texts,
            end - first,
            routing_keys[is_run_start],
            is_reference[is_run_start],
        ]
        return pa.record_batch(
            columns, [*_PASSAGE_KEY, "text", "words", "home", "is_reference"]
        )

    candidates = (
        prefilter_by_keys(passages, passage_runs, _PASSAGE_KEY)
        .dropDuplicates(_PASSAGE_KEY)
        .join(passage_runs, _PASSAGE_KEY)
    )
    return candidates.mapInArrow(
        lambda batches: (
            extract_passages(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ),
        f"{_PASSAGE_KEY_DDL}, text string, words bigint, home bigint, is_reference boolean",
    )


def _match_probes(
    routed: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_bytes: int,
    materialiser: Materialiser,
) -> DataFrame:
    """Match each probe against its shard's automaton. Heavily probed shards are spread across tasks to limit skew."""
    reference_words = routed.filter("is_reference").agg(F.sum("words")).first()[0] or 1
    routed = routed.withColumn(
        "shard", pmod("home", ceil(reference_words / shard_words))
    )
    reference_bytes = expr(
        "sum(octet_length(text)) FILTER (WHERE is_reference) AS size"
    )
    shard_stats = materialiser(
        routed.groupBy("shard").agg(
            reference_bytes,
            expr("sum(words) FILTER (WHERE NOT is_reference) AS demand"),
        )
    )
    is_broadcast = col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )
    broadcast_passages = routed.filter(is_broadcast)
    shuffle_passages = routed.filter(~is_broadcast)
    automata = routed.sparkSession.sparkContext.broadcast(
        _build_serialised_automata(broadcast_passages.filter("is_reference"))
    )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
        ):
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                yield from _split_probes_by_match(
                    SuffixAutomaton.from_bytes(automata.value[shard]), rows, min_words
                ).to_batches()

    def match_shuffled(shard: pa.Table) -> pa.Table:
        is_reference = pc.field("is_reference")
        return _split_probes_by_match(
            _automaton(shard.filter(is_reference)),
            shard.filter(~is_reference).to_pylist(),
            min_words,
        )

    n_tasks = F.ceil(col("demand") / (_PROBES_PER_TASK * shard_words))
    all_salts = sequence(lit(0), n_tasks - 1)
    probe_salt = array(pmod(F.hash(*_PASSAGE_KEY), n_tasks))
    salt = explode(when(col("is_reference"), all_salts).otherwise(probe_salt))
    salted_groups = (
        shuffle_passages.join(shard_stats, "shard")
        .withColumn("task", salt)
        .groupBy("shard", "task")
    )
    schema = f"{_PASSAGE_KEY_DDL}, end bigint, text string"
    local_probes = broadcast_passages.filter("NOT is_reference").sortWithinPartitions(
        "shard"
    )
    return local_probes.mapInArrow(match_broadcast, schema).union(
        salted_groups.applyInArrow(match_shuffled, schema)
    )


def _select_broadcast_shards(shard_stats: DataFrame, max_bytes: int) -> list[int]:
    """Select the shards with the most probe words, up to a total of ``max_bytes`` of reference text."""
    top_shards = shard_stats.orderBy(desc("demand"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    return [
        row.shard
        for row, total_bytes in zip(
            top_shards, accumulate(row.size for row in top_shards)
        )
        if total_bytes <= max_bytes
    ]


def _automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        text.split() for text in shard["text"].cast(pa.binary()).to_pylist()
    )


def _build_serialised_automata(references: DataFrame) -> dict[int, bytes]:
    def compile_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [_automaton(shard).to_bytes()]}
        )

    return dict(
        references.groupBy("shard")
        .applyInArrow(compile_shard, "shard bigint, automaton binary")
        .collect()
    )


def _split_probes_by_match(
    automaton: SuffixAutomaton, probes: Iterable[dict], min_words: int
) -> pa.Table:
    """Split probes into runs of matched windows (``text`` is null) and unmatched windows (``text`` is retained)."""
    results = []
    for probe in probes:
        words = probe["text"].encode().split()
        run_start = 0
        match_lengths = list(automaton.matching_statistics(words))[min_words - 1 :]
        for matched, windows in groupby(
            length >= min_words for length in match_lengths
        ):
            next_start = run_start + len(list(windows))
            end = next_start + min_words - 1
            text = None if matched else b" ".join(words[run_start:end])
            results.append(
                probe
                | {
                    "start": probe["start"] + run_start,
                    "end": probe["start"] + end,
                    "text": text,
                }
            )
            run_start = next_start
    return pa.Table.from_pylist(results, _MATCH_RESULT_SCHEMA)


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_key = list(text_key_columns())
    doc_window = Window.partitionBy(*doc_key).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = matches.withColumn(
        "opening", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    merged = (
        with_span_starts.withColumn("start", F.max("opening").over(doc_window))
        .groupBy(*doc_key, "start")
        .max("end")
    )
    span = struct(
        col("start").cast("int").alias("start"),
        col("max(end)").cast("int").alias("end"),
    )
    return merged.groupBy(*doc_key).agg(sort_array(collect_list(span)).alias("spans"))
