"""Operators with their production settings. Each plan takes ``(spark, data_dir)`` and reports on every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from dimkit.llm.columns import is_held_out, split_words
from dimkit.llm.corpus import read_documents, read_labels
from dimkit.llm.exact_dedup import find_exact_duplicates
from dimkit.llm.fingerprints import with_fingerprints
from dimkit.llm.identifiers import IDENTIFIERS
from dimkit.llm.jaccard_join import find_near_duplicates
from dimkit.llm.language_model import train_language_model, with_model_scores
from dimkit.llm.lexicon_learning import learn_lexicon
from dimkit.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from dimkit.llm.mixing import MixPlan, plan_mix
from dimkit.llm.personal_data import sanitise
from dimkit.llm.substring_dedup import remove_spans, find_repeated_spans
from dimkit.llm.tokenising import encode, load_transducer
from dimkit.llm.toxicity import Lexicon, with_toxicity
from dimkit.llm.unigram_model import count_tokens, with_unigram_scores

# One in N documents is held out from training for evaluation.
_TOXICITY_FOLDS = 3
_LANGUAGE_FOLDS = 5


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report word counts and a digest."""
    docs = read_documents(spark, data_dir)
    cleaned = remove_spans(docs, find_repeated_spans(docs, min_words=50)).withColumn(
        "words", split_words(col("kept_text"))
    )
    return cleaned.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's personal identifiers, the terms that would reveal them, and a digest of the sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs per source."""
    return plan_mix(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``plan_default_mix`` samples from each document and the shards they are assigned to."""
    usage = plan_default_mix(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "shards")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and report line counts and a digest."""
    docs = read_documents(spark, data_dir)
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents=10))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenise each text with SentencePiece and report whether the ids decode to the original text."""
    encoded = encode(read_documents(spark, data_dir), load_transducer(model_path))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each text that is independent of paragraph order."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def learn_default_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Learn a toxicity lexicon from the corpus labels for ``docs``, excluding held-out documents."""
    return learn_lexicon(
        docs, read_labels(spark, data_dir).filter(~is_held_out(_TOXICITY_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity using the lexicon from ``learn_default_lexicon``."""
    docs = read_documents(spark, data_dir)
    scored = with_toxicity(docs, learn_default_lexicon(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out(_TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=5, min_percent=80
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a context-mixing model of the corpus and under a unigram baseline."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out(_LANGUAGE_FOLDS).alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    scored = with_unigram_scores(
        with_model_scores(docs, train_language_model(train_docs)),
        count_tokens(train_docs),
    )
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select(
        "doc_id", "held_out", *baseline_columns, "score", "bits_per_byte"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and report which one is kept from each group."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


PLANS = (
    substring_dedup,
    personal_data,
    source_mix,
    line_dedup,
    sentencepiece_tokens,
    paragraph_fingerprints,
    toxicity_scores,
    jaccard_groups,
    language_model_scores,
    exact_dedup,
)
