"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last preserve
the document schema. Each stage's output is materialised to shared storage, so losing an executor recomputes at most
that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkit.llm.corpus import read_documents
from dimkit.llm.exact_dedup import drop_exact_duplicates
from dimkit.llm.jaccard_join import drop_near_duplicates
from dimkit.llm.plans import learn_default_lexicon, plan_default_mix
from dimkit.llm.tokenising import encode, load_transducer
from dimkit.llm.toxicity import drop_toxic
from dimkit.llm.workspace import workspace
from dimkit.sources.storage import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learnt from the corpus labels."""
    return drop_toxic(docs, learn_default_lexicon(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and shuffle the documents."""
    return plan_default_mix(docs).mixed(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and check that its tokens decode back to the original text."""
    return encode(docs, load_transducer()).select(
        "doc_id", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("source_mix", mixed),
    ("sentencepiece", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the corpus in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "pipeline") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
