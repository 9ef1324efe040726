"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.

Every stage processes texts without truncation, ignores nulls in columns it does not use, passes extra
columns of any name through unchanged, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from starfold.llm import bpe
from starfold.llm.exact_dedup import drop_exact_duplicates
from starfold.llm.jaccard_join import drop_near_copies
from starfold.llm.jobs import (
    read_corpus_table,
    build_default_mix_config,
    train_toxicity_chain_from_dir,
)
from starfold.llm.mixing import mixed_documents
from starfold.sources.storage import frees_scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier chain trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept, as are texts that score exactly the threshold. Rows are classified
    by text alone and need no id, so duplicate rows are either all kept or all dropped.
    """
    return train_toxicity_chain_from_dir(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty. If duplicate rows tie for the largest id, one is kept. Rows with
    a null id are excluded from deduplication and always kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8. Null, empty
    and blank texts and rows with a null id never match and are kept. Rows that share an id are treated
    as one document and are kept or dropped together.
    """
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target weight.

    Null is treated as a regular source, and ties between sources are broken by code point order. Null, empty
    and blank texts contain no words and are dropped. Duplicate rows count separately, and ids are optional.
    """
    return mixed_documents(docs, build_default_mix_config(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``token_ids`` and the token count ``n_tokens``.

    Existing columns with these names are overwritten. Null or empty text produces no ids, ties between
    merges are resolved left to right, and every row is encoded, including duplicates.
    """
    encoded = bpe.encode(docs, bpe.Vocabulary.load())
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
