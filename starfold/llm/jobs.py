"""Jobs that run each corpus operator over a full table in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
)

from starfold.functions.seeded import DEFAULT_SEED
from starfold.llm import bpe
from starfold.llm.embedding_dedup import SimilaritySearchConfig, cosine_components
from starfold.llm.exact_dedup import mark_exact_duplicates
from starfold.llm.html_extraction import extract_main_text
from starfold.llm.jaccard_join import find_jaccard_components
from starfold.llm.lexical_search import DEFAULT_TOP_K, LexicalIndex
from starfold.llm.licence_scan import scan_licences
from starfold.llm.mixing import MixConfig, list_sources, plan_mix
from starfold.llm.periodic_runs import MIN_RUN_LENGTH, find_runs
from starfold.llm.quality import QualityClassifier
from starfold.llm.sharding import assign_shards
from starfold.llm.toxicity import ToxicityChain, fit_chain
from starfold.llm.warc import WarcArchive
from starfold.llm.words import ascii_lower, utf8_bytes
from starfold.sources.storage import TableStore

HOLDOUT_FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_chain_from_dir(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> ToxicityChain:
    """Train a toxicity classifier chain on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_chain(docs, labels, seed=seed)


def build_default_mix_config(docs: DataFrame, seed: int = DEFAULT_SEED) -> MixConfig:
    """Target 1.5x the corpus word count, cycling source weights through 3, 1, 2 and using each source at most twice."""
    return MixConfig(
        dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS))),
        scale=1.5,
        max_repeats=2,
        seed=seed,
    )


def _is_holdout() -> Column:
    return crc32(utf8_bytes(col("doc_id").cast("string"))) % HOLDOUT_FOLDS == 0


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, stripping menus, adverts, comments and markup."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.93,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its connected component."""
    return cosine_components(
        read_corpus_table(spark, data_dir, "embeddings"),
        SimilaritySearchConfig(threshold, seed=seed),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, read it back, and summarise each record."""
    archive = WarcArchive(TableStore(spark, output_dir))
    index = archive.write(read_corpus_table(spark, data_dir, "pages"))
    return archive.pages(index).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents by word-shingle similarity and mark the one to keep in each cluster."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_words,
        threshold,
        count_links,
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", sha2(utf8_bytes(ascii_lower("text")), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of a 20% holdout set.

    A score equal to ``threshold`` is classified as good quality.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = QualityClassifier.fit(
        docs, labels.filter(~_is_holdout()), seed=seed
    ).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(ranks_file)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the number of words sampled from each document to reach the target source weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = plan_mix(docs, build_default_mix_config(docs, seed))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each document's toxicity prediction, with overall and per-category probabilities."""
    chain = train_toxicity_chain_from_dir(spark, data_dir, seed)
    category_scores = [
        col("categories")[name].alias(f"{name}_score") for name in chain.categories[:-1]
    ]
    return chain.score(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "toxic", "score", *category_scores
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of equal row count, along a space-filling curve over language, source and size.

    ``size`` is the UTF-8 byte length of the full text plus one. Null text is treated as empty.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        *("doc_id", "lang", "source"),
        (length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    sharded = assign_shards(
        doc_metadata, ["lang", "source", "size"], shards, ties=["text_crc32", "doc_id"]
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence mentions and notices in each document, along with the positions of the notices."""
    licences = scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "licences.*"
    )
    return licences.select(
        *("doc_id", "n_words"),
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start_word").alias("first_word"),
        array_max("mentions.start_word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        *("score", "spans"),
    )


def summarise_periodic_runs(
    docs: DataFrame, min_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    runs = col("repeats.runs")
    longest = col("longest")
    run_lines = transform(
        runs, lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period)
    )
    first_longest = get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )
    docs_with_runs = find_runs(docs.select("doc_id", "text"), min_length).withColumn(
        "longest", first_longest
    )
    return docs_with_runs.select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Detect consecutively repeated word sequences (periodic runs) and report each document's longest run."""
    return summarise_periodic_runs(
        read_corpus_table(spark, data_dir, "documents"), min_length
    )


def ranked_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    reindex: bool = True,
) -> DataFrame:
    """Index all documents and return the top ``k`` BM25 matches for each benchmark item.

    With ``reindex=False``, no documents are read and the existing index in ``output_dir`` is queried.
    """
    index = LexicalIndex(TableStore(spark, output_dir))
    if reindex:
        index.build(read_corpus_table(spark, data_dir, "documents"))
    return index.store.write(
        "ranked_documents",
        index.search(read_corpus_table(spark, data_dir, "benchmark"), k),
    )
