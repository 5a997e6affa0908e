"""Queries that run each corpus operator on a full table with its production parameters.

Results are compact audit tables, with digests in place of texts and token ids. Files and indexes
are written to scratch directories that last for the lifetime of the application. The ``*_SQL``
constants are independent DuckDB reference implementations of the same results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.llm import bpe, impact_search
from tillbook.llm.digest_index import DigestIndex
from tillbook.llm.frames import checkpoint_and_free_shuffles, text
from tillbook.llm.jaccard_join import similarity_components
from tillbook.llm.language_id import fit_language_id, identify_language
from tillbook.llm.mixing import MixPlan, plan_mix, source_key
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.sharding import write_shards
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillbook.llm.vocabulary import JsonVocabulary, RankVocabulary, get_tokenizer_path
from tillbook.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix that weights sources 1, 2, 3, 1, ... in name order.

    The budget is the corpus's total word count, with at most three epochs per source.
    """
    sources = checkpoint_and_free_shuffles(
        docs.select("source", source_key().alias("key")).distinct(), "sources"
    )
    numbered = with_running_aggregates(sources, [], ["key"], sums={"nth": F.lit(1)})
    weights = numbered.selectExpr("source", "(nth - 1) % 3 + 1 AS weight")
    return plan_mix(docs, weights, budgets=[1.0], max_epochs=3)


def tokenize_and_verify(docs: DataFrame, store_ids: bool = False) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and of the decoded bytes.

    A task that both encodes and decodes needs two Python workers, which the executor keeps alive.
    ``store_ids`` checkpoints the ids to scratch storage in between, using disk but only one worker.
    """
    vocabulary = RankVocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(docs, vocabulary)
    if store_ids:
        encoded = checkpoint_and_free_shuffles(encoded, "token-ids")
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids, decode it again and return the digests."""
    return tokenize_and_verify(read_table(spark, data_dir)).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards of near-equal byte size and return each document's shard and slot."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    written = write_shards(docs, f"{scratch_folder(spark, 'shards')}/corpus", shards=16)
    return written.select(
        "doc_id",
        "size",
        F.crc32(text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the sentences responsible for it."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", is_held_out(), "score", predicted, "sentences")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    model = fit_language_id(docs.filter(~is_held_out()))
    predicted = identify_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", is_held_out(), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest id with the same text."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    dedup_results = index.ingest(read_table(spark, data_dir), delivery="documents")
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vector = impact_search.quantize_embedding("embedding", scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    index = impact_search.build_index(vectors)
    return impact_search.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    return similarity_components(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY ALL
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``plan_default_mix`` samples from each document."""
    report = plan_default_mix(read_table(spark, data_dir)).report()
    taken_expr = "size * copies AS taken"
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "copies"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entropy-coded token files with end-of-document id 2 and read every document back."""
    path = f"{scratch_folder(spark, 'tokens')}/corpus"
    vocabulary = JsonVocabulary.read(get_tokenizer_path("byte_bpe_50k.json"))
    write_token_files(read_table(spark, data_dir), path, vocabulary, end_id=2)
    documents = read_token_files(spark, path)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
