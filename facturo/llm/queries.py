"""The corpus operators applied to the documents and embeddings tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.alignment import align_tokens
from facturo.llm.exact_search import best_scores
from facturo.llm.infilling import digest_texts, fill_in_middle, restore_order
from facturo.llm.language import fit_languages, identify_languages
from facturo.llm.near_duplicates import near_duplicates
from facturo.llm.packing import pack_batches
from facturo.llm.personal_data import KINDS, find_personal_data, written
from facturo.llm.pivot_search import nearest
from facturo.llm.quality import fit_quality, score_quality, text_statistics
from facturo.llm.repeated_lines import repeated_passages, without_passages
from facturo.llm.subwords import sample_segmentations
from facturo.llm.tokens import token_checksums, token_counts, write_tokens
from facturo.llm.url_rules import judge_urls
from facturo.session import run_folder

URL_RULES = """SELECT * FROM VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, action)"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of the documents, told by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages of three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~_held_out()))
    return identify_languages(documents, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the quality labels of three quarters of the labelled ones."""
    folder = run_folder(spark, "quality")
    text_statistics(_table(spark, data_dir, "documents")).write.parquet(f"{folder}/statistics")
    measured = spark.read.parquet(f"{folder}/statistics")
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(measured.join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the binary corpus files."""
    folder = run_folder(spark, "tokens")
    write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)
    return token_checksums(spark, folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in padded training batches of at most 65,536 tokens."""
    return pack_batches(token_counts(_table(spark, data_dir, "documents"), tokenizer_file()))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one, found with a permutation index."""
    return nearest(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 20 == 0, k=20)


def best_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer scores among all vectors for every hundredth one."""
    return best_scores(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 100 == 0, k=10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place already has; n_deleted counts the lines that are gone."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    clean = documents.join(repeated_passages(documents), "doc_id").withColumn("clean", without_passages(F.col("text"), F.col("repeated")))

    def lines(text: str) -> Column:
        return F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1))

    left = F.when((F.size("repeated") > 0) & (F.col("clean") == ""), 0).otherwise(lines("clean"))
    return clean.select("doc_id", lines("text").alias("n_lines"), (lines("text") - left).cast("long").alias("n_deleted"), F.col("clean").alias("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the fixed kinds, and all findings."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("findings", lambda s: s["kind"] != "term")
    return found.select("doc_id", *(count(kind) for kind in KINDS), F.sha2(written(fixed), 256).alias("base_sha256"),
                        written(F.col("findings")).alias("spans"))


def sampled_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled subword segmentations of every document."""
    return sample_segmentations(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), k=2)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    return digest_texts(restore_order(fill_in_middle(_table(spark, data_dir, "documents"), seed=7)))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how common its token pairs are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]

    def digest(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest()

    aligned = align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return judge_urls(_table(spark, data_dir, "pages"), spark.sql(URL_RULES))
