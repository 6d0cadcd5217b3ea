"""Corpus jobs over a folder of Parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivory.llm import (
    copies,
    language,
    licences,
    mixing,
    nearcopies,
    nearest,
    packing,
    personal,
    phrases,
    resampling,
    sentencepieces,
    urls,
    wordpieces,
)
from ivory.llm.tables import BENCHMARK, EMBEDDINGS, PAGES, documents
from ivory.sources.tables import read_table


#: Hosts and sections whose pages are known to be wanted or not.
URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mixed = mixing.mix_sources(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from learning."""
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    samples = language.language_samples(docs.where(~F.col("held_out")))
    return language.identify_language(docs, samples).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, on three-word shingles."""
    return nearcopies.find_near_copies(documents(spark, folder), nearcopies.Similarity(words=3, percent=85))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one."""
    vectors = read_table(spark, folder, EMBEDDINGS).select("vec_id", nearest.quantised(F.col("embedding")).alias("vector"))
    return nearest.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal text."""
    return copies.find_copies(documents(spark, folder))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that notices in each document name."""
    return licences.document_licences(documents(spark, folder))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data lies in each document."""
    return personal.find_personal_data(documents(spark, folder))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, PAGES).select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def count_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """How many word pieces each document has."""
    return wordpieces.count_pieces(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most notably."""
    return phrases.collocations(documents(spark, folder))


def round_trip_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece tokens, and the text these give back."""
    return sentencepieces.encode_and_decode(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts."""
    return resampling.resample(documents(spark, folder), read_table(spark, folder, BENCHMARK))
