"""Jobs over a folder of Parquet tables, each a function of (spark, folder). Tokenizer files come from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from verdant.llm import alignment, decontaminate, licenses, packing, phrases, repetition, secret_scan, sharding, simhash, token_counts, warc
from verdant.llm.tokens import TokenizerFile
from verdant.session import ensure_checkpoint_dir
from verdant.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"
SHARDS = 24


def _span_text(spans: F.Column) -> F.Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC32 of each row's ids as little-endian 32-bit numbers."""
    values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each pattern, and where all of them are."""
    found = secret_scan.secret_spans(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(_span_text(F.filter("secrets", lambda s: s.kind != "named")), 256).alias("base_sha256"), _span_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items as well, and how many items it meets."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return repetition.quality_rules(read_table(spark, folder, "documents"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives into the shared checkpoint folder and list the records read back from them."""
    archives = f"{ensure_checkpoint_dir(spark)}/web-archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), archives, captured_at="2024-01-01T00:00:00Z")
    return warc.read_archives(spark, archives, payloads=False).drop("payload", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and show each piece's place and the CRC32 of its tokens."""
    return (packing.pack(read_table(spark, folder, "documents"), TokenizerFile.read(TOKENIZER))
            .select("doc_id", "piece", "start", "length", _ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or carries, and where the first and last of the naming phrases begin."""
    found = licenses.license_labels(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"), F.array_min("phrase_starts").alias("first_word"),
                        F.array_max("phrase_starts").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"), "score",
                        F.array_join("contained_labels", ",").alias("contained_labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of near equal bytes by a stored map of virtual slots."""
    sized = sharding.sized_records(read_table(spark, folder, "documents"))
    store = f"{ensure_checkpoint_dir(spark)}/shard-map-{uuid.uuid4().hex}"
    sharding.store_map(spark, sharding.new_map(sharding.slot_bytes(sized), SHARDS), store)
    return sharding.assign_shards(sized, sharding.load_map(spark, store)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 1024 of them."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), TokenizerFile.read(TOKENIZER), limit=1024)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 4 differing bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of two tokenizers meet in every document, and how usual each meeting is in the corpus."""
    return alignment.align_tokens(read_table(spark, folder, "documents"), TokenizerFile.read(TOKENIZER), TokenizerFile.read(OTHER_TOKENIZER))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that hold together best."""
    return phrases.collocations(read_table(spark, folder, "documents"), top=2000)
